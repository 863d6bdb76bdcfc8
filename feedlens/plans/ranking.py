"""Ordering each user's feed by how likely they are to like what is shown.

The strongest signal is how often a user likes things and how often an object is liked. Those shares are counted on
the training rows, in five parts. A training row is described by the four parts it isn't in, so that its own answer
doesn't leak into its description; later rows are described by all five."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY, has_action
from feedlens.operators.features import MeanScale, fit_mean_scale, load_json, save_json
from feedlens.operators.metrics import roc_auc
from feedlens.operators.relational import distinct_by
from feedlens.plans.feed import impressions
from feedlens.session import fresh_dir, written

TEST_DAYS = 14
PARTS = 5
PRIOR = 20  # impressions that the average share of likes counts for, beside those of the user or object
KEYS = ("user_id", "object_id")
NUMBERS = ("num_likes", "num_dislikes", "feed_stats", "ctr_high", "friend_likes", "age_ms", "daily_recency", "user_age")


def like_counts(train: DataFrame, key: str) -> DataFrame:
    """Per value of `key`, its likes and impressions in each part of the training rows."""
    part = [F.col("part") == i for i in range(PARTS)]
    return train.groupBy(key).agg(F.array(*(F.count_if(p & (F.col("liked") == 1)) for p in part)).alias("likes"),
                                  F.array(*(F.count_if(p) for p in part)).alias("shown"))


def describe(rows: DataFrame, numbers: MeanScale, model_dir: str) -> DataFrame:
    """Adds `features`; a row whose `part` is not null is described without the likes of that part.

    The counts are read from stored tables, so a join can split the rows of a very active user or popular object."""
    spark = rows.sparkSession
    base = float(load_json(spark, model_dir, "like_share"))
    signals: list[Column] = []
    for key in KEYS:
        rows = rows.join(spark.read.parquet(f"{model_dir}/{key}").withColumnsRenamed({"likes": f"_{key}_likes", "shown": f"_{key}_shown"}), key, "left")
        others = {c: F.coalesce(F.aggregate(f"_{key}_{c}", F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
                  - F.coalesce(F.get(f"_{key}_{c}", F.col("part")), F.lit(0)) for c in ("likes", "shown")}
        share = (others["likes"] + PRIOR * base) / (others["shown"] + PRIOR)
        signals += [F.log(share / (1 - share)), F.log1p(others["shown"])]
    scaled = [F.signum(x) * F.log1p(F.abs(x)) for x in map(numbers.scale, NUMBERS)]
    return rows.withColumn("features", array_to_vector(F.array(*signals, *scaled))).drop(*(f"_{k}_{c}" for k in KEYS for c in ("likes", "shown")))


def fit(train: DataFrame, model_dir: str) -> None:
    """Fits the model on rows with `liked` (1.0 or 0.0) and saves it with all that describes a row.

    Needs at least one like and one impression without."""
    spark = train.sparkSession
    train = train.withColumn("part", F.pmod(F.xxhash64("impression_id"), F.lit(PARTS)).cast("int"))
    for key in KEYS:
        like_counts(train, key).write.mode("overwrite").parquet(f"{model_dir}/{key}")
    numbers = fit_mean_scale(train, NUMBERS)
    save_json(spark, model_dir, "numbers", numbers.to_json())
    save_json(spark, model_dir, "like_share", str(train.agg(F.avg("liked")).first()[0]))
    rows = written(describe(train, numbers, model_dir).select("features", "liked"), f"{model_dir}/described")
    LogisticRegression(labelCol="liked", regParam=0.001).fit(rows).write().overwrite().save(f"{model_dir}/model")


def rank_feed(imps: DataFrame, model_dir: str) -> DataFrame:
    """`imps` with the probability of a like by the saved model, and feed_rank, the place among what the user is
    shown on that UTC date; equal probabilities by smaller impression_id."""
    spark = imps.sparkSession
    numbers = MeanScale.from_json(load_json(spark, model_dir, "numbers"))
    rows = describe(imps.withColumn("part", F.lit(None).cast("int")), numbers, model_dir)
    scored = LogisticRegressionModel.load(f"{model_dir}/model").transform(rows)
    scored = scored.withColumn("probability", F.get(vector_to_array("probability"), 1)).drop("part", "features", "rawPrediction", "prediction")
    date = F.floor(F.col("audit_timestamp") / MS_PER_DAY)
    place = F.row_number().over(Window.partitionBy("user_id", date).orderBy(F.desc("probability"), "impression_id"))
    return scored.withColumn("feed_rank", place)


def feed_like_ranking(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The feeds of the last 14 days ordered by a model that knows only the likes before them.

    The scores and their AUC are written beside the model."""
    model_dir = model_dir or fresh_dir(spark, "feed-ranking")
    rows = distinct_by(impressions(spark, data_dir), "impression_id", ["user_id", "object_id", "audit_timestamp", "feedback", *NUMBERS])
    rows = written(rows.withColumn("liked", has_action("feedback").cast("double")).drop("feedback"), f"{model_dir}/rows")
    begin = (rows.agg(F.max("audit_timestamp")).first()[0] or 0) - TEST_DAYS * MS_PER_DAY
    fit(rows.filter(F.col("audit_timestamp") <= begin), model_dir)
    ranked = rank_feed(rows.filter(F.col("audit_timestamp") > begin), model_dir)
    scores = written(ranked.select("impression_id", "user_id", "liked", "probability", "feed_rank"), f"{model_dir}/scores")
    roc_auc(scores, "liked", "probability").write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return scores

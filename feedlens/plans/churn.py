"""Churn study over the impression log: inactivity labels, class balance, undersampling, a stratified
split, encoded features, boosted trees and logistic regression, stand-in score metrics and the
association of each categorical feature with churn.

A user churns when their last impression lies more than 14 days before the latest impression of the
whole log. Labels are one row per user; they are attached to impressions with an equi-join on user_id,
where adaptive execution splits the partition of the heavy account across tasks.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY, elapsed_days, seeded_uniform
from feedlens.operators.features import (CategoryIndex, MeanScale, category_text, fit_category_index,
                                         fit_mean_scale, load_json, save_json)
from feedlens.operators.metrics import binary_metrics
from feedlens.operators.relational import distinct_by, rank_rows
from feedlens.operators.sampling import exact_split, undersample
from feedlens.operators.stats import chi_square_from_cells, contingency_cells
from feedlens.plans.feed import impressions
from feedlens.sources.files import exists
from feedlens.session import fresh_dir, written

WAIT_DAYS = 14

# Categorical churn features, in the order their slots are assembled.
CATEGORICAL = (
    "object_type", "client_type", "resource_type", "membership_status", "user_gender", "user_status",
    "user_country", "owner_type", "platform", "counter_profile_view", "counter_send_message",
    "counter_internal_like", "counter_status_comment", "counter_forum_message", "counter_photo_comment",
    "counter_comment_like", "counter_movie_comment", "counter_album_comment",
)
# Quantitative churn features, after the categorical slots.
QUANTITATIVE = (
    "user_age", "num_companions", "counter_create_like", "age_ms", "ctr_gender", "ctr_high", "ctr_negative",
    "daily_recency", "feed_stats", "friend_comment_feeds", "friend_commenters", "friend_likes",
)
# The thirty model inputs of the boosted trees, in vector order.
FEATURE_NAMES = (*CATEGORICAL, *QUANTITATIVE)


def user_activity(imps: DataFrame) -> DataFrame:
    """Per user: last event time (ms), distinct impressions, and the country of the latest impression
    (ties: larger impression_id). One partial-then-final aggregation."""
    latest = F.struct("audit_timestamp", "impression_id")
    return imps.groupBy("user_id").agg(
        F.max("audit_timestamp").alias("last_ms"),
        F.count_distinct("impression_id").alias("n_impressions"),
        F.max_by(F.struct(F.col("user_country").alias("c")), latest)["c"].alias("user_country"),
    )


def label_users(activity: DataFrame, wait_days: float = WAIT_DAYS) -> DataFrame:
    """Adds days_absent before the latest event of all users and is_churn (1.0 when strictly above)."""
    latest = activity.agg(F.max("last_ms").alias("_t"))
    labelled = activity.crossJoin(F.broadcast(latest))
    days = elapsed_days("_t", "last_ms")
    return (labelled.withColumn("days_absent", days)
            .withColumn("is_churn", F.when(F.col("days_absent") > F.lit(float(wait_days)), 1.0).otherwise(0.0))
            .drop("_t"))


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_users(user_activity(impressions(spark, data_dir)))


def retention_by_first_week(imps: DataFrame, days: tuple[int, ...] = (7, 14, 28)) -> DataFrame:
    """Per week of first impression and number of days N: users, those of them active in the week that begins N
    days after their first impression, and their share. Only users whose week N the log covers count."""
    times = imps.select("user_id", F.col("audit_timestamp").alias("ms"))
    first = times.groupBy("user_id").agg(F.min("ms").alias("first"))
    after = F.col("ms") - F.col("first")
    seen = times.join(first, "user_id").groupBy("user_id", "first").agg(
        *(F.max((after >= n * MS_PER_DAY) & (after < (n + 7) * MS_PER_DAY)).alias(f"seen_{n}") for n in days))
    week = F.trunc(F.date_from_unix_date(F.floor(F.col("first") / MS_PER_DAY).cast("int")), "week")
    per_day = F.explode(F.array(*(F.struct(F.lit(n).alias("days"), F.col(f"seen_{n}").alias("seen")) for n in days)))
    rows = (seen.select(week.alias("first_week"), "first", per_day.alias("d")).select("first_week", "first", "d.*")
            .crossJoin(F.broadcast(times.agg(F.max("ms").alias("end")))))
    counts = F.col("first") + (F.col("days") + 7).cast("long") * MS_PER_DAY <= F.col("end")
    found = rows.groupBy("first_week", "days").agg(F.count_if(counts).alias("users"), F.count_if(counts & F.col("seen")).alias("active"))
    return found.withColumn("share", F.when(F.col("users") > 0, F.col("active") / F.col("users")))


def churn_retention_by_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users still active 7, 14 and 28 days after their first impression, per first-seen week."""
    return retention_by_first_week(impressions(spark, data_dir))


def labelled_impressions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct impressions with the listed columns and their user's is_churn."""
    return _labelled(spark, data_dir, *columns)[0]


def _labelled(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Labelled distinct impressions, and one row of class counts (_p, _q, _n) in impressions, taken
    from the per-user aggregate so that the impressions need no second pass."""
    imps = impressions(spark, data_dir)
    labels = label_users(user_activity(imps))
    rows = distinct_by(imps, "impression_id", ["user_id", *columns])
    churned = F.col("is_churn") == 1.0
    counts = labels.agg(
        F.coalesce(F.sum(F.when(churned, F.col("n_impressions"))), F.lit(0)).alias("_p"),
        F.coalesce(F.sum(F.when(~churned, F.col("n_impressions"))), F.lit(0)).alias("_q"),
        F.coalesce(F.sum("n_impressions"), F.lit(0)).alias("_n"),
    )
    return rows.join(labels.select("user_id", "is_churn"), on="user_id", how="inner"), counts


# ---------------------------------------------------------------------------------------------
# Labels, balance and sampling


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: last_seen, fractional days absent before the latest event, is_churn (> 14 days)."""
    labels = user_labels(spark, data_dir)
    return labels.select("user_id", F.timestamp_millis("last_ms").alias("last_seen"), "days_absent", "is_churn")


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and retained counts by impressions and by users, and retained per churned impression."""
    labels = user_labels(spark, data_dir)
    churned = F.col("is_churn") == 1.0
    agg = labels.agg(
        F.coalesce(F.sum(F.when(churned, F.col("n_impressions"))), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum(F.when(~churned, F.col("n_impressions"))), F.lit(0)).cast("long").alias("negatives"),
        F.count_if(churned).alias("churned_users"),
        F.count_if(~churned).alias("retained_users"),
    )
    return agg.select("positives", "negatives",
                      F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("neg_per_pos"),
                      "churned_users", "retained_users")


def churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, churned users and churn rate per country of each user's latest impression."""
    labels = user_labels(spark, data_dir)
    return (labels.groupBy("user_country")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_churn") == 1.0).alias("churned_users"))
            .withColumn("churn_rate", F.col("churned_users") / F.col("users")))


def churn_undersample(spark: SparkSession, data_dir: str, mode: str = "total", seed: int = 1234) -> DataFrame:
    """Labelled impressions with retained rows kept at rate positives / all rows (or / negatives)."""
    rows, counts = _labelled(spark, data_dir)
    return undersample(rows, "impression_id", "is_churn", seed, mode, counts).select("impression_id", "user_id", "is_churn")


def churn_undersample_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions with retained rows kept at rate positives / negatives."""
    return churn_undersample(spark, data_dir, mode="balanced")


def split_undersampled(rows: DataFrame, ratio: float = 0.7, seed: int = 42) -> DataFrame:
    """Stratified exact split: per label, the first floor(ratio * n) rows by seeded hash are 'train'."""
    return exact_split(rows, "impression_id", ratio, seed, by=["is_churn"]).select(
        "impression_id", "user_id", "is_churn", "split")


def training_rows(spark: SparkSession, data_dir: str, out_dir: str, *columns: str) -> DataFrame:
    """Undersampled labelled impressions with their stratified split and the listed feature columns,
    written to `out_dir`/rows (partitioned by split) and read back. Rows are chosen and split by their ids
    alone; the feature columns are shuffled once, to join the chosen ids. The sampled ids are kept in memory
    and disk while the split boundaries are computed from them."""
    from pyspark import StorageLevel
    labelled, counts = _labelled(spark, data_dir)
    sampled = undersample(labelled, "impression_id", "is_churn", 1234, "total", counts).persist(
        StorageLevel.MEMORY_AND_DISK)
    split = exact_split(sampled, "impression_id", 0.7, 42, by=["is_churn"])
    if columns:
        # Packed into one column, so that dropping copies handles one value a row.
        features = impressions(spark, data_dir).select("impression_id", F.struct(*columns).alias("_f"))
        split = (distinct_by(features.join(split, "impression_id"), "impression_id")
                 .select("user_id", "impression_id", "_f.*", "is_churn", "split"))
    path = os.path.join(out_dir, "rows")
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    sampled.unpersist()
    return spark.read.parquet(path)


def churn_training_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stratified 70/30 split of the undersampled labelled impressions, written as training tables
    (train/ and test/ folders under `out_dir`/rows)."""
    rows = training_rows(spark, data_dir, out_dir or fresh_dir(spark, "churn-split"))
    return rows.select("impression_id", "user_id", "is_churn", "split")


# ---------------------------------------------------------------------------------------------
# Features and models


class ChurnEncoders:
    """Category indexes and mean/scale statistics fitted on training rows."""

    def __init__(self, categories: CategoryIndex, numbers: MeanScale, dtypes: dict[str, str]):
        self.categories, self.numbers, self.dtypes = categories, numbers, dtypes

    @classmethod
    def fit(cls, train: DataFrame) -> "ChurnEncoders":
        dtypes = dict(train.dtypes)
        return cls(fit_category_index(train, CATEGORICAL), fit_mean_scale(train, QUANTITATIVE),
                   {c: dtypes[c] for c in CATEGORICAL})

    def text(self, c: str):
        return category_text(c, self.dtypes[c])

    def one_hot_features(self) -> F.Column:
        """Categorical indicator slots, then quantitative values imputed and scaled."""
        parts = [self.categories.one_hot(c, self.text(c)) for c in CATEGORICAL]
        parts.append(F.array(*[self.numbers.scale(c) for c in QUANTITATIVE]))
        return F.concat(*parts)

    def index_features(self) -> F.Column:
        """Categorical indexes, then quantitative values imputed and not scaled (for trees)."""
        return F.array(*[self.categories.index(c, self.text(c)).cast("double") for c in CATEGORICAL],
                       *[self.numbers.impute(c) for c in QUANTITATIVE])

    def slot_names(self) -> list[tuple[int, str, str | None]]:
        """(slot, source column, category value) of every one-hot feature slot."""
        out, i = [], 0
        for c in CATEGORICAL:
            for v in self.categories.vocabularies[c]:
                out.append((i, c, v))
                i += 1
        for c in QUANTITATIVE:
            out.append((i, c, None))
            i += 1
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, "categories", self.categories.to_json())
        save_json(spark, path, "numbers", self.numbers.to_json())
        save_json(spark, path, "dtypes", json.dumps(self.dtypes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnEncoders":
        return cls(CategoryIndex.from_json(load_json(spark, path, "categories")),
                   MeanScale.from_json(load_json(spark, path, "numbers")),
                   json.loads(load_json(spark, path, "dtypes")))


def split_with_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training split with the thirty feature columns, stored under `out_dir`, so the encoder fits
    and model fits that follow scan a stored table."""
    return training_rows(spark, data_dir, out_dir or fresh_dir(spark, "churn-rows"), *CATEGORICAL, *QUANTITATIVE)


def churn_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of the split: one-hot categorical slots and imputed, scaled quantitative values, with
    every statistic fitted on the train rows only."""
    rows = split_with_features(spark, data_dir)
    enc = ChurnEncoders.fit(rows.filter(F.col("split") == "train"))
    return rows.select("impression_id", "split", "is_churn", enc.one_hot_features().alias("features"))


def churn_feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names every slot of the encoded churn feature vector by source column and category value."""
    rows = split_with_features(spark, data_dir)
    enc = ChurnEncoders.fit(rows.filter(F.col("split") == "train"))
    return spark.createDataFrame(enc.slot_names(), "slot int, feature string, value string")


ROWS_PER_TASK = 200_000  # training rows, which models keep in memory unpacked, at almost a kilobyte each


def _spread(train: DataFrame) -> DataFrame:
    """`train` in as many parts as its rows need. Files are packed into parts by their size, in which many rows fit."""
    parts = -(-train.count() // ROWS_PER_TASK)
    return train.repartition(parts, "impression_id") if parts > train.sparkSession.sparkContext.defaultParallelism else train


def _model_input(train: DataFrame, features) -> DataFrame:
    """Feature vectors and labels. Features are worked out before the rows are spread, so once for all passes of a fit."""
    from pyspark.ml.functions import array_to_vector
    rows = _spread(train.select("impression_id", features.alias("features"), F.col("is_churn").alias("label")))
    return rows.select(array_to_vector("features").alias("features"), "label")


def _fit_boosted(train: DataFrame, enc: ChurnEncoders, seed: int = 42):
    from pyspark.ml.classification import GBTClassifier
    max_bins = max([len(v) + 1 for v in enc.categories.vocabularies.values()] + [32])
    gbt = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=max_bins, seed=seed)
    return gbt.fit(_model_input(train, enc.index_features()))


def _score(model, rows: DataFrame, features, keep: str = "is_churn") -> DataFrame:
    from pyspark.ml.functions import array_to_vector, vector_to_array
    scored = model.transform(rows.withColumn("features", array_to_vector(features)))
    prob = vector_to_array("probability")[1]
    return scored.select("impression_id", keep, prob.alias("probability"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def train_churn_model(spark: SparkSession, data_dir: str, kind: str, model_dir: str) -> DataFrame:
    """Fit encoders and a model ('boosted' or 'logistic') on train rows and return the scored test rows.

    Encoders, model, scores and their metrics (AUC, accuracy, precision, recall) are written to `model_dir`."""
    from pyspark.ml.classification import LogisticRegression
    rows = split_with_features(spark, data_dir, model_dir)
    train = rows.filter(F.col("split") == "train")
    enc = ChurnEncoders.fit(train)
    if kind == "boosted":
        model = _fit_boosted(train, enc)
        features = enc.index_features()
    elif kind == "logistic":
        lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                                maxIter=100, tol=1e-7)
        model = lr.fit(_model_input(train, enc.one_hot_features()))
        features = enc.one_hot_features()
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    enc.save(spark, os.path.join(model_dir, "encoders"))
    save_json(spark, model_dir, "kind", kind)
    scores = written(_score(model, rows.filter(F.col("split") == "test"), features), os.path.join(model_dir, "scores"))
    evaluate_scored(scores).write.mode("overwrite").parquet(os.path.join(model_dir, "metrics"))
    return scores


def load_churn_model(spark: SparkSession, model_dir: str):
    """The saved (kind, model, encoders) of `train_churn_model`."""
    from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
    kind = load_json(spark, model_dir, "kind")
    cls = GBTClassificationModel if kind == "boosted" else LogisticRegressionModel
    return kind, cls.load(os.path.join(model_dir, "model")), ChurnEncoders.load(spark, os.path.join(model_dir, "encoders"))


def score_with_saved_model(spark: SparkSession, model_dir: str, rows: DataFrame, keep: str = "is_churn") -> DataFrame:
    """Score impressions (with the feature columns and `keep`, which is passed on) with a saved model, no refitting."""
    kind, model, enc = load_churn_model(spark, model_dir)
    features = enc.index_features() if kind == "boosted" else enc.one_hot_features()
    return _score(model, rows, features, keep)


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the thirty churn features (categorical as indexes), scored on test rows."""
    return train_churn_model(spark, data_dir, "boosted", fresh_dir(spark, "churn-boosted"))


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on the encoded churn features, scored on test rows."""
    return train_churn_model(spark, data_dir, "logistic", fresh_dir(spark, "churn-logistic"))


def churn_model_rescore(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every labelled impression with a saved churn model; trains and saves one only when
    `model_dir` holds no model yet.

    Impressions are scored where they are read. Only their scores are shuffled, to drop copies and attach labels."""
    model_dir = model_dir or fresh_dir(spark, "churn-rescore")
    if not exists(spark, f"{model_dir}/kind/_SUCCESS"):
        train_churn_model(spark, data_dir, "boosted", model_dir)
    imps = impressions(spark, data_dir)
    scores = score_with_saved_model(spark, model_dir, imps, keep="user_id")
    # Dealt by id first: in one stage with the scoring, dropping copies makes its code too large to be compiled.
    scores = distinct_by(scores.repartition("impression_id"), "impression_id")
    labels = label_users(user_activity(imps)).select("user_id", "is_churn")
    return scores.join(labels, "user_id").select("impression_id", "is_churn", "probability", "prediction")


def _model_rows(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """The split with feature columns written by `train_churn_model`."""
    return spark.read.parquet(os.path.join(model_dir, "rows"))


def top_risk(scored: DataFrame, n: int = 40) -> DataFrame:
    """The n predicted churners with the highest probability, ties by smaller impression_id."""
    return (scored.filter(F.col("prediction") == 1.0)
            .orderBy(F.col("probability").desc(), F.col("impression_id").asc()).limit(n))


def _explained_rows(spark: SparkSession, data_dir: str, n: int = 40):
    model_dir = fresh_dir(spark, "churn-explained")
    scored = train_churn_model(spark, data_dir, "boosted", model_dir)
    _, model, enc = load_churn_model(spark, model_dir)
    rows = _model_rows(spark, data_dir, model_dir)
    top = top_risk(scored, n).select("impression_id")
    explained = rows.join(F.broadcast(top), on="impression_id").select(
        "impression_id", enc.index_features().alias("features"))
    return model_dir, model, enc, rows, explained


def churn_tree_shap_summary(spark: SparkSession, data_dir: str, n: int = 40, k: int = 6) -> DataFrame:
    """Exact tree Shapley contributions (margin space) of the boosted model for the n top-risk rows,
    averaged per feature: the k lowest and k highest signed means."""
    from feedlens.operators.explain import load_ensemble, signed_summary, tree_shap_rows
    model_dir, _, _, _, explained = _explained_rows(spark, data_dir, n)
    trees = load_ensemble(spark, os.path.join(model_dir, "model"))
    contribs = tree_shap_rows(spark, trees, explained, "impression_id", "features", len(FEATURE_NAMES))
    return signed_summary(contribs, FEATURE_NAMES, k)


def churn_kernel_shap(spark: SparkSession, data_dir: str, n: int = 40, k: int = 6, samples: int = 1000,
                      seed: int = 42) -> DataFrame:
    """Sampled model-agnostic Shapley values of the churn probability for the n top-risk rows against ten
    seeded background rows from the training split, summarised like the tree values."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from feedlens.operators.explain import kernel_shap, signed_summary
    _, model, enc, rows, explained = _explained_rows(spark, data_dir, n)
    background = (rows.filter(F.col("split") == "train")
                  .withColumn("_u", seeded_uniform(seed, "impression_id"))
                  .orderBy("_u", "impression_id").limit(10)
                  .select(enc.index_features().alias("features")))

    def score(df: DataFrame) -> DataFrame:
        out = model.transform(df.withColumn("_v", array_to_vector("features")).drop("features")
                              .withColumnRenamed("_v", "features"))
        return out.withColumn("p", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")

    contribs = kernel_shap(spark, score, explained, background, "impression_id", "features",
                           len(FEATURE_NAMES), samples, seed)
    return signed_summary(contribs, FEATURE_NAMES, k)


def evaluate_scored(scored: DataFrame) -> DataFrame:
    """AUC, accuracy, precision and recall of scored rows."""
    return binary_metrics(scored, "is_churn", "prediction", "probability")


def churn_boosted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC, accuracy, precision and recall of the boosted churn model."""
    model_dir = fresh_dir(spark, "churn-boosted")
    train_churn_model(spark, data_dir, "boosted", model_dir)
    return spark.read.parquet(os.path.join(model_dir, "metrics"))


def logistic_gradient_norm(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Euclidean norm of the mean log-loss gradient over the train rows at the saved logistic fit
    (near zero at an unpenalised optimum).

    The gradient sums the features weighted by probability minus label. Weights can't be negative, so each
    label is summed apart."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    _, model, enc = load_churn_model(spark, model_dir)
    rows = _model_rows(spark, data_dir, model_dir).filter(F.col("split") == "train")
    scored = model.transform(rows.select("is_churn", array_to_vector(enc.one_hot_features()).alias("features")))
    off = F.greatest(F.abs(vector_to_array("probability")[1] - F.col("is_churn")), F.lit(1e-300))  # a mean needs some weight
    sums = (scored.select("is_churn", "features", off.alias("off")).groupBy("is_churn")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("off").alias("off"), Summarizer.mean(F.col("features"), F.col("off")).alias("x")).collect())
    total = sum((1 - 2 * r["is_churn"]) * r["off"] * np.append(r["x"].toArray(), 1.0) for r in sums)
    mean = total / sum(r["n"] for r in sums)
    return spark.createDataFrame([(float(np.linalg.norm(mean)), len(mean))], "gradient_norm double, slots int")


def churn_logistic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC, accuracy, precision and recall of the logistic model, with the norm of the mean
    train log-loss gradient at the fit."""
    model_dir = fresh_dir(spark, "churn-logistic")
    train_churn_model(spark, data_dir, "logistic", model_dir)
    return spark.read.parquet(os.path.join(model_dir, "metrics")).crossJoin(logistic_gradient_norm(spark, data_dir, model_dir))


# ---------------------------------------------------------------------------------------------
# Stand-in score


def standin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: score = 1 / (1 + n / 8) with n distinct impressions, prediction = score > 0.5."""
    labels = user_labels(spark, data_dir)
    score = 1.0 / (1.0 + F.col("n_impressions") / 8.0)
    return labels.select("user_id", "is_churn", score.alias("score"),
                         F.when(score > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def churn_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy, precision and recall of the stand-in score over all users."""
    m = binary_metrics(standin_scores(spark, data_dir), "is_churn", "prediction", "score")
    return m.select(F.col("rows").alias("users"), "auc", "accuracy", "precision", "recall")


def churn_top_risk_users(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """The n predicted churners with the highest stand-in score, ties by smaller user_id."""
    scores = standin_scores(spark, data_dir).filter(F.col("prediction") == 1.0)
    order = [F.col("score").desc(), F.col("user_id").asc()]
    top = scores.orderBy(*order).limit(n)
    return rank_rows(top, order).select("user_id", "score", "is_churn", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------------------------
# Feature association

_NULL_VALUE = "\u0000null"


def churn_feature_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each categorical feature against is_churn, null being a value of its own."""
    rows = labelled_impressions(spark, data_dir, *CATEGORICAL)
    dtypes = dict(rows.dtypes)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(category_text(c, dtypes[c]), F.lit(_NULL_VALUE)).alias("value"))
        for c in CATEGORICAL
    ]))
    counts = (rows.select(pairs.alias("p"), "is_churn").select("p.feature", "p.value", "is_churn")
              .groupBy("feature", "value", "is_churn").agg(F.count(F.lit(1)).alias("observed")))
    cells = contingency_cells(counts, "value", "is_churn", by=["feature"])
    return chi_square_from_cells(cells, "value", "is_churn", by=["feature"])


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results.

_DISTINCT = """imp AS (SELECT * FROM impressions
  QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY received_at) = 1)"""
_LABELS = f"""act AS (SELECT user_id, max(audit_timestamp) AS last_ms, count(*) AS n,
    arg_max(struct_pack(c := user_country), (audit_timestamp, impression_id)).c AS user_country FROM imp GROUP BY user_id),
lab AS (SELECT *, (t - last_ms) / {float(MS_PER_DAY)} AS days_absent,
    CASE WHEN (t - last_ms) / {float(MS_PER_DAY)} > {float(WAIT_DAYS)} THEN 1.0 ELSE 0.0 END AS is_churn
  FROM act, (SELECT max(audit_timestamp) AS t FROM impressions))"""
_U = "(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

CHURN_LABELS_SQL = f"""
WITH {_DISTINCT}, {_LABELS}
SELECT user_id, make_timestamp(last_ms * 1000) AS last_seen, days_absent, CAST(is_churn AS DOUBLE) AS is_churn
FROM lab
"""

CHURN_CLASS_BALANCE_SQL = f"""
WITH {_DISTINCT}, {_LABELS}
SELECT CAST(coalesce(sum(n) FILTER (WHERE is_churn = 1), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(n) FILTER (WHERE is_churn = 0), 0) AS BIGINT) AS negatives,
       CASE WHEN coalesce(sum(n) FILTER (WHERE is_churn = 1), 0) > 0
            THEN sum(n) FILTER (WHERE is_churn = 0) / sum(n) FILTER (WHERE is_churn = 1) END AS neg_per_pos,
       count(*) FILTER (WHERE is_churn = 1) AS churned_users,
       count(*) FILTER (WHERE is_churn = 0) AS retained_users
FROM lab
"""

CHURN_RATE_BY_COUNTRY_SQL = f"""
WITH {_DISTINCT}, {_LABELS}
SELECT user_country, count(*) AS users, count(*) FILTER (WHERE is_churn = 1) AS churned_users,
       count(*) FILTER (WHERE is_churn = 1) / count(*) AS churn_rate
FROM lab GROUP BY user_country
"""

_UNDERSAMPLE = """
WITH {distinct}, {labels},
li AS (SELECT imp.impression_id, imp.user_id, CAST(lab.is_churn AS DOUBLE) AS is_churn
       FROM imp JOIN lab USING (user_id)),
c AS (SELECT count(*) FILTER (WHERE is_churn = 1) AS p, count(*) FILTER (WHERE is_churn = 0) AS q,
             count(*) AS n FROM li)
SELECT impression_id, user_id, is_churn FROM li, c
WHERE is_churn = 1 OR {u} < {rate}
"""

CHURN_UNDERSAMPLE_SQL = _UNDERSAMPLE.format(distinct=_DISTINCT, labels=_LABELS,
                                            u=_U.format(seed=1234, key="impression_id"), rate="p / n")
CHURN_UNDERSAMPLE_BALANCED_SQL = _UNDERSAMPLE.format(distinct=_DISTINCT, labels=_LABELS,
                                                     u=_U.format(seed=1234, key="impression_id"),
                                                     rate="least(CASE WHEN q > 0 THEN p / q END, 1.0)")

CHURN_TRAINING_SPLIT_SQL = f"""
WITH s AS ({CHURN_UNDERSAMPLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY is_churn
        ORDER BY {_U.format(seed=42, key='impression_id')}, impression_id) AS rk,
      count(*) OVER (PARTITION BY is_churn) AS n FROM s)
SELECT impression_id, user_id, is_churn, CASE WHEN rk <= floor(0.7 * n) THEN 'train' ELSE 'test' END AS split
FROM r
"""

_STANDIN = f"""sc AS (SELECT user_id, CAST(is_churn AS DOUBLE) AS is_churn, 1.0 / (1.0 + n / 8.0) AS score,
    CASE WHEN 1.0 / (1.0 + n / 8.0) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM lab)"""

CHURN_TOP_RISK_USERS_SQL = f"""
WITH {_DISTINCT}, {_LABELS}, {_STANDIN}
SELECT user_id, score, is_churn, CAST(row_number() OVER (ORDER BY score DESC, user_id) AS INTEGER) AS rank
FROM sc WHERE prediction = 1.0 ORDER BY score DESC, user_id LIMIT 40
"""

CHURN_SCORE_METRICS_SQL = f"""
WITH {_DISTINCT}, {_LABELS}, {_STANDIN},
pairs AS (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
                   * 1.0 / count(*) AS auc
          FROM sc p JOIN sc q ON p.is_churn = 1.0 AND q.is_churn = 0.0)
SELECT count(*) AS users, (SELECT auc FROM pairs) AS auc,
       avg(CASE WHEN prediction = is_churn THEN 1.0 ELSE 0.0 END) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0 THEN
         count(*) FILTER (WHERE prediction = 1 AND is_churn = 1) / count(*) FILTER (WHERE prediction = 1) END
         AS precision,
       CASE WHEN count(*) FILTER (WHERE is_churn = 1) > 0 THEN
         count(*) FILTER (WHERE prediction = 1 AND is_churn = 1) / count(*) FILTER (WHERE is_churn = 1) END
         AS recall
FROM sc
"""

CHURN_RETENTION_BY_FIRST_WEEK_SQL = """
WITH f AS (SELECT user_id, min(audit_timestamp) AS f FROM impressions GROUP BY 1),
n AS (SELECT unnest([7, 14, 28]::BIGINT[]) AS days),
u AS (SELECT f.user_id, f, days, f + (days + 7) * 86400000 <= (SELECT max(audit_timestamp) FROM impressions) AS counts,
        EXISTS (SELECT 1 FROM impressions i WHERE i.user_id = f.user_id AND i.audit_timestamp >= f + days * 86400000
                AND i.audit_timestamp < f + (days + 7) * 86400000) AS seen FROM f, n)
SELECT CAST(date_trunc('week', make_timestamp(f * 1000)) AS DATE) AS first_week, days,
       count(*) FILTER (WHERE counts) AS users, count(*) FILTER (WHERE counts AND seen) AS active,
       CASE WHEN count(*) FILTER (WHERE counts) > 0
            THEN count(*) FILTER (WHERE counts AND seen) / count(*) FILTER (WHERE counts) END AS share
FROM u GROUP BY 1, 2
"""

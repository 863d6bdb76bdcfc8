"""Early warning of churn: which users seen in the last two weeks will stay away for the next two.

Everything a score rests on lies before the moment it is made for. Users at risk at an earlier moment, whose next
two weeks are known, train the model; those at a later moment test it. A third moment, the end of the log, gives
the scores to act on. One aggregation per user collects the features of all three moments, as sums, extremes and a
bit per active day, so that a heavy account is reduced before it is shuffled."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY, has_action
from feedlens.operators.metrics import binary_metrics
from feedlens.operators.relational import distinct_by
from feedlens.plans.feed import impressions
from feedlens.session import fresh_dir, written

WAIT_DAYS = 14
FEATURES = ("days_since_last", "days_since_first", "impressions", "impressions_3_days", "impressions_7_days", "active_days",
            "active_days_7_days", "like_share", "click_share", "silence_in_own_rhythm")


def activity_at(moment: int, days: int) -> Column:
    """What is known of a user at `moment` (ms) from the `days` before it, and whether they come back in as many after.

    Null when the user has no impression in those days. The far end of the later days is included."""
    ms, window = F.col("audit_timestamp"), days * MS_PER_DAY
    inside = (ms >= moment - window) & (ms < moment)
    age = F.when(inside, (F.lit(moment) - ms) / F.lit(float(MS_PER_DAY)))
    day = F.expr(f"shiftleft(1L, CAST(({moment - 1}L - audit_timestamp) DIV {MS_PER_DAY} AS INT))")
    active = F.bit_count(F.bit_or(F.when(inside, day)))
    lately = F.bit_count(F.bit_or(F.when(inside & (age <= 7), day)))
    seen, last = F.count_if(inside), F.min(age)
    values = [last, F.max(age), F.log1p(seen), F.log1p(F.count_if(age <= 3)), F.log1p(F.count_if(age <= 7)), active, F.coalesce(lately, F.lit(0)),
              F.count_if(inside & has_action("feedback")) / seen, F.count_if(inside & has_action("feedback", "Clicked")) / seen,
              F.log1p(last * active)]
    returns = F.count_if((ms >= moment) & (ms <= moment + window)) > 0
    return F.when(seen > 0, F.struct(F.when(returns, 0.0).otherwise(1.0).alias("left"), F.array(*(v.cast("double") for v in values)).alias("features")))


def users_at_risk(imps: DataFrame, moments: dict[str, int], days: int = WAIT_DAYS) -> DataFrame:
    """(moment, user_id, left, features) of the users with an impression in the `days` before each named moment."""
    rows = distinct_by(imps, "impression_id", ["user_id", "audit_timestamp", "feedback"])
    wide = rows.groupBy("user_id").agg(*(activity_at(at, days).alias(name) for name, at in moments.items()))
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("moment"), F.col(name).alias("known")) for name in moments)))
    return wide.select("user_id", each.alias("m")).filter("m.known IS NOT NULL").select("m.moment", "user_id", "m.known.*")


def warn(imps: DataFrame, out_dir: str, days: int = WAIT_DAYS) -> DataFrame:
    """(user_id, left, probability, prediction) of the users at risk `days` before the end of the log.

    The model learns from the users at risk `days` earlier still. Written under `out_dir`: model, scores, metrics
    (AUC, accuracy, precision, recall on the scores), and outlook, the probabilities of the users active in the last
    `days` of the log, whose outcome is open. Without users to learn from, probabilities are null."""
    end = imps.agg(F.max("audit_timestamp")).first()[0] or 0
    moments = {"train": end - 2 * days * MS_PER_DAY, "test": end - days * MS_PER_DAY, "open": end}
    users = written(users_at_risk(imps, moments, days), f"{out_dir}/users").withColumn("features", array_to_vector("features"))
    train = users.filter("moment = 'train'")
    if train.isEmpty():
        scored = users.withColumn("probability", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(labelCol="left", regParam=0.01).fit(train)
        model.write().overwrite().save(f"{out_dir}/model")
        scored = model.transform(users).withColumn("probability", F.get(vector_to_array("probability"), 1))
    scored = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    written(scored.filter("moment = 'open'").select("user_id", "probability"), f"{out_dir}/outlook")
    scores = written(scored.filter("moment = 'test'").select("user_id", "left", "probability", "prediction"), f"{out_dir}/scores")
    binary_metrics(scores, "left", "prediction", "probability").write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return scores


def churn_early_warning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who of the users active two weeks before the end of the log will leave, judged from what was known then."""
    return warn(impressions(spark, data_dir), out_dir or fresh_dir(spark, "early-warning"))

"""Early warning, feed ranking, user segments and the regression backtest: what they may know, and how good they are."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY
from feedlens.operators.metrics import roc_auc
from feedlens.plans import churn, early_warning, ranking
from feedlens.plans.feed import impressions
from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table


@pytest.fixture(scope="module")
def warned(spark, mid_dir):
    out_dir = fresh_dir(spark, "warned")
    return early_warning.churn_early_warning(spark, mid_dir, out_dir), out_dir


def test_warnings_are_right_often_enough(spark, mid_dir, warned):
    scores, out_dir = warned
    labels = churn.churn_labels(spark, mid_dir)
    assert scores.join(labels, "user_id").filter(F.col("left") != F.col("is_churn")).isEmpty()
    at_risk = labels.filter((F.col("days_absent") <= 28)).count()  # an earlier last visit lies before the two weeks
    assert 200 <= scores.count() <= at_risk
    assert roc_auc(scores, "left", "probability").first().auc >= 0.7
    metrics = spark.read.parquet(f"{out_dir}/metrics").first()
    assert metrics.rows == scores.count() and metrics.auc >= 0.7
    outlook = spark.read.parquet(f"{out_dir}/outlook")
    assert outlook.filter("probability NOT BETWEEN 0 AND 1").isEmpty()
    imps = impressions(spark, mid_dir)
    end = imps.agg(F.max("audit_timestamp")).first()[0]
    lately = F.col("audit_timestamp").between(end - 14 * MS_PER_DAY, end - 1)
    assert outlook.count() == imps.filter(lately).select("user_id").distinct().count()


def test_warnings_know_nothing_of_the_following_weeks(spark, mid_dir, warned):
    imps = impressions(spark, mid_dir)
    end = imps.agg(F.max("audit_timestamp")).first()[0]
    past = imps.filter((F.col("audit_timestamp") <= end - 14 * MS_PER_DAY) | (F.col("audit_timestamp") == end))
    blind = {r.user_id: r.probability for r in early_warning.warn(past, fresh_dir(spark, "blind")).collect()}
    seen = {r.user_id: r.probability for r in warned[0].collect()}
    assert blind.keys() == seen.keys() and all(abs(blind[u] - p) < 1e-9 for u, p in seen.items())


def test_activity_windows_at_their_ends(spark):
    day, moment = MS_PER_DAY, 100 * MS_PER_DAY
    times = {1: [moment - 14 * day], 2: [moment - 14 * day - 1], 3: [moment - 1, moment], 4: [moment], 5: [moment - 1, moment + 14 * day],
             6: [moment - 1, moment + 14 * day + 1]}
    rows = [(10 * u + i, u, t, ["Liked", None]) for u, ts in times.items() for i, t in enumerate(ts)]
    table = spark.createDataFrame(rows + rows[:2], "impression_id long, user_id long, audit_timestamp long, feedback array<string>")
    found = {r.user_id: r for r in early_warning.users_at_risk(table, {"now": moment}).collect()}
    assert {u: r.left for u, r in found.items()} == {1: 1.0, 3: 0.0, 5: 0.0, 6: 1.0}
    first = dict(zip(early_warning.FEATURES, found[1].features))
    assert first["days_since_last"] == 14 and first["active_days"] == 1 and first["active_days_7_days"] == 0 and first["like_share"] == 1


def test_early_warning_without_past_users(spark, small_dir):
    imps = impressions(spark, small_dir)
    last = imps.filter(F.col("audit_timestamp") > imps.agg(F.max("audit_timestamp")).first()[0] - 20 * MS_PER_DAY)
    scores = early_warning.warn(last, fresh_dir(spark, "no-past"))
    assert scores.filter("probability IS NOT NULL OR prediction <> 0").isEmpty() and not scores.isEmpty()
    assert early_warning.warn(imps.limit(0), fresh_dir(spark, "nobody")).isEmpty()


def test_feed_ranking_ignores_later_likes_and_finds_liked_objects(spark, small_dir):
    """Made-up impressions: one object in ten is liked by most who see it."""
    spark_rows = spark.range(12_000).selectExpr(
        "id AS impression_id", "pmod(xxhash64(id), 60) AS user_id", "pmod(xxhash64(id, 1), 40) AS object_id", f"id * {30 * MS_PER_DAY // 12_000} AS audit_timestamp",
        *(f"CAST(IF(id % 7 = 0, NULL, id % 13) AS DOUBLE) AS {c}" for c in ranking.NUMBERS))
    liked = spark_rows.withColumn("liked", F.expr("IF(pmod(xxhash64(impression_id, 2), 100) < IF(object_id % 10 = 0, 80, 10), 1D, 0D)"))
    begin = 16 * MS_PER_DAY
    model_dir = fresh_dir(spark, "ranking")
    ranking.fit(liked.filter(F.col("audit_timestamp") <= begin), model_dir)
    later = liked.filter(F.col("audit_timestamp") > begin)
    ranked = ranking.rank_feed(later, model_dir)
    assert roc_auc(ranked, "liked", "probability").first().auc > 0.7
    blind = ranking.rank_feed(later.withColumn("liked", F.lit(0.0)), model_dir).select("impression_id", F.col("probability").alias("p"))
    assert ranked.join(blind, "impression_id").filter("probability <> p").isEmpty() and blind.count() == later.count()
    feeds = ranked.toPandas().assign(date=lambda d: d.audit_timestamp // MS_PER_DAY)
    for _, feed in feeds.groupby(["user_id", "date"]):
        feed = feed.sort_values("feed_rank")
        assert feed.feed_rank.tolist() == list(range(1, len(feed) + 1))
        assert feed.sort_values(["probability", "impression_id"], ascending=[False, True]).index.equals(feed.index)


def test_feed_ranking_query_covers_the_last_two_weeks(spark, small_dir):
    found = ranking.feed_like_ranking(spark, small_dir)
    imps = impressions(spark, small_dir)
    begin = imps.agg(F.max("audit_timestamp")).first()[0] - 14 * MS_PER_DAY
    assert found.count() == imps.filter(F.col("audit_timestamp") > begin).select("impression_id").distinct().count()

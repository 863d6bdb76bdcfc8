"""Physical plans: scans read only the needed columns and push filters down, top-k runs before the
shuffle, restriction to top-n lists is a broadcast semi join, and scalar work has no row-at-a-time
Python UDF."""

import os

import pytest

from feedlens.plans import catalog, churn, feed, search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_top_k_prunes_columns_and_limits_before_shuffle(spark, data_dir):
    text = plan(feed.top_liked_objects_per_type(spark, data_dir))
    assert "ReadSchema: struct<impression_id:bigint,object_id:bigint,object_type:string,feedback:array<string>>" in text
    assert text.count("WindowGroupLimit") >= 2


def test_top_n_restriction_is_broadcast_semi_join(spark, data_dir):
    text = plan(feed.hourly_activity_top_users(spark, data_dir))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "TakeOrderedAndProject" in text


def test_catalog_filters_reach_the_scan(spark, data_dir):
    text = plan(catalog.catalog_link_extraction(spark, data_dir))
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(http_status), EqualTo(kind,listing)" in text


@pytest.mark.parametrize("query", [feed.top_user_impressions, feed.impression_random_sample, churn.churn_labels,
                                   churn.churn_rate_by_country, churn.churn_undersample,
                                   search.search_quality_metrics, search.clicked_item_counts])
def test_no_row_at_a_time_python(spark, data_dir, query):
    text = plan(query(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("query", [feed.hourly_activity_top_users, churn.churn_labels, search.search_quality_by_day,
                                   feed.impressions_clean_load])
def test_results_ignore_session_time_zone(spark, data_dir, query):
    def rows():
        df = query(spark, data_dir)
        casts = [df[c].cast("long").alias(c) if t == "timestamp" else df[c] for c, t in df.dtypes]
        return sorted((tuple(r) for r in df.select(*casts).collect()), key=repr)

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("query", [feed.impression_random_sample, churn.churn_training_split, search.search_log_apply_edits,
                                   feed.top_liked_objects_per_type, catalog.catalog_refresh_upsert])
def test_results_ignore_shuffle_partitions(spark, data_dir, query):
    def rows():
        return sorted((tuple(r) for r in query(spark, data_dir).collect()), key=repr)

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert rows() == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

"""Stream jobs on a path that is not a local folder name, with files in any order and a restart, against the
batch results. A `viewfs` mount of a temporary folder stands for shared storage."""

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.relational import distinct_by
from feedlens.plans import catalog, search
from feedlens.sources.files import exists
from feedlens.sources.tables import read_table
from feedlens.streaming import catalog as catalog_stream
from feedlens.streaming import impressions
from feedlens.streaming import search as search_stream
from feedlens.streaming.runner import latest_snapshot, snapshots


@pytest.fixture(scope="module")
def shared(spark):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tests.link./data", "file://" + tempfile.mkdtemp(prefix="shared-"))
    return "viewfs://tests/data"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stage(df, path, key, parts=3):
    """`df` as one file per part, dealt by a hash, so that arrival order means nothing."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(path)


def test_hourly_counts_take_files_in_any_order(spark, small_dir, shared):
    imps = read_table(spark, small_dir, "impressions")
    copies = imps.limit(50).withColumn("owner_type", F.lit("made-up copy"))  # dealt to other files than their originals
    stage(imps.unionByName(copies), f"{shared}/imps", "owner_type")
    stage(imps, f"{shared}/imps", "impression_id", 2)
    for stop in (2, None):
        impressions.run_hourly_counts(spark, f"{shared}/imps", f"{shared}/hourly", f"{shared}/hourly-ckpt", stop_after_batches=stop)
    expected = impressions.hourly_counts(distinct_by(imps, "impression_id"))
    assert len(snapshots(spark, f"{shared}/hourly")) == 5
    assert rows(latest_snapshot(spark, f"{shared}/hourly").select(*expected.columns)) == rows(expected)


def test_catalog_and_search_log_equal_the_batch_jobs(spark, small_dir, shared):
    stage(read_table(spark, small_dir, "catalog_pages"), f"{shared}/pages", "page_id", 2)
    catalog_stream.run_catalog_stream(spark, f"{shared}/pages", f"{shared}/catalog-state", f"{shared}/catalog", f"{shared}/catalog-ckpt")
    expected = catalog.catalog_refresh_upsert(spark, small_dir)
    assert rows(catalog_stream.current_catalog(spark, f"{shared}/catalog").select(*expected.columns)) == rows(expected)

    stage(read_table(spark, small_dir, "search_requests"), f"{shared}/requests", "search_id", 2)
    stage(read_table(spark, small_dir, "search_edits"), f"{shared}/edits", "edit_id", 2)
    search_stream.run_search_stream(spark, f"{shared}/requests", f"{shared}/edits", f"{shared}/log-state", f"{shared}/log", f"{shared}/log-ckpt")
    expected = search.merged_log(spark, small_dir)
    assert rows(search_stream.current_log(spark, f"{shared}/log").select(*expected.columns)) == rows(expected)


def test_written_search_log_and_its_rejects(spark, small_dir, shared):
    found = search.search_log_validation(spark, small_dir, f"{shared}/validated")
    counts = {r.valid: r["count"] for r in found.groupBy("valid").count().collect()}
    assert spark.read.parquet(f"{shared}/validated/log").count() == counts[True]
    assert spark.read.parquet(f"{shared}/validated/rejected").filter("reason IS NOT NULL").count() == counts.get(False, 0)
    assert exists(spark, f"{shared}/validated/log") and not exists(spark, f"{shared}/nothing")

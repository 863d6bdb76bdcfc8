"""Hourly impression counts kept current while the impression log is read as a stream.

Delivery retries repeat a row with the same arrival time. The ids counted so far are kept by arrival date, and a
micro-batch is compared only with the dates it holds, so a copy is recognised however late and in whatever order
files arrive, and no impression is dropped for lateness. Each micro-batch adds its counts to the previous
snapshot, a small table of hours times types, and writes a new one under the batch id. A retried batch ignores
what it wrote before, so it neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import has_action, hour_start
from feedlens.sources.files import written_versions
from feedlens.sources.tables import IMPRESSIONS
from feedlens.streaming.runner import file_stream, read_snapshot, run_batches, snapshots, write_snapshot

KEYS = ("hour_start", "object_type")


def hourly_counts(rows: DataFrame) -> DataFrame:
    """(hour_start, object_type, impressions, likes) over distinct impressions (batch or stream)."""
    return (rows.groupBy(hour_start("audit_timestamp").alias("hour_start"), "object_type")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count_if(has_action("feedback")).alias("likes")))


def unseen(spark: SparkSession, batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The batch's impressions that no earlier batch held, once each; their ids are stored for later batches."""
    rows = batch.dropDuplicates(["impression_id"]).withColumn("arrived", F.to_date("received_at"))
    earlier = [f"{seen_dir}/batch={b}" for b in written_versions(spark, seen_dir, "batch=") if b < batch_id]
    if earlier:
        dates = [r.arrived for r in rows.select("arrived").distinct().collect()]
        seen = (spark.read.schema("impression_id long, arrived date").option("basePath", seen_dir).parquet(*earlier)
                .filter(F.col("arrived").isin([d for d in dates if d]) | F.col("arrived").isNull()))
        rows = rows.join(seen.select("impression_id"), "impression_id", "left_anti")
    rows.select("impression_id", "arrived").write.mode("overwrite").partitionBy("arrived").parquet(f"{seen_dir}/batch={batch_id}")
    return rows


def add_counts(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write the previous snapshot plus the counts of the batch's new impressions as snapshot `batch_id`."""
    batch = batch.select("impression_id", "received_at", "audit_timestamp", "object_type", "feedback").persist()
    counts = hourly_counts(unseen(spark, batch, batch_id, f"{table_dir}/seen"))
    versions = snapshots(spark, table_dir, before=batch_id)
    if versions:
        counts = counts.unionByName(read_snapshot(spark, table_dir, versions[-1]))
    write_snapshot(counts.groupBy(*KEYS).agg(F.sum("impressions").alias("impressions"), F.sum("likes").alias("likes")),
                   table_dir, batch_id)
    batch.unpersist()


def run_hourly_counts(spark: SparkSession, source_dir: str | DataFrame, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1, stop_after_batches: int | None = None) -> None:
    """Stream the impression log, in any order, into the hourly count table until all available rows are
    processed; resumable from `checkpoint_dir`."""
    stream = file_stream(spark, source_dir, IMPRESSIONS, max_files_per_trigger)
    run_batches(stream, lambda batch, batch_id: add_counts(spark, batch, batch_id, table_dir),
                checkpoint_dir, stop_after_batches)

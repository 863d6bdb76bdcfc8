"""Running a stream to completion with `foreachBatch`, and snapshot folders for its results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.files import written_versions


class StopAfterBatches(RuntimeError):
    """Raised inside a micro-batch to stop a stream the way a crash would: the batch is not committed."""


def run_batches(stream: DataFrame, fn, checkpoint_dir: str, stop_after_batches: int | None = None,
                output_mode: str = "append", all_at_once: bool = True) -> None:
    """Run `fn(batch, batch_id)` on every micro-batch until all available input is processed.

    `all_at_once` fixes at the start what is available; sources that only tell their next batch need False.
    Progress is kept in `checkpoint_dir`, so a rerun resumes after the last committed batch. With
    `stop_after_batches`, the query fails at the start of the next batch instead, leaving that batch
    uncommitted, so a restart from the same checkpoint must pick it up."""
    done = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and len(done) >= stop_after_batches:
            raise StopAfterBatches(f"stopped before batch {batch_id}")
        fn(batch, batch_id)
        done.append(batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start() if all_at_once else writer.start()
    try:
        if all_at_once:
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
    except Exception:
        if stop_after_batches is None or len(done) < stop_after_batches:
            raise


def file_stream(spark: SparkSession, source: str | DataFrame, schema, max_files_per_trigger: int) -> DataFrame:
    """`source` itself when it is a streaming DataFrame, such as a topic, else the Parquet folder as a stream."""
    if isinstance(source, DataFrame):
        return source
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def snapshots(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Completed snapshot versions (folders v=<n> with a success marker) under `root`, ascending."""
    return [i for i in written_versions(spark, root, "v=") if before is None or i < before]


def read_snapshot(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(root, f"v={version}"))


def latest_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame:
    versions = snapshots(spark, root)
    if not versions:
        raise FileNotFoundError(f"no snapshot in {root}")
    return read_snapshot(spark, root, versions[-1], schema)


def write_snapshot(df: DataFrame, root: str, version: int) -> None:
    """Write snapshot `version`; a retried batch overwrites its own snapshot, older ones stay intact."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))

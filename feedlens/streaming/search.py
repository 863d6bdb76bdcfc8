"""Keep the search log (and its click-quality metrics) current while records and edits arrive as
streams.

Records and edits are read from two folders, tagged and unioned into one stream. Every micro-batch
appends its rows to state tables under its batch id, then recomputes the log rows of only the search
ids it touched, from all records and edits stored for them, with the same merge as the batch job. Edits
therefore take effect in sent_at order even when an earlier-sent edit, or the record itself, arrives
later, and the result does not depend on how arrivals are cut into batches. State and log are split by a
hash of the search id, and a batch reads and writes only the parts that hold its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.search import LOG_COLUMNS, merge_edits, quality_counts, quality_from_counts, rejection_reason
from feedlens.sources.tables import SEARCH_EDITS, SEARCH_REQUESTS
from feedlens.streaming.keyed import PARTS, BatchState, read_keyed, replace_keys
from feedlens.streaming.runner import file_stream, latest_snapshot, read_snapshot, run_batches, snapshots, write_snapshot

_EDIT_COLUMNS = tuple(SEARCH_EDITS.fieldNames())
_RECORD_COLUMNS = tuple(SEARCH_REQUESTS.fieldNames())


def tagged_stream(spark: SparkSession, records_dir: str | DataFrame, edits_dir: str | DataFrame, max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of both inputs: kind, search_id, and each input's columns packed in a struct."""
    records = file_stream(spark, records_dir, SEARCH_REQUESTS, max_files_per_trigger)
    edits = file_stream(spark, edits_dir, SEARCH_EDITS, max_files_per_trigger)
    r = records.select(F.lit("record").alias("kind"), "search_id", F.struct(*_RECORD_COLUMNS).alias("record"),
                       F.lit(None).cast(SEARCH_EDITS).alias("edit"))
    e = edits.select(F.lit("edit").alias("kind"), "search_id", F.lit(None).cast(SEARCH_REQUESTS).alias("record"),
                     F.struct(*_EDIT_COLUMNS).alias("edit"))
    return r.unionByName(e)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, log_root: str,
                metrics_root: str | None = None, parts: int = PARTS) -> None:
    batch = batch.persist()
    state = BatchState(spark, state_dir, batch_id, parts)
    state.append("records", batch.filter(F.col("kind") == "record").select("record.*"), "search_id")
    state.append("edits", batch.filter(F.col("kind") == "edit").select("edit.*"), "search_id")
    touched = state.keys(batch.select("search_id"))
    batch.unpersist()
    records, edits = state.find("records", touched), state.find("edits", touched)
    valid = records.withColumn("reason", rejection_reason()).filter(F.col("reason").isNull()).select(*LOG_COLUMNS)
    fresh = merge_edits(valid, edits)
    replace_keys(fresh, touched, log_root, batch_id)
    if metrics_root is not None:
        update_metrics(spark, metrics_root, batch_id, read_keyed(spark, log_root, fresh.schema, touched, before=batch_id),
                       read_keyed(spark, log_root, fresh.schema, touched))


def update_metrics(spark: SparkSession, metrics_root: str, batch_id: int, replaced: DataFrame,
                   fresh: DataFrame) -> None:
    """The metric counts are sums over records, so each batch subtracts the counts of the records it
    replaced and adds those of their new versions: the update costs the batch, not the whole log."""
    new = quality_counts(fresh)
    cols = new.columns
    parts = [new, quality_counts(replaced).select(*[(-F.col(c)).alias(c) for c in cols])]
    previous = snapshots(spark, metrics_root, before=batch_id)
    if previous:
        parts.append(read_snapshot(spark, metrics_root, previous[-1]).select(*cols))
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    total = total.agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    write_snapshot(total, metrics_root, batch_id)


def run_search_stream(spark: SparkSession, records_dir: str | DataFrame, edits_dir: str | DataFrame, state_dir: str, log_root: str,
                      checkpoint_dir: str, metrics_root: str | None = None, max_files_per_trigger: int = 1,
                      stop_after_batches: int | None = None, parts: int = PARTS) -> None:
    """Merge both streams into the log (and metrics snapshots) until all files are processed.

    `parts` is how many parts state and log are split into; it must stay the same when the stream is resumed."""
    stream = tagged_stream(spark, records_dir, edits_dir, max_files_per_trigger)
    run_batches(stream, lambda b, i: merge_batch(spark, b, i, state_dir, log_root, metrics_root, parts),
                checkpoint_dir, stop_after_batches)


def current_log(spark: SparkSession, log_root: str) -> DataFrame:
    records, edits = (spark.createDataFrame([], s) for s in (SEARCH_REQUESTS, SEARCH_EDITS))
    return read_keyed(spark, log_root, merge_edits(records.select(*LOG_COLUMNS), edits).schema)


def current_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    """Search count, cumulative click-through rates and average clicked position of the current log."""
    return quality_from_counts(latest_snapshot(spark, metrics_root))

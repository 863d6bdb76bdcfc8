"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 60_000  # labelled rows that a classifier learns from, at most


def held_out(doc_id: str) -> Column:
    """True for the fifth of all ids that is kept for measuring quality."""
    return F.coalesce(fold(doc_id) == 0, F.lit(False))


def fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def training_texts(docs: DataFrame, labels: DataFrame, target: str, most: int = MAX_LABELS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label, fold) of labelled documents that are not held out.

    At most `most` labels take part, those with the smallest hashes of their ids. That bound makes the label
    table small enough to broadcast, so no text is shuffled to find its label."""
    chosen = (labels.filter(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max(target).alias("label"))
              .orderBy(F.xxhash64(F.lit(target), "_id"), "_id").limit(most))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), "_id").select("text", "label", fold("_id").alias("fold"))

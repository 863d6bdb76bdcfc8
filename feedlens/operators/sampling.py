"""Seeded samples and splits that do not depend on partitioning, file order or cluster size.

Every random draw is `seeded_uniform(seed, id)`: a hash of the seed and a row id, so a rerun on any
layout picks the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import seeded_bits, seeded_uniform

# Rows are first placed in 2^20 buckets by the top 20 of their 32 hash bits; only the bucket that
# straddles a split boundary is ranked row by row.
_BUCKET_SHIFT = 12


def seeded_sample(df: DataFrame, id_col: str, n: int, seed: int = 1234,
                  u_col: str = "u", rank_col: str = "sample_rank") -> DataFrame:
    """The n rows with the smallest seeded_uniform(seed, id), ties by id, numbered 1..n.

    Plans as a per-partition top-n merged once (TakeOrderedAndProject); only n rows reach one task.
    """
    scored = df.withColumn(u_col, seeded_uniform(seed, id_col))
    kept = scored.orderBy(F.col(u_col), F.col(id_col)).limit(n)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(u_col), F.col(id_col))))


def random_split(df: DataFrame, id_col: str, train_weight: float = 0.7, seed: int = 1234,
                 split_col: str = "split") -> DataFrame:
    """Independent per-row assignment: 'train' when seeded_uniform(seed, id) < train_weight."""
    u = seeded_uniform(seed, id_col)
    return df.withColumn(split_col, F.when(u < F.lit(train_weight), "train").otherwise("test"))


def _exact_floor_share(n, ratio: float):
    """floor(ratio * n) in decimal arithmetic: 0.7 * 170 is 119, not the 118.99999999999999 of doubles."""
    share = F.lit(Decimal(repr(ratio)))
    return F.floor(n.cast("decimal(38,0)") * share).cast("long")


def exact_split(df: DataFrame, id_col: str, ratio: float, seed: int, by: Sequence[str] = (),
                split_col: str = "split") -> DataFrame:
    """Within each group of `by`, order rows by (seeded_uniform(seed, id), id); the first
    floor(ratio * n) rows are 'train', the rest 'test'.

    No global sort: rows are counted per hash bucket (a bounded table of at most 2^20 rows per group),
    cumulative counts locate the one bucket that holds the boundary, and only that bucket's rows are
    ranked. Rows of all other buckets are decided by their bucket alone.
    """
    by = list(by)
    bits = seeded_bits(seed, id_col)
    rows = df.withColumn("_bits", bits).withColumn("_bucket", F.shiftright(F.col("_bits"), _BUCKET_SHIFT))

    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    counts = (counts
              .withColumn("_cum", F.sum("_n").over(w_cum))
              .withColumn("_total", F.sum("_n").over(w_all))
              .withColumn("_target", _exact_floor_share(F.col("_total"), ratio))
              .withColumn("_before", F.col("_cum") - F.col("_n")))
    # The boundary bucket is the first whose cumulative count reaches the target; when the target is
    # 0 it is the first bucket, and every row there falls after the boundary.
    boundary = (counts.filter(F.col("_cum") >= F.col("_target"))
                .groupBy(*by)
                .agg(F.min_by(F.struct("_bucket", "_before", "_target"), F.col("_bucket")).alias("_b"))
                .select(*by, "_b._bucket", "_b._before", "_b._target")
                .withColumnRenamed("_bucket", "_b_bucket"))
    # One row per group: bounded by the number of groups (labels), so it is broadcast.
    marked = rows.join(F.broadcast(boundary), on=by, how="left") if by else rows.crossJoin(F.broadcast(boundary))
    decided = marked.withColumn(
        split_col,
        F.when(F.col("_b_bucket").isNull(), "test")
        .when(F.col("_bucket") < F.col("_b_bucket"), "train")
        .when(F.col("_bucket") > F.col("_b_bucket"), "test"),
    )
    settled = decided.filter(F.col(split_col).isNotNull())
    edge = decided.filter(F.col(split_col).isNull())
    w_edge = Window.partitionBy(*by).orderBy("_bits", id_col)
    edge = edge.withColumn(
        split_col,
        F.when(F.col("_before") + F.row_number().over(w_edge) <= F.col("_target"), "train").otherwise("test"),
    )
    helper = ["_bits", "_bucket", "_b_bucket", "_before", "_target"]
    return settled.unionByName(edge).drop(*helper)


def undersample(df: DataFrame, id_col: str, label_col: str, seed: int = 1234,
                mode: str = "total", class_counts: DataFrame | None = None) -> DataFrame:
    """Keep every row of label 1.0 and each row of label 0.0 when seeded_uniform(seed, id) < rate.

    mode "total": rate = positives / all rows (the default churn thinning; classes stay
    unbalanced). mode "balanced": rate = positives / negatives, capped at 1.
    The class counts are one aggregated row, joined back by broadcast; `class_counts` may supply that
    row (columns _p, _q, _n) from a smaller table, so that `df` is scanned once.
    """
    counts = class_counts if class_counts is not None else df.agg(
        F.count_if(F.col(label_col) == 1.0).alias("_p"),
        F.count_if(F.col(label_col) == 0.0).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
    )
    if mode == "total":
        rate = F.try_divide(F.col("_p"), F.col("_n"))
    elif mode == "balanced":
        rate = F.least(F.try_divide(F.col("_p"), F.col("_q")), F.lit(1.0))
    else:
        raise ValueError(f"unknown undersampling mode {mode!r}")
    rated = df.crossJoin(F.broadcast(counts.select(rate.alias("_rate"))))
    keep = (F.col(label_col) == 1.0) | ((F.col(label_col) == 0.0) & (seeded_uniform(seed, id_col) < F.col("_rate")))
    return rated.filter(keep).drop("_rate")

"""Column profiles: exact quantiles, histograms, missing and distinct counts.

The operators work on a long table (group columns, one value column), produced by `melt`, so one
plan profiles every column at once instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str = "column_name",
         value_col: str = "value") -> DataFrame:
    """Unpivot `value_cols` (one type) into (id_cols..., name_col, value_col) rows."""
    return df.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def exact_quantiles(long_df: DataFrame, group: Sequence[str], value_col: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, ranges: int = 256) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p * (n - 1) of the sorted values.

    Nulls are ignored. Values are reduced to (value, count) pairs with a partial aggregation. Each
    group's distinct values are then cut into up to `ranges` value ranges at approximate quantiles
    (which only balance the work; they do not affect the result); every (group, range) runs its own
    running count, offset by the counts of the ranges below it, so no task sorts a whole group.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    group = list(group)
    v = F.col(value_col)
    vc = (long_df.filter(v.isNotNull())
          .groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("_c")))
    fractions = [i / ranges for i in range(1, ranges)]
    edges = vc.groupBy(*group).agg(F.percentile_approx(value_col, fractions, 10000).alias("_edges"))
    ranged = (vc.join(edges, on=group) if group else vc.crossJoin(edges))
    ranged = ranged.withColumn("_r", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")
    per_range = ranged.groupBy(*group, "_r").agg(F.sum("_c").alias("_rn"))
    w_below = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (per_range.withColumn("_off", F.coalesce(F.sum("_rn").over(w_below), F.lit(0)))
                 .withColumn("_n", F.sum("_rn").over(Window.partitionBy(*group))))
    w_run = Window.partitionBy(*group, "_r").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.join(per_range, on=group + ["_r"])
              .withColumn("_end", F.col("_off") + F.sum("_c").over(w_run))
              .withColumn("_start", F.col("_end") - F.col("_c")))

    def inside(k: Column) -> Column:
        return (F.col("_start") <= k) & (k < F.col("_end"))

    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(inside(lo), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(inside(hi), v)).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_f{i}"))
    out = ranked.groupBy(*group).agg(*aggs)
    cols = [F.col(g) for g in group]
    for i, name in enumerate(names):
        lo_v, hi_v, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return out.select(*cols)


def histogram(long_df: DataFrame, group: Sequence[str], value_col: str, bins: int = 150) -> DataFrame:
    """Equal-width histogram per group over present values, with every bucket 0..bins listed.

    lo = min, width = (max - lo) / bins, bucket = floor((x - lo) / width), so the maximum lands in
    bucket `bins`; a zero width puts every value in bucket 0. Groups without values have no rows.
    The per-group minimum and maximum are one row per group and joined back by broadcast.
    """
    group = list(group)
    present = long_df.filter(F.col(value_col).isNotNull())
    stats = (present.groupBy(*group)
             .agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
             .withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    x = F.col(value_col)
    bucket = (F.when(F.col("_width") == 0, F.lit(0))
              .when(x == F.col("_hi"), F.lit(bins))
              .otherwise(F.floor((x - F.col("_lo")) / F.col("_width"))).cast("int"))
    counts = (present.join(F.broadcast(stats), on=group)
              .groupBy(*group, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select(*group, "_lo", "_width", F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("bucket"))
    return (grid.join(counts, on=group + ["bucket"], how="left")
            .select(*group, "bucket",
                    (F.col("_lo") + F.col("bucket") * F.col("_width")).alias("left_edge"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def comparable_text(c: Column, dtype: str) -> Column:
    """A text form of a value that is equal exactly when the values are equal, for counting distinct
    values of differently typed columns in one pass. -0.0 and 0.0 compare equal, as in SQL."""
    if dtype in ("double", "float"):
        return (c + F.lit(0.0)).cast("string")
    if dtype.startswith("array") or dtype.startswith("struct") or dtype.startswith("map"):
        return F.to_json(c)
    return c.cast("string")


def series_per_key(df: DataFrame, key: str, order_col: str, value_col: str,
                   order_name: str, value_name: str, total_name: str = "total") -> DataFrame:
    """Per key, aligned arrays of `order_col` (ascending) and `value_col`, and the sum of the values.

    The sort is inside the aggregate, so the result does not depend on an earlier ordering.
    """
    packed = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order_col, value_col))).alias("_s"))
    return packed.select(
        key,
        F.transform("_s", lambda s: s[order_col]).alias(order_name),
        F.transform("_s", lambda s: s[value_col]).alias(value_name),
        F.aggregate("_s", F.lit(0).cast("long"), lambda acc, s: acc + s[value_col]).alias(total_name),
    )


def value_counts(df: DataFrame, keys: Sequence[str], drop_missing: bool = False, count_col: str = "count") -> DataFrame:
    """Rows per key combination; a null (or NaN) key forms its own group unless `drop_missing`."""
    if drop_missing:
        for k in keys:
            c = F.col(k)
            df = df.filter(c.isNotNull() & ~F.isnan(c)) if dict(df.dtypes)[k] in ("double", "float") else df.filter(c.isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def vector_mean(df: DataFrame, values: str, by: Sequence[str] = (), out: str = "mean") -> DataFrame:
    """Element-wise mean of an array column per `by` group (slot by slot, partial-then-final)."""
    by = list(by)
    slots = df.select(*by, F.posexplode(values).alias("_i", "_v"))
    means = slots.groupBy(*by, "_i").agg(F.avg("_v").alias("_m"))
    packed = means.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_i", "_m"))).alias("_s"))
    return packed.select(*by, F.transform("_s", lambda s: s["_m"]).alias(out))

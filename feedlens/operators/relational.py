"""Ranking, top-k and restriction operators.

Top-k lists are bounded by k, so they are the only tables broadcast here: a semi join against them
never shuffles the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for inputs whose rows repeated under one key are identical copies.

    Columns are pruned before the shuffle, which is hash-partitioned on the key and therefore even.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys(keys + list(columns)))
    return df.dropDuplicates(keys)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order`, which must end in a unique tie-breaker.

    Spark plans `row_number() <= k` as a WindowGroupLimit, which also runs before the shuffle, so each
    partition sends at most k rows per group, however large or skewed the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_n_keys(df: DataFrame, key: str, n: int, count_col: str = "n",
               where: Column | None = None, distinct_on: str | None = None) -> DataFrame:
    """The n keys with the most rows (or distinct `distinct_on` values), count descending then key ascending.

    The count is a partial-then-final aggregation, so a hot key costs one row per partition before the
    shuffle; the ordering is a per-partition top-n merged once.
    """
    if where is not None:
        df = df.filter(where)
    measure = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(measure.alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose key is in `keys`, a table bounded by construction (a top-n list).

    The bounded side is broadcast, so the large side is filtered in place without a shuffle.
    """
    return df.join(F.broadcast(keys.select(key)), on=key, how="left_semi")


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small, bounded table (a top-n result) 1..n in `order`."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

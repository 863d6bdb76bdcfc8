"""Helpers the text operators share: reading inputs, cutting lineage with a written table, free column
names, and running totals over keys too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import fresh_dir
from feedlens.sources.tables import table_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Later steps scan the file instead of recomputing `df`, and a lost executor costs no recomputation. What was
    shuffled to work out `df` is dropped at once, so that the disk holds one step's shuffles at a time."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores added until `df` has no column of that name (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def total_before(df: DataFrame, key: str, bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of the same key that precede the row.

    Rows are ordered by `bucket` (an int that rises with `order`), then by `order`. Totals per bucket give
    each bucket its start, so only the rows of one bucket are sorted together, however many a key has."""
    rows = df.withColumn("_bucket", bucket)
    starts = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(key, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (rows.join(starts, [key, "_bucket"]).withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_start", "_inside"))

"""Stream state split into parts by a hash of its key, so that a micro-batch reads and writes only the parts that
its keys fall in, however large the state has grown.

There are two kinds of table. A log (`BatchState`) only gains rows; each batch keeps its own under its id. A keyed
table holds the present rows of each key: every version stores only the parts that its batch changed, and an index
names the version that holds each part. A batch that is run again overwrites what it wrote and nothing else.

The number of parts is fixed for the life of a table. Choose it so that a part stays below about a gigabyte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import written
from feedlens.sources.files import numbered_folders
from feedlens.streaming.runner import read_snapshot, snapshots, write_snapshot

PARTS = 32


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")


def write_parts(rows: DataFrame, path: str, key: str, parts: int) -> None:
    """One folder per part; a part with a very frequent key is written by several tasks."""
    rows.select("*", part_of(key, parts)).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path)


class BatchKeys:
    """Distinct values of a key column, written to `path`, and the numbers of the parts they fall in."""

    def __init__(self, rows: DataFrame, path: str, parts: int):
        (self.column,), self.count = rows.columns, parts
        self.rows = written(rows.distinct(), path)
        self.parts = sorted(r.part for r in self.rows.select(part_of(self.column, parts)).distinct().collect())


class BatchState:
    """The logs under `root` as one micro-batch sees them: with its own rows and those of all batches before."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int, parts: int = PARTS):
        self.spark, self.root, self.batch_id, self.parts = spark, root, batch_id, parts
        self.schemas: dict[str, T.StructType] = {}
        self.key_sets = 0

    def append(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Stores the batch's rows in the log `name`, split by `key`, and returns them read back."""
        path = f"{self.root}/{name}/batch_id={self.batch_id}"
        write_parts(rows, path, key, self.parts)
        self.schemas[name] = rows.schema
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def keys(self, rows: DataFrame) -> BatchKeys:
        self.key_sets += 1
        return BatchKeys(rows, f"{self.root}/keys/{self.key_sets}", self.parts)

    def find(self, name: str, keys: BatchKeys) -> DataFrame:
        """The rows of the log `name`, which the batch has appended to, that have one of the keys it is split by."""
        schema = self.schemas[name]
        rows = self.spark.read.schema(T.StructType([*schema, T.StructField("part", T.IntegerType())])).parquet(f"{self.root}/{name}")
        return rows.filter(F.col("part").isin(keys.parts)).join(keys.rows, keys.column, "left_semi").select(*schema.names)


def part_versions(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The version that holds each non-empty part of the keyed table, now or before a version was written."""
    versions = snapshots(spark, f"{root}/index", before)
    return {r.part: r.version for r in read_snapshot(spark, f"{root}/index", versions[-1]).collect()} if versions else {}


def read_keyed(spark: SparkSession, root: str, schema: T.StructType, keys: BatchKeys | None = None, before: int | None = None) -> DataFrame:
    """The keyed table's rows, or only those of `keys`; as they are now or were before a version was written."""
    held = part_versions(spark, root, before)
    paths = [f"{root}/v={v}/part={p}" for p, v in sorted(held.items()) if keys is None or p in keys.parts]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows if keys is None else rows.join(keys.rows, keys.column, "left_semi").select(*schema.names)


def replace_keys(fresh: DataFrame, keys: BatchKeys, root: str, version: int) -> None:
    """Puts `fresh`, whose keys are all among `keys`, in place of the rows that the keyed table has for `keys`."""
    spark, held = fresh.sparkSession, part_versions(fresh.sparkSession, root, before=version)
    changed = [f"{root}/v={held[p]}/part={p}" for p in keys.parts if p in held]
    if changed:
        others = spark.read.schema(fresh.schema).parquet(*changed).join(keys.rows, keys.column, "left_anti")
        fresh = fresh.unionByName(others)
    write_parts(fresh, f"{root}/v={version}", keys.column, keys.count)
    now = {p: v for p, v in held.items() if p not in keys.parts}
    now |= dict.fromkeys(numbered_folders(spark, f"{root}/v={version}", "part="), version)
    write_snapshot(spark.createDataFrame(sorted(now.items()), "part int, version int").coalesce(1), f"{root}/index", version)

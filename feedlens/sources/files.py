"""Looking up written folders through Spark's file systems, so that local and shared paths behave alike.

A folder that is absent is reported as such; one that cannot be read raises."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _open(spark, path)
    return system.exists(found)


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ascending n of the folders `prefix`n under `root`."""
    system, found = _open(spark, root)
    if not system.exists(found):
        return []
    names = [s.getPath().getName() for s in system.listStatus(found)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def written_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Those of the numbered folders that were written to the end (success marker)."""
    return [v for v in numbered_folders(spark, root, prefix) if exists(spark, f"{root}/{prefix}{v}/_SUCCESS")]

"""Stream state split by key: a batch leaves the parts alone that hold none of its keys."""

from pyspark.sql import functions as F

from feedlens.session import fresh_dir
from feedlens.streaming.keyed import BatchState, part_versions, read_keyed, replace_keys

SCHEMA = "k string, n int"


def test_only_parts_of_the_batch_are_read_and_written(spark):
    root, table = fresh_dir(spark, "state"), fresh_dir(spark, "keyed")
    first = BatchState(spark, root, 0, parts=8)
    rows = first.append("log", spark.createDataFrame([(f"k{i}", i) for i in range(100)], SCHEMA), "k")
    replace_keys(rows, first.keys(rows.select("k")), table, 0)
    assert part_versions(spark, table) == dict.fromkeys(range(8), 0)

    for _ in range(2):  # the second time as a retry
        second = BatchState(spark, root, 1, parts=8)
        batch = second.append("log", spark.createDataFrame([("k7", 700)], SCHEMA), "k")
        keys = second.keys(batch.select("k"))
        replace_keys(batch, keys, table, 1)
    (part,) = keys.parts
    found = second.find("log", keys)
    assert sorted(r.n for r in found.collect()) == [7, 700]
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    assert f"= {part})" in scan.split("PartitionFilters")[1]
    versions = part_versions(spark, table)
    assert versions == {p: int(p == part) for p in range(8)}
    now = read_keyed(spark, table, rows.schema)
    assert {r.k: r.n for r in now.collect()} == {f"k{i}": 700 if i == 7 else i for i in range(100)}
    assert now.count() == 100
    assert [r.n for r in read_keyed(spark, table, rows.schema, keys, before=1).collect()] == [7]
    written = spark.read.parquet(f"{table}/v=1").select("part").distinct().collect()
    assert [r.part for r in written] == [part]


def test_removed_and_missing_keys(spark):
    root, table = fresh_dir(spark, "state"), fresh_dir(spark, "keyed")
    rows = spark.createDataFrame([("a", 1), (None, 2)], SCHEMA)
    state = BatchState(spark, root, 0, parts=1)
    assert read_keyed(spark, table, rows.schema).isEmpty()
    replace_keys(rows, state.keys(rows.select("k")), table, 0)
    gone = state.keys(rows.select("k").filter("k IS NOT NULL"))
    replace_keys(rows.limit(0), gone, table, 1)
    assert [tuple(r) for r in read_keyed(spark, table, rows.schema).collect()] == [(None, 2)]
    nothing = state.keys(rows.select("k").limit(0))
    replace_keys(rows.limit(0), nothing, table, 2)
    assert nothing.parts == [] and read_keyed(spark, table, rows.schema).count() == 1
    state.append("log", rows.limit(0), "k")
    assert state.find("log", gone).isEmpty() and state.find("log", nothing).filter(F.col("n") > 0).isEmpty()

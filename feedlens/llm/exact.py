"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per digest, anti-joined
with the index by a sort-merge join that never moves the index, and its unseen digests are appended. All steps
are built-in expressions; texts are read once and only 32-byte digests are shuffled."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name, read, stored
from feedlens.session import fresh_dir


def normal_text(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text.

    Single spaces are left alone by the pattern, so ordinary prose is copied without a match per word."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normal_text(text), 256))


def open_index(spark: SparkSession, name: str, path: str, id_type: str = "bigint", buckets: int = 64) -> str:
    """Registers the index stored at `path` under the table name `name`, creating it when absent.

    Choose `buckets` for the size the index will reach, about one per 100 million digests and at least the
    session's shuffle partitions; it cannot change later."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def new_index(spark: SparkSession, id_type: str = "bigint") -> str:
    """An empty index in the shared checkpoint folder, for a corpus that is deduplicated on its own."""
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return open_index(spark, f"digests_{uuid.uuid4().hex[:12]}", fresh_dir(spark, "digests"), id_type, buckets)


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, digest, keep_id, group_size (equal texts in `docs`) and kept.

    Of equal texts the row with the smallest id stays, unless the index knows the text from an earlier batch:
    then none stays and keep_id names the earlier document. Running a batch again gives the same result.
    Null texts count as empty, a null id sorts first, and of rows repeated with the same id and text one stays."""
    spark = docs.sparkSession
    row = F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"), F.col("row").alias("row"))
    rows = stored(docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    groups = rows.groupBy("digest").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("group_size"))
    unseen = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED `{index}`").filter("col_name = 'Num Buckets'").first()["data_type"])
    unseen.select("digest", F.col("first.id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)
    # Written, so that the join below can split the rows of a text that is repeated very often.
    known = stored(groups.join(spark.table(index).hint("merge"), "digest"), "text-groups")
    kept = F.col("keep_id").eqNullSafe(F.col("first.id")) & (F.col("row") == F.col("first.row"))
    return rows.join(known, "digest").select(id_col, "digest", "keep_id", "group_size", kept.alias("kept"))


def keep_first(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `deduplicate` keeps, with all their columns.

    Ids of dropped rows are taken away from `docs`, so texts are not grouped. Only where rows that share an id are
    kept in part does the text decide among them."""
    digest, key = free_name(docs, "digest"), free_name(docs, "dropped_id")
    judged = stored(deduplicate(docs, index, id_col, text_col).select(F.col(id_col).alias(key), F.col("digest").alias(digest), "kept"), "judged-texts")
    dropped = judged.filter("NOT kept").select(key).distinct()
    whole = docs.join(dropped, docs[id_col].eqNullSafe(dropped[key]), "left_anti")
    ids = dropped.withColumnRenamed(key, "id")
    split = stored(judged.filter("kept").join(ids, F.col(key).eqNullSafe(F.col("id")), "left_semi").drop("kept"), "shared-ids")
    if split.isEmpty():
        return whole
    rows = docs.withColumn(digest, text_digest(F.col(text_col)))
    same = (rows[digest] == split[digest]) & rows[id_col].eqNullSafe(split[key])
    return whole.unionByName(rows.join(split, same, "left_semi").dropDuplicates([digest]).drop(digest))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, apart from white space, and which one stays."""
    found = deduplicate(read(spark, data_dir), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


# The same result over a view of the documents.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""

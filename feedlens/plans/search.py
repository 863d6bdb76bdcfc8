"""Search log and click quality: validate posted search records, merge later edits (clicks,
corrections, deletions), and measure click-through by position, day, query and catalog item.

Edits are merged per field: for each search, the latest usable value of each field by
(sent_at, edit_id) wins, computed with one `max_by` aggregation per search_id, so the merge is a single
shuffle of the edits and a join to the log, independent of how edits arrive or are batched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import is_http_uri, normalize_query, ratio_half_up
from feedlens.plans.catalog import catalog_link_extraction
from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table

MAX_POSITION = 5
LOG_COLUMNS = ("search_id", "received_at", "query", "results", "link_pos")
# A click position written as a plain integer, surrounding spaces allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def results_have_titles(results: str | Column) -> Column:
    return F.forall(F.col(results) if isinstance(results, str) else results, lambda r: r["title"].isNotNull())


def results_have_uris(results: str | Column) -> Column:
    return F.forall(F.col(results) if isinstance(results, str) else results, lambda r: is_http_uri(r["uri"]))


def rejection_reason() -> Column:
    """The first failed check of a posted record, null when the record is valid."""
    pos = F.col("link_pos")
    return (F.when(F.col("query").isNull(), "missing query")
            .when(F.col("results").isNull(), "missing results")
            .when(~results_have_titles("results"), "missing title")
            .when(~results_have_uris("results"), "bad uri")
            .when(pos.isNull() | ~pos.between(0, MAX_POSITION), "bad link_pos"))


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests").withColumn("reason", rejection_reason())


def search_log_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every posted record with valid = no check failed, and the first failed check's reason. The valid records
    are written as the search log and the rejected ones with their reason (see `write_validated_log`)."""
    write_validated_log(spark, data_dir, out_dir or fresh_dir(spark, "search-log"))
    return checked_requests(spark, data_dir).select("search_id", F.col("reason").isNull().alias("valid"), "reason")


def write_validated_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write valid records as the search log (`out_dir`/log) and rejected ones with their reason
    (`out_dir`/rejected); returns the written log."""
    checked = checked_requests(spark, data_dir)
    checked.filter(F.col("reason").isNull()).select(*LOG_COLUMNS).write.mode("overwrite").parquet(
        os.path.join(out_dir, "log"))
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    return spark.read.parquet(os.path.join(out_dir, "log"))


def valid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(spark, data_dir).filter(F.col("reason").isNull()).select(*LOG_COLUMNS)


def usable_edit_fields(edits: DataFrame) -> DataFrame:
    """Update edits with each field kept only when usable: a non-null query; results passing the title
    and uri checks; link_pos whose trimmed text is a plain integer in 0..5."""
    text = F.trim(F.col("link_pos"))
    pos = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    pos = F.when(pos.between(0, MAX_POSITION), pos)
    results = F.when(F.col("results").isNotNull() & results_have_titles("results") & results_have_uris("results"),
                     F.col("results"))
    return edits.filter(F.col("op") == "update").select(
        "search_id", "sent_at", "edit_id", F.col("query").alias("u_query"), results.alias("u_results"),
        pos.alias("u_link_pos"))


def merge_edits(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the log: any delete removes its record; otherwise each field takes the value of
    the latest update (by sent_at, then edit_id) that carries a usable value for it. Edits of unknown
    ids change nothing. updated_at is the sent_at of the last update with a usable field."""
    known = edits.filter(F.col("op").isin("update", "delete"))
    deleted = known.filter(F.col("op") == "delete").select("search_id").distinct()
    upd = usable_edit_fields(known)
    order = F.struct("sent_at", "edit_id")

    def latest(field: str) -> Column:
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), order))

    any_usable = F.col("u_query").isNotNull() | F.col("u_results").isNotNull() | F.col("u_link_pos").isNotNull()
    changes = upd.groupBy("search_id").agg(
        latest("u_query").alias("u_query"),
        latest("u_results").alias("u_results"),
        latest("u_link_pos").alias("u_link_pos"),
        F.max(F.when(any_usable, order))["sent_at"].alias("updated_at"),
    )
    kept = log.join(deleted, on="search_id", how="left_anti")
    merged = kept.join(changes, on="search_id", how="left")
    return merged.select(
        "search_id", "received_at",
        F.coalesce("u_query", "query").alias("query"),
        F.coalesce("u_results", "results").alias("results"),
        F.coalesce("u_link_pos", "link_pos").cast("int").alias("link_pos"),
        "updated_at",
    )


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_edits(valid_log(spark, data_dir), read_table(spark, data_dir, "search_edits"))


def search_log_apply_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge edits into the valid search log and write the result as a new snapshot."""
    out_dir = out_dir or fresh_dir(spark, "search-log")
    merged_log(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------------------------
# Click metrics over a merged log


def click_counts(log: DataFrame, k: int = MAX_POSITION) -> DataFrame:
    """Searches per clicked position 0..k, zero-filled; 0 means no click."""
    spark = log.sparkSession
    counts = log.groupBy("link_pos").agg(F.count(F.lit(1)).alias("searches"))
    positions = spark.range(0, k + 1).select(F.col("id").cast("int").alias("link_pos"))
    return positions.join(counts, on="link_pos", how="left").select(
        "link_pos", F.coalesce("searches", F.lit(0)).cast("long").alias("searches"))


def quality_counts(log: DataFrame, by: list[Column] | None = None, k: int = MAX_POSITION) -> DataFrame:
    """The additive counts behind the quality metrics, per group: searches_count, clicks at positions
    1..i for each i (_c1.._ck), the sum of clicked positions (_s) and the clicked searches (_k)."""
    pos = F.col("link_pos")
    aggs = [F.count(F.lit(1)).alias("searches_count")]
    aggs += [F.count_if(pos.between(1, i)).alias(f"_c{i}") for i in range(1, k + 1)]
    aggs += [F.coalesce(F.sum(F.when(pos >= 1, pos)), F.lit(0)).cast("long").alias("_s"),
             F.count_if(pos >= 1).alias("_k")]
    grouped = log.groupBy(*by) if by else log
    return grouped.agg(*aggs)


def quality_from_counts(counts: DataFrame, k: int = MAX_POSITION) -> DataFrame:
    """Cumulative CTR@1..k and average clicked position, rounded half up to 4 places from the counts."""
    keys = [c for c in counts.columns if not c.startswith("_") and c != "searches_count"]
    return counts.select(*keys, "searches_count",
                         F.array(*[ratio_half_up(f"_c{i}", "searches_count") for i in range(1, k + 1)]).alias("ctr_at"),
                         ratio_half_up("_s", "_k").alias("ahc"))


def quality(log: DataFrame, by: list[Column] | None = None, k: int = MAX_POSITION) -> DataFrame:
    """Search count, cumulative CTR@1..k and average clicked position, rounded half up to 4 places
    from exact counts, per group."""
    return quality_from_counts(quality_counts(log, by, k), k)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def click_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per clicked position 0..5 of the merged log, zero-filled; 0 means no click."""
    return click_counts(merged_log(spark, data_dir))


def search_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search count, cumulative click-through at positions 1..5 and average clicked position of the merged log."""
    return quality(merged_log(spark, data_dir))


def search_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-quality metrics per UTC day of the search."""
    return quality(merged_log(spark, data_dir), by=[utc_date("received_at").alias("day")])


def search_quality_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-quality metrics per normalised query text (case and spacing ignored)."""
    return quality(merged_log(spark, data_dir), by=[normalize_query("query").alias("query_norm")])


def clicked_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shown uri: records showing it, records clicking it, and clicks / shown."""
    log = merged_log(spark, data_dir)
    pos = F.col("link_pos")
    clicked = F.when((pos >= 1) & (F.size("results") >= pos), F.element_at("results", pos)["uri"])
    rows = log.select(F.explode(F.array_distinct(F.transform("results", lambda r: r["uri"]))).alias("uri"),
                      clicked.alias("clicked"))
    return (rows.filter(F.col("uri").isNotNull())
            .groupBy("uri")
            .agg(F.count(F.lit(1)).alias("shown"), F.count_if(F.col("clicked") == F.col("uri")).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("shown")))


def section_quality(items: DataFrame, cards: DataFrame) -> DataFrame:
    """Shown and clicked counts of `items` (uri, shown, clicks) per catalog section of the `cards` (uri, section)
    that list them. An item of several sections counts in each, one of none in the section 'unknown'."""
    placed = items.join(cards.select("uri", "section").distinct(), "uri", "left")
    return (placed.groupBy(F.coalesce("section", F.lit("unknown")).alias("section"))
            .agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("clicks") == 0).alias("unclicked_items"),
                 F.sum("shown").alias("shown"), F.sum("clicks").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("shown")))


def search_quality_by_catalog_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through by the catalog section of the shown items."""
    return section_quality(clicked_item_counts(spark, data_dir), catalog_link_extraction(spark, data_dir))


def empty_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised queries with at least one search that returned no results."""
    log = merged_log(spark, data_dir)
    out = (log.groupBy(normalize_query("query").alias("query_norm"))
           .agg(F.count_if(F.size("results") == 0).alias("empty_searches"), F.count(F.lit(1)).alias("searches")))
    return out.filter(F.col("empty_searches") > 0).withColumn("empty_share", F.col("empty_searches") / F.col("searches"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results.

_URI_OK = r"regexp_full_match(coalesce(r.uri, ''), '(?s)(?i:https?)://[^/?#\s]+([/?#].*)?')"
_TITLES_OK = "len(list_filter({x}, lambda r: r.title IS NULL)) = 0"
_URIS_OK = "len(list_filter({x}, lambda r: NOT " + _URI_OK + ")) = 0"
_REASON = f"""CASE WHEN query IS NULL THEN 'missing query'
  WHEN results IS NULL THEN 'missing results'
  WHEN NOT ({_TITLES_OK.format(x='results')}) THEN 'missing title'
  WHEN NOT ({_URIS_OK.format(x='results')}) THEN 'bad uri'
  WHEN link_pos IS NULL OR link_pos < 0 OR link_pos > 5 THEN 'bad link_pos' END"""

SEARCH_LOG_VALIDATION_SQL = f"""
SELECT search_id, reason IS NULL AS valid, reason FROM (SELECT search_id, {_REASON} AS reason FROM search_requests)
"""

_MERGED = f"""
v AS (SELECT search_id, received_at, query, results, link_pos FROM search_requests WHERE ({_REASON}) IS NULL),
e AS (SELECT * FROM search_edits WHERE op IN ('update', 'delete')),
del AS (SELECT DISTINCT search_id FROM e WHERE op = 'delete'),
u AS (SELECT search_id, sent_at, edit_id, query AS u_query,
        CASE WHEN results IS NOT NULL AND {_TITLES_OK.format(x='results')} AND {_URIS_OK.format(x='results')}
             THEN results END AS u_results,
        CASE WHEN regexp_full_match(trim(link_pos), '[+-]?[0-9]+')
              AND CAST(trim(link_pos) AS BIGINT) BETWEEN 0 AND 5 THEN CAST(trim(link_pos) AS INTEGER) END AS u_link_pos
      FROM e WHERE op = 'update'),
ch AS (SELECT search_id,
        arg_max(u_query, (sent_at, edit_id)) FILTER (WHERE u_query IS NOT NULL) AS u_query,
        arg_max(u_results, (sent_at, edit_id)) FILTER (WHERE u_results IS NOT NULL) AS u_results,
        arg_max(u_link_pos, (sent_at, edit_id)) FILTER (WHERE u_link_pos IS NOT NULL) AS u_link_pos,
        max(sent_at) FILTER (WHERE u_query IS NOT NULL OR u_results IS NOT NULL OR u_link_pos IS NOT NULL)
          AS updated_at
      FROM u GROUP BY search_id),
m AS (SELECT v.search_id, v.received_at, coalesce(ch.u_query, v.query) AS query,
        coalesce(ch.u_results, v.results) AS results, CAST(coalesce(ch.u_link_pos, v.link_pos) AS INTEGER) AS link_pos,
        ch.updated_at
      FROM v LEFT JOIN ch USING (search_id) WHERE v.search_id NOT IN (SELECT search_id FROM del))"""

SEARCH_LOG_APPLY_EDITS_SQL = f"WITH {_MERGED}\nSELECT * FROM m"

CLICK_POSITION_COUNTS_SQL = f"""
WITH {_MERGED}
SELECT CAST(p.link_pos AS INTEGER) AS link_pos, count(m.search_id) AS searches
FROM (SELECT unnest(range(0, 6)) AS link_pos) p LEFT JOIN m ON m.link_pos = p.link_pos GROUP BY p.link_pos
"""


def _round(num: str, den: str) -> str:
    return (f"CASE WHEN {den} = 0 THEN 0.0 ELSE CAST(({num} * 20000 + {den}) // (2 * {den}) AS DOUBLE) / 10000.0 END")


_QUALITY_COLS = (
    "count(*) AS n, " + ", ".join(f"count(*) FILTER (WHERE link_pos BETWEEN 1 AND {i}) AS c{i}" for i in range(1, 6))
    + ", coalesce(sum(link_pos) FILTER (WHERE link_pos >= 1), 0) AS s, count(*) FILTER (WHERE link_pos >= 1) AS k")
_QUALITY_OUT = ("n AS searches_count, [" + ", ".join(_round(f"c{i}", "n") for i in range(1, 6)) + "] AS ctr_at, "
                + _round("s", "k") + " AS ahc")

SEARCH_QUALITY_METRICS_SQL = f"WITH {_MERGED}, q AS (SELECT {_QUALITY_COLS} FROM m)\nSELECT {_QUALITY_OUT} FROM q"

SEARCH_QUALITY_BY_DAY_SQL = f"""WITH {_MERGED},
q AS (SELECT CAST(received_at AS DATE) AS day, {_QUALITY_COLS} FROM m GROUP BY 1)
SELECT day, {_QUALITY_OUT} FROM q"""

_NORM = "regexp_replace(regexp_replace(lower(query), '\\s+', ' ', 'g'), '^ | $', '', 'g')"

SEARCH_QUALITY_BY_QUERY_SQL = f"""WITH {_MERGED},
q AS (SELECT {_NORM} AS query_norm, {_QUALITY_COLS} FROM m GROUP BY 1)
SELECT query_norm, {_QUALITY_OUT} FROM q"""

CLICKED_ITEM_COUNTS_SQL = f"""WITH {_MERGED},
x AS (SELECT search_id, unnest(list_distinct(list_transform(results, lambda r: r.uri))) AS uri,
        CASE WHEN link_pos >= 1 AND len(results) >= link_pos THEN results[link_pos].uri END AS clicked FROM m)
SELECT uri, count(*) AS shown, count(*) FILTER (WHERE clicked = uri) AS clicks,
       count(*) FILTER (WHERE clicked = uri) / count(*) AS ctr
FROM x WHERE uri IS NOT NULL GROUP BY uri"""

EMPTY_RESULT_QUERIES_SQL = f"""WITH {_MERGED},
q AS (SELECT {_NORM} AS query_norm, count(*) FILTER (WHERE len(results) = 0) AS empty_searches,
        count(*) AS searches FROM m GROUP BY 1)
SELECT query_norm, empty_searches, searches, empty_searches / searches AS empty_share FROM q WHERE empty_searches > 0"""

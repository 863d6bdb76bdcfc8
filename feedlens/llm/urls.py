"""URL allow and block rules for lists of any length.

A rule is a host with a path prefix, such as `example.com/en/`, and covers the host's subdomains. Each page
address gives the few keys it could be listed under. A blocked Bloom filter of the listed keys, whose size is
bounded and which is therefore broadcast, drops nearly all keys that are not listed. An exact hash join with
the rules then removes its false positives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name, read, stored

BITS_PER_RULE = 16
MAX_BLOCKS = 2 ** 18  # of 4 words of 64 bits: 8 MB in all; longer lists get more false positives, not more memory

# Rules of the crawl filter: host, path prefix, verdict.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: Column) -> Column:
    """From the first `://` to the next `/`, `?`, `#` or the end, with A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hashed(rows: DataFrame, blocks: int) -> DataFrame:
    """Adds a key's filter block and, for each of the block's four words, the bit it sets."""
    bit = "shiftleft(1L, CAST(shiftrightunsigned(xxhash64(1, key), {}) & 63 AS INT))"
    return (rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
            .withColumns({f"bit{i}": F.expr(bit.format(6 * i)) for i in range(4)}))


def bloom_filter(keys: DataFrame, count: int) -> tuple[DataFrame, int]:
    """The filter of the column `key` as rows (block, word0..word3), and its number of blocks."""
    blocks = min(MAX_BLOCKS, max(1, count * BITS_PER_RULE // 256))
    return hashed(keys, blocks).groupBy("block").agg(*(F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(4))), blocks


def judge(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """`urls` with host, path, rule and verdict in place of any columns of those names.

    `rules` has host, path and verdict. A rule fits its host and all subdomains when the page's path starts with
    the rule's. The longest fitting rule decides; between equally long ones that with the longer host, and a
    rule listed twice blocks if either entry does. Pages that no rule fits get a null rule and `default`. Null
    addresses and those without `://` have an empty host and path, which no rule fits."""
    rules = (rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("host").alias("host_length"),
                          F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("prefix"))
             .groupBy("key", "host_length", "labels", "prefix").agg(F.max("verdict").alias("verdict")))
    # One entry per combination of host depth and prefix length on the list: bounded by how long addresses get.
    shapes = rules.groupBy("labels", "prefix").agg(F.count(F.lit(1)).alias("n")).collect()
    longest = max((s.prefix for s in shapes), default=0)
    head = free_name(urls, "head")  # the start of the path, as far as rules look
    pages = (urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
             .drop("rule", "verdict").withColumn(head, F.substring("path", 1, longest)))
    if not shapes:
        return pages.drop(head).withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    # Pages are judged once per host and start of path, however many share them.
    sites = pages.select("host", head).distinct()
    depth = F.size(F.split("host", "[.]"))
    keys = F.array(*(F.when((depth >= s.labels) & (F.length(head) >= s.prefix),
                            F.concat(F.substring_index("host", ".", -s.labels), F.substring(head, 1, s.prefix))) for s in shapes))
    candidates = sites.withColumn("key", F.explode(keys)).filter("key IS NOT NULL")
    listed, blocks = bloom_filter(rules.select("key"), sum(s.n for s in shapes))
    possible = (hashed(candidates, blocks).join(F.broadcast(listed), "block")
                .filter(" AND ".join(f"word{i} & bit{i} != 0" for i in range(4))).select("host", head, "key"))
    order = F.struct(F.length("key"), "host_length")
    # Written, so that the join below can split the pages of a very large site.
    decided = stored(possible.join(rules.hint("shuffle_hash"), "key").groupBy("host", head)
               .agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), order).alias("best")).select("host", head, "best.*"), "site-verdicts")
    return (pages.join(decided, ["host", head], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
            .select(*(c for c in pages.columns if c != head), "rule", "verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl filter allows each page, and the rule that says so."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


# The same result over a view of the pages.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule, host, path, verdict) AS (VALUES
  ('com/', 'com', '/', 'allow'), ('example.com/en/', 'example.com', '/en/', 'block'),
  ('www.example.com/en/', 'www.example.com', '/en/', 'allow'),
  ('net/es/', 'net', '/es/', 'block'), ('net/fr/', 'net', '/fr/', 'block')),
parts AS (
  SELECT page_id,
    coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages)
SELECT p.page_id, p.host, p.path, r.rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.rule) DESC NULLS LAST) = 1
"""

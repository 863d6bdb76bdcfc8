"""Declared schemas of the raw inputs and a reader that refuses files that do not match them.

Every job reads its inputs through `read_table`, so a changed upstream file fails loudly instead of
turning into silently null columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


_COUNTERS = ("profile_view", "send_message", "internal_like", "status_comment", "forum_message",
             "photo_comment", "comment_like", "movie_comment", "album_comment", "create_like")

IMPRESSIONS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("owner_type", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("client_type", T.StringType()),
        T.StructField("resource_type", T.IntegerType()),
        T.StructField("audit_timestamp", T.LongType()),
        T.StructField("feedback", T.ArrayType(T.StringType())),
        T.StructField("user_gender", T.IntegerType()),
        T.StructField("user_country", T.LongType()),
        T.StructField("user_age", T.DoubleType()),
        T.StructField("membership_status", T.StringType()),
        T.StructField("user_status", T.StringType()),
        T.StructField("num_companions", T.IntegerType()),
        T.StructField("num_symbols", T.IntegerType()),
        T.StructField("num_photos", T.IntegerType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in (
        "num_likes", "num_dislikes", "ctr_negative", "ctr_gender", "ctr_high", "age_ms", "daily_recency",
        "feed_stats", "friend_comment_feeds", "friend_commenters", "friend_likes")]
    + [T.StructField(f"counter_{name}", T.DoubleType()) for name in _COUNTERS]
    + [T.StructField("received_at", T.TimestampType())]
)

# The 28 measures of a post, in the order of the source table: counts, page category, comment counts
# at the base time, base hour, text length, shares, hours, the seven published-on-weekday flags,
# the seven base-time-weekday flags, and the target.
COMMENT_MEASURES = (
    "likes", "checkins", "returns", "category", "comm_base", "comm_24", "comm_48", "comm_24_1",
    "diff_24_48", "base_time", "length", "shares", "hrs",
    "sun_pub", "mon_pub", "tue_pub", "wed_pub", "thu_pub", "fri_pub", "sat_pub",
    "sun_base", "mon_base", "tue_base", "wed_base", "thu_base", "fri_base", "sat_base",
    "output",
)

COMMENT_POSTS = T.StructType(
    [T.StructField("post_id", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in COMMENT_MEASURES]
)

FEED_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("section", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

RESULT_LIST = T.ArrayType(T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("uri", T.StringType()),
]))

SEARCH_REQUESTS = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("results", RESULT_LIST),
    T.StructField("link_pos", T.IntegerType()),
])

SEARCH_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("results", RESULT_LIST),
    T.StructField("link_pos", T.StringType()),
])

SITE_SEARCHES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("opened_uri", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("modified_at", T.TimestampType()),
])

SCHEMAS = {
    "impressions": IMPRESSIONS,
    "comment_posts": COMMENT_POSTS,
    "feed_messages": FEED_MESSAGES,
    "catalog_pages": CATALOG_PAGES,
    "search_requests": SEARCH_REQUESTS,
    "search_edits": SEARCH_EDITS,
    "site_searches": SITE_SEARCHES,
    "image_files": IMAGE_FILES,
}


def _shape(dtype: T.DataType):
    """A type with nullability removed, for comparing stored and declared schemas."""
    if isinstance(dtype, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless `found` has the declared columns, in order, with the declared types."""
    if _shape(found) != _shape(declared):
        missing = [f.name for f in declared.fields if f.name not in found.fieldNames()]
        extra = [f.name for f in found.fields if f.name not in declared.fieldNames()]
        raise SchemaMismatch(
            f"{where}: stored schema differs from the declared one "
            f"(missing {missing}, unexpected {extra}, stored {found.simpleString()})"
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw inputs with its declared schema, failing if the stored file differs.

    The check reads only Parquet footers; the scan itself uses the declared schema, so projections
    and filters still prune columns and push down to the reader.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with a header, read with a declared schema: cells are trimmed, an empty cell is
    missing, the header must name the declared columns, and any other value that does not parse as its
    column's type fails the job instead of turning into null."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True).option("nullValue", "").csv(path))

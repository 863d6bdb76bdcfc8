"""Feed analytics over the impression log: most liked objects, hourly activity, user by object type
association, demographics, samples and profiles.

Every job first keeps one copy of each impression (delivery retries repeat whole rows under one
impression_id), pruned to the columns it needs. Counts are partial-then-final aggregations, so the
heavy account and the viral objects cost one row per partition before any shuffle; top-n lists are
bounded by n and are the only broadcast tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY, has_action, hour_of_day, is_missing, nan_to_null
from feedlens.operators.profile import comparable_text, series_per_key
from feedlens.operators.relational import distinct_by, keep_keys, top_k_per_group, top_n_keys
from feedlens.operators.sampling import random_split, seeded_sample
from feedlens.operators.stats import chi_square_from_cells, contingency_cells
from feedlens.session import fresh_dir
from feedlens.sources.tables import IMPRESSIONS, read_table

OBJECT_TYPES = ("Photo", "Post", "Video")


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def distinct_impressions(df: DataFrame, *columns: str) -> DataFrame:
    """One row per impression_id with the listed columns."""
    return distinct_by(df, "impression_id", columns)


def object_likes(imps: DataFrame) -> DataFrame:
    """(object_type, object_id, likes) for objects with at least one like."""
    liked = distinct_impressions(imps.filter(has_action("feedback")), "object_type", "object_id")
    return liked.groupBy("object_type", "object_id").agg(F.count(F.lit(1)).alias("likes"))


def top_liked_objects(imps: DataFrame, n: int) -> DataFrame:
    """The n objects with the most likes over all types, ties by smaller object_id."""
    liked = distinct_impressions(imps.filter(has_action("feedback")), "object_id")
    return top_n_keys(liked, "object_id", n, count_col="likes")


def top_active_users(imps: DataFrame, n: int) -> DataFrame:
    """The n users with the most distinct impressions, ties by smaller user_id."""
    return top_n_keys(imps.select("user_id", "impression_id"), "user_id", n, count_col="impressions",
                      distinct_on="impression_id")


def sessions(imps: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Each user's impressions grouped into visits separated by more than `gap_ms`, with length and engagement.

    Rows are ordered within one user's day at a time; what a day needs of earlier ones (the last impression and
    the start of the last visit) comes from one row per user and day, so a heavy account is spread over its days."""
    rows = distinct_impressions(imps, "user_id", "audit_timestamp", "object_id", "feedback")
    rows = rows.withColumnRenamed("audit_timestamp", "ms").withColumn("day", F.floor(F.col("ms") / MS_PER_DAY))
    keys, in_day = ["user_id", "day"], Window.partitionBy("user_id", "day").orderBy("ms")
    by_day = Window.partitionBy("user_id").orderBy("day")
    last = rows.groupBy(*keys).agg(F.max("ms").alias("last")).select(*keys, F.lag("last").over(by_day).alias("day_before"))
    before = F.coalesce(F.lag("ms").over(in_day), "day_before")
    rows = rows.join(last, keys).withColumn("before", before)
    rows = rows.withColumn("begin", F.when(F.col("before").isNull() | (F.col("ms") - F.col("before") > gap_ms), F.col("ms")))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    running = rows.groupBy(*keys).agg(F.max("begin").alias("begin")).select(*keys, F.max("begin").over(earlier).alias("carried"))
    so_far = F.max("begin").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("so_far", so_far).join(running, keys).withColumn("start", F.coalesce("so_far", "carried"))
    return rows.groupBy("user_id", "start").agg(
        F.max("ms").alias("end"), F.count(F.lit(1)).alias("impressions"), F.count_distinct("object_id").alias("objects"),
        F.count_if(F.exists("feedback", lambda a: a != "Ignored")).alias("engaged"),
    ).select("user_id", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
             "impressions", "objects", "engaged")


def impression_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes, with their length and engagement."""
    return sessions(impressions(spark, data_dir))


# Event times accepted by the clean load: [2000-01-01, 2100-01-01) UTC, in epoch milliseconds.
MIN_EVENT_MS = 946_684_800_000
MAX_EVENT_MS = 4_102_444_800_000


def clean_rejection_reason() -> F.Column:
    ts = F.col("audit_timestamp")
    return (F.when(F.col("user_id").isNull(), "missing user_id")
            .when(F.col("object_id").isNull(), "missing object_id")
            .when(ts.isNull(), "missing audit_timestamp")
            .when((ts < MIN_EVENT_MS) | (ts >= MAX_EVENT_MS), "audit_timestamp out of range"))


def split_clean(imps: DataFrame) -> DataFrame:
    """One row per impression_id with `reason`: null when usable, otherwise why it is set aside. NaN in
    double columns becomes null; event_ts and event_date are the event time in UTC.

    Copies are dropped by aggregation, which combines them before the shuffle, so even an impression
    repeated across a large share of the log is reduced map-side rather than gathered in one task."""
    doubles = {f.name for f in IMPRESSIONS.fields if f.dataType.simpleString() == "double"}
    cols = [nan_to_null(f.name).alias(f.name) if f.name in doubles else F.col(f.name) for f in IMPRESSIONS.fields]
    out = distinct_by(imps, "impression_id").select(*cols)
    return (out.withColumn("reason", clean_rejection_reason())
            .withColumn("event_ts", F.timestamp_millis("audit_timestamp"))
            .withColumn("event_date", F.date_from_unix_date(
                F.floor(F.col("audit_timestamp") / F.lit(86_400_000)).cast("int"))))


def repeated_deliveries(imps: DataFrame) -> DataFrame:
    """(impression_id, extra_copies) for impressions delivered more than once; reads only the id."""
    counts = imps.groupBy("impression_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1).select("impression_id", (F.col("copies") - 1).alias("extra_copies"))


def load_clean_impressions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every distinct impression once, partitioned by status: `out_dir`/status=clean holds the
    clean impression table, `out_dir`/status=quarantine the unusable rows with their reason; the extra
    copies of repeated deliveries are counted in `out_dir`/repeats. Writes overwrite their folders, so
    a rerun after a stop replaces partial output and yields the same rows."""
    imps = impressions(spark, data_dir)
    rows = split_clean(imps)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    repeated_deliveries(imps).write.mode("overwrite").parquet(os.path.join(out_dir, "repeats"))
    # Read with the written schema: when no row is usable there is no status=clean folder, and the table is empty.
    written = spark.read.schema(rows.withColumn("status", status).schema).option("basePath", out_dir).parquet(f"{out_dir}/status=*")
    return written.filter("status = 'clean'").select(*[f.name for f in IMPRESSIONS.fields], "event_ts", "event_date")


def impressions_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean impression table: one row per usable impression, event time as timestamp and date."""
    return load_clean_impressions(spark, data_dir, out_dir or fresh_dir(spark, "impressions-clean"))


# ---------------------------------------------------------------------------------------------
# Queries (spark, data_dir) -> DataFrame


def top_liked_objects_per_type(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most liked objects of each object type, ranked by likes then smaller object_id."""
    likes = object_likes(impressions(spark, data_dir)).filter(F.col("object_type").isNotNull())
    top = top_k_per_group(likes, ["object_type"], [F.col("likes").desc(), F.col("object_id").asc()], k)
    return top.select("object_type", "object_id", "likes", F.col("rank").cast("int"))


def hourly_impressions_top_liked_objects(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Impressions per UTC hour of day of the n most liked objects, liked or not."""
    imps = impressions(spark, data_dir)
    top = top_liked_objects(imps, n)
    rows = distinct_impressions(keep_keys(imps, top, "object_id"), "object_id", "audit_timestamp")
    return (rows.groupBy("object_id", hour_of_day("audit_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("impressions")))


def hourly_likes_top_liked_objects(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Likes per UTC hour of day of the n most liked objects."""
    imps = impressions(spark, data_dir)
    liked = imps.filter(has_action("feedback"))
    top = top_liked_objects(imps, n)
    rows = distinct_impressions(keep_keys(liked, top, "object_id"), "object_id", "audit_timestamp")
    return (rows.groupBy("object_id", hour_of_day("audit_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("likes")))


def hourly_activity_top_users(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Impressions per UTC hour of day of the n most active users."""
    imps = impressions(spark, data_dir)
    top = top_active_users(imps, n)
    rows = distinct_impressions(keep_keys(imps, top, "user_id"), "user_id", "audit_timestamp")
    return (rows.groupBy("user_id", hour_of_day("audit_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("impressions")))


def user_activity_series(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per top-n user, hour-ordered aligned arrays of hours and impression counts, and their total."""
    hourly = hourly_activity_top_users(spark, data_dir, n)
    return series_per_key(hourly, "user_id", "hour", "impressions", "hours", "counts", "total")


def top_user_impressions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Every impression of the n most active users, once each."""
    imps = impressions(spark, data_dir)
    top = top_active_users(imps, n)
    rows = distinct_impressions(keep_keys(imps, top, "user_id"), "user_id", "object_type", "user_gender",
                                "user_age", "audit_timestamp")
    return rows.select("impression_id", "user_id", "object_type", "user_gender",
                       nan_to_null("user_age").alias("user_age"), "audit_timestamp")


def _top_user_type_counts(spark: SparkSession, data_dir: str, n: int):
    imps = impressions(spark, data_dir)
    top = top_active_users(imps, n)
    rows = distinct_impressions(keep_keys(imps, top, "user_id"), "user_id", "object_type")
    return top, rows


def user_object_type_crosstab(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per top-n user, impression counts of each object type (Photo, Post, Video), zero when none."""
    _, rows = _top_user_type_counts(spark, data_dir, n)
    return rows.groupBy("user_id").agg(
        *[F.count_if(F.col("object_type") == t).alias(t.lower()) for t in OBJECT_TYPES]
    )


def user_object_type_contingency(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Full user x object type grid over the top-n users with totals, expected counts and
    chi-square contributions. The grid is bounded: n users times the distinct types."""
    top, rows = _top_user_type_counts(spark, data_dir, n)
    counts = (rows.filter(F.col("object_type").isNotNull())
              .groupBy("user_id", "object_type").agg(F.count(F.lit(1)).alias("observed")))
    users = counts.select("user_id").distinct()
    cells = contingency_cells(counts, "user_id", "object_type", rows=users)
    return cells.select("user_id", "object_type", "observed", "row_total", "col_total", "grand_total",
                        "expected", "contribution")


def user_object_type_chi_square(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Pearson chi-square test of independence of user and object type over the top-n users."""
    cells = user_object_type_contingency(spark, data_dir, n)
    return chi_square_from_cells(cells, "user_id", "object_type")


def age_quartiles_by_gender(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per gender; every impression counts once, so active users weigh more.

    percentile_approx keeps a bounded sketch per group and merges partial sketches, so a large gender
    group never holds its ages in one task; its rank error is at most n / accuracy.
    """
    rows = distinct_impressions(impressions(spark, data_dir), "user_gender", "user_age")
    rows = rows.filter(F.col("user_gender").isNotNull()).withColumn("age", nan_to_null("user_age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("user_gender").agg(F.count("age").alias("n_ages"), q.alias("_q"))
    return out.select("user_gender", "n_ages", *[F.col("_q")[i].alias(f"q{p}") for i, p in
                                                  enumerate((25, 50, 75))])


def country_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and distinct users per (country, gender); null gender is left out, null country kept."""
    rows = distinct_impressions(impressions(spark, data_dir), "user_id", "user_country", "user_gender")
    return (rows.filter(F.col("user_gender").isNotNull())
            .groupBy("user_country", "user_gender")
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct("user_id").alias("users")))


def feedback_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions carrying each distinct feedback action (an action repeated in one array counts once)."""
    rows = distinct_impressions(impressions(spark, data_dir), "feedback")
    actions = rows.select(F.explode(F.array_distinct("feedback")).alias("action"))
    return (actions.filter(F.col("action").isNotNull())
            .groupBy("action").agg(F.count(F.lit(1)).alias("impressions")))


def impression_random_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 1234) -> DataFrame:
    """n distinct impressions with the smallest seeded hash, numbered 1..n; layout-independent."""
    rows = distinct_impressions(impressions(spark, data_dir), "user_id", "object_id")
    sample = seeded_sample(rows, "impression_id", n, seed)
    return sample.select("impression_id", "user_id", "object_id", "u", F.col("sample_rank").cast("int"))


def user_holdout_split(spark: SparkSession, data_dir: str, train_weight: float = 0.7,
                       seed: int = 1234) -> DataFrame:
    """Each user to 'train' or 'test' by a seeded hash of user_id, with the user's impression count."""
    per_user = (impressions(spark, data_dir).groupBy("user_id")
                .agg(F.count_distinct("impression_id").alias("impressions")))
    return random_split(per_user, "user_id", train_weight, seed).select("user_id", "split", "impressions")


def impression_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null, or NaN in doubles) and distinct present values for every column but impression_id.

    One pass: the columns are unpivoted into (column_name, comparable text) pairs, then counted with a
    partial-then-final aggregation keyed by (column_name, value).
    """
    imps = distinct_impressions(impressions(spark, data_dir),
                                *[f.name for f in IMPRESSIONS.fields if f.name != "impression_id"])
    fields = [f for f in IMPRESSIONS.fields if f.name != "impression_id"]
    pairs = []
    for f in fields:
        dtype = f.dataType.simpleString()
        c = F.col(f.name)
        missing = is_missing(c) if dtype == "double" else c.isNull()
        pairs.append(F.struct(F.lit(f.name).alias("column_name"),
                              F.when(~missing, comparable_text(c, dtype)).alias("value")))
    long_df = imps.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")
    stats = long_df.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("distinct_values"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stats.select("column_name", "missing", "distinct_values", "rows")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

_DISTINCT = """imp AS (SELECT * FROM impressions
  QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY received_at) = 1)"""
_HOUR = "CAST(((audit_timestamp // 3600000) % 24 + 24) % 24 AS INTEGER)"
_LIKED = "coalesce(list_contains(feedback, 'Liked'), false)"

TOP_LIKED_OBJECTS_PER_TYPE_SQL = f"""
WITH {_DISTINCT},
likes AS (SELECT object_type, object_id, count(*) AS likes FROM imp
          WHERE {_LIKED} AND object_type IS NOT NULL GROUP BY 1, 2)
SELECT object_type, object_id, likes, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY object_type ORDER BY likes DESC, object_id) AS rk FROM likes)
WHERE rk <= 5
"""

_TOP3_LIKED = f"""top AS (SELECT object_id FROM imp WHERE {_LIKED} AND object_id IS NOT NULL
  GROUP BY object_id ORDER BY count(*) DESC, object_id LIMIT 3)"""

HOURLY_IMPRESSIONS_TOP_LIKED_OBJECTS_SQL = f"""
WITH {_DISTINCT}, {_TOP3_LIKED}
SELECT object_id, {_HOUR} AS hour, count(*) AS impressions FROM imp
WHERE object_id IN (SELECT object_id FROM top) GROUP BY 1, 2
"""

HOURLY_LIKES_TOP_LIKED_OBJECTS_SQL = f"""
WITH {_DISTINCT}, {_TOP3_LIKED}
SELECT object_id, {_HOUR} AS hour, count(*) AS likes FROM imp
WHERE object_id IN (SELECT object_id FROM top) AND {_LIKED} GROUP BY 1, 2
"""

_TOP_USERS = """top AS (SELECT user_id FROM imp WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT {n})"""

HOURLY_ACTIVITY_TOP_USERS_SQL = f"""
WITH {_DISTINCT}, {_TOP_USERS.format(n=3)}
SELECT user_id, {_HOUR} AS hour, count(*) AS impressions FROM imp
WHERE user_id IN (SELECT user_id FROM top) GROUP BY 1, 2
"""

USER_ACTIVITY_SERIES_SQL = f"""
WITH {_DISTINCT}, {_TOP_USERS.format(n=3)},
h AS (SELECT user_id, {_HOUR} AS hour, count(*) AS c FROM imp
      WHERE user_id IN (SELECT user_id FROM top) GROUP BY 1, 2)
SELECT user_id, list(hour ORDER BY hour) AS hours, list(c ORDER BY hour) AS counts,
       CAST(sum(c) AS BIGINT) AS total
FROM h GROUP BY user_id
"""

TOP_USER_IMPRESSIONS_SQL = f"""
WITH {_DISTINCT}, {_TOP_USERS.format(n=100)}
SELECT impression_id, user_id, object_type, user_gender,
       CASE WHEN isnan(user_age) THEN NULL ELSE user_age END AS user_age, audit_timestamp
FROM imp WHERE user_id IN (SELECT user_id FROM top)
"""

USER_OBJECT_TYPE_CROSSTAB_SQL = f"""
WITH {_DISTINCT}, {_TOP_USERS.format(n=100)}
SELECT user_id,
  count(*) FILTER (WHERE object_type = 'Photo') AS photo,
  count(*) FILTER (WHERE object_type = 'Post') AS post,
  count(*) FILTER (WHERE object_type = 'Video') AS video
FROM imp WHERE user_id IN (SELECT user_id FROM top) GROUP BY user_id
"""

USER_OBJECT_TYPE_CONTINGENCY_SQL = f"""
WITH {_DISTINCT}, {_TOP_USERS.format(n=100)},
obs AS (SELECT user_id, object_type, count(*) AS observed FROM imp
        WHERE user_id IN (SELECT user_id FROM top) AND object_type IS NOT NULL GROUP BY 1, 2),
users AS (SELECT DISTINCT user_id FROM obs), types AS (SELECT DISTINCT object_type FROM obs),
grid AS (SELECT u.user_id, t.object_type, coalesce(o.observed, 0) AS observed
         FROM users u CROSS JOIN types t
         LEFT JOIN obs o ON o.user_id = u.user_id AND o.object_type = t.object_type),
tot AS (SELECT *, sum(observed) OVER (PARTITION BY user_id) AS row_total,
               sum(observed) OVER (PARTITION BY object_type) AS col_total,
               sum(observed) OVER () AS grand_total FROM grid)
SELECT user_id, object_type, CAST(observed AS BIGINT) AS observed, CAST(row_total AS BIGINT) AS row_total,
       CAST(col_total AS BIGINT) AS col_total, CAST(grand_total AS BIGINT) AS grand_total,
       row_total * col_total / grand_total AS expected,
       (observed - row_total * col_total / grand_total) ^ 2 / (row_total * col_total / grand_total)
         AS contribution
FROM tot
"""

COUNTRY_GENDER_BREAKDOWN_SQL = f"""
WITH {_DISTINCT}
SELECT user_country, user_gender, count(*) AS impressions, count(DISTINCT user_id) AS users
FROM imp WHERE user_gender IS NOT NULL GROUP BY 1, 2
"""

FEEDBACK_ACTION_COUNTS_SQL = f"""
WITH {_DISTINCT},
a AS (SELECT DISTINCT impression_id, unnest(feedback) AS action FROM imp)
SELECT action, count(*) AS impressions FROM a WHERE action IS NOT NULL GROUP BY action
"""

_U = "(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

IMPRESSION_RANDOM_SAMPLE_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT impression_id, user_id, object_id, {_U.format(seed=1234, key='impression_id')} AS u FROM imp)
SELECT impression_id, user_id, object_id, u,
       CAST(row_number() OVER (ORDER BY u, impression_id) AS INTEGER) AS sample_rank
FROM s ORDER BY u, impression_id LIMIT 1000
"""

USER_HOLDOUT_SPLIT_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, CASE WHEN {_U.format(seed=1234, key='user_id')} < 0.7 THEN 'train' ELSE 'test' END AS split,
       count(*) AS impressions
FROM imp GROUP BY user_id
"""


def _profile_sql() -> str:
    parts = []
    for f in IMPRESSIONS.fields:
        if f.name == "impression_id":
            continue
        dtype = f.dataType.simpleString()
        name = f.name
        if dtype == "double":
            missing = f"({name} IS NULL OR isnan({name}))"
            value = f"CASE WHEN NOT {missing} THEN {name} + 0.0 END"
        elif dtype.startswith("array"):
            missing = f"{name} IS NULL"
            value = name
        else:
            missing = f"{name} IS NULL"
            value = name
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(DISTINCT {value}) AS distinct_values, count(*) AS rows FROM imp"
        )
    return f"WITH {_DISTINCT}\n" + "\nUNION ALL\n".join(parts)


IMPRESSION_COLUMN_PROFILE_SQL = _profile_sql()

_CLEAN_COLS = ", ".join(
    f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if f.dataType.simpleString() == "double"
    else f.name for f in IMPRESSIONS.fields)

IMPRESSIONS_CLEAN_LOAD_SQL = f"""
WITH imp AS (SELECT * FROM impressions
  QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY received_at) = 1)
SELECT {_CLEAN_COLS}, make_timestamp(audit_timestamp * 1000) AS event_ts,
       CAST(make_timestamp(audit_timestamp * 1000) AS DATE) AS event_date
FROM imp
WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND audit_timestamp IS NOT NULL
  AND audit_timestamp >= {MIN_EVENT_MS} AND audit_timestamp < {MAX_EVENT_MS}
"""

IMPRESSION_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (impression_id) * FROM impressions),
b AS (SELECT *, lag(audit_timestamp) OVER w AS before FROM d WINDOW w AS (PARTITION BY user_id ORDER BY audit_timestamp, impression_id)),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR audit_timestamp - before > 1800000)
        OVER (PARTITION BY user_id ORDER BY audit_timestamp, impression_id ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, make_timestamp(min(audit_timestamp) * 1000) AS session_start,
       make_timestamp(max(audit_timestamp) * 1000) AS session_end, count(*) AS impressions,
       count(DISTINCT object_id) AS objects,
       count(*) FILTER (WHERE len(list_filter(feedback, lambda a: a <> 'Ignored')) > 0) AS engaged
FROM s GROUP BY user_id, visit
"""

"""How long to wait before calling a user gone: of those absent for some days, how many still come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import MS_PER_DAY
from feedlens.plans.feed import impressions

LONGEST = 30
WATCH_DAYS = 14


def gaps(imps: DataFrame) -> DataFrame:
    """(ms, gap): each moment with an impression of a user, and the time to that user's next one, null if none.

    Moments are ordered within one day of a user at a time; the last of a day takes the first of the next active day
    from a table of days, so a heavy account is spread over its days."""
    times = imps.select("user_id", F.col("audit_timestamp").alias("ms"), F.floor(F.col("audit_timestamp") / MS_PER_DAY).alias("day")).distinct()
    firsts = times.groupBy("user_id", "day").agg(F.min("ms").alias("first"))
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("day"))
    times = times.withColumn("next", F.lead("ms").over(Window.partitionBy("user_id", "day").orderBy("ms")))
    rows = times.join(firsts.select("user_id", "day", following.alias("next_day")), ["user_id", "day"])
    return rows.select("ms", (F.coalesce("next", "next_day") - F.col("ms")).alias("gap"))


def returns_by_absence(imps: DataFrame, longest: int = LONGEST, watch_days: int = WATCH_DAYS) -> DataFrame:
    """(days_absent, absences, returned, return_share) for 1 to `longest` days.

    An absence of N days begins at an impression that the user's next one follows more than N days later, or none
    does. It counts if the log covers the `watch_days` after it, and is returned from if the next impression lies in
    them. Every absence is counted in one pass, whatever its length."""
    end = imps.agg(F.max("audit_timestamp").alias("end"))
    rows = gaps(imps).crossJoin(F.broadcast(end))
    counts = []
    for n in range(1, longest + 1):
        last = (n + watch_days) * MS_PER_DAY
        absent = (F.coalesce(F.col("gap") > n * MS_PER_DAY, F.lit(True))) & (F.col("ms") + last <= F.col("end"))
        counts.append(F.struct(F.lit(n).alias("days_absent"), F.count_if(absent).alias("absences"),
                               F.count_if(absent & (F.col("gap") <= last)).alias("returned")))
    found = rows.agg(F.array(*counts).alias("n")).select(F.explode("n").alias("n")).select("n.*")
    return found.withColumn("return_share", F.try_divide("returned", "absences"))


def churn_return_by_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely users absent for 1 to 30 days are to come back within two more weeks."""
    return returns_by_absence(impressions(spark, data_dir))


# The same result over a view of the impressions.
CHURN_RETURN_BY_ABSENCE_SQL = """
WITH moments AS (SELECT DISTINCT user_id, audit_timestamp AS ms FROM impressions),
gaps AS (SELECT ms, lead(ms) OVER (PARTITION BY user_id ORDER BY ms) - ms AS gap, max(ms) OVER () AS log_end FROM moments),
lengths AS (SELECT CAST(n AS INTEGER) AS days_absent, n * 86400000 AS absent, (n + 14) * 86400000 AS watched FROM range(1, 31) r(n))
SELECT days_absent, count(ms) AS absences, count(ms) FILTER (gap <= watched) AS returned,
       CASE WHEN count(ms) > 0 THEN count(ms) FILTER (gap <= watched) / count(ms) END AS return_share
FROM lengths LEFT JOIN gaps ON (gap IS NULL OR gap > absent) AND ms + watched <= log_end
GROUP BY days_absent
"""

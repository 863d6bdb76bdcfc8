"""Comment-count regression: load and profile the post table, fill gaps by column role, clip and scale,
one-hot the categories, screen correlations, split exactly, and fit least squares, Adam and plain
gradient descent.

All statistics (quantiles, medians, fences, vocabularies, correlations) are aggregations over the
whole table; only their model-sized results reach the driver. The descent runs use the sufficient
statistics of `feedlens.operators.linear`, one distributed pass for all 700 steps.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import nan_to_null
from feedlens.operators.linear import adam_history, feature_array, gd_history, moments_by_group
from feedlens.operators.metrics import regression_metrics
from feedlens.operators.profile import exact_quantiles, histogram, melt
from feedlens.operators.relational import distinct_by
from feedlens.operators.sampling import exact_split
from feedlens.session import fresh_dir
from feedlens.sources.tables import COMMENT_MEASURES, read_table

TARGET = "output"
# Column roles of the post measures; the target is treated as quantitative.
QUANTITATIVE = ("likes", "checkins", "returns", "comm_base", "comm_24", "comm_48", "comm_24_1", "diff_24_48",
                "length", "shares", "output")
CATEGORICAL = ("category", "base_time", "hrs")
BINARY = ("sun_pub", "mon_pub", "tue_pub", "wed_pub", "thu_pub", "fri_pub", "sat_pub",
          "sun_base", "mon_base", "tue_base", "wed_base", "thu_base", "fri_base", "sat_base")
INPUTS = tuple(c for c in QUANTITATIVE if c != TARGET)
HISTOGRAM_BINS = 150
CLIP_K = 3.0


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts (repeated rows are identical copies), NaN read as null."""
    raw = distinct_by(read_table(spark, data_dir, "comment_posts"), "post_id")
    return raw.select("post_id", *[nan_to_null(c).alias(c) for c in COMMENT_MEASURES])


def _measures_long(df: DataFrame) -> DataFrame:
    return melt(df, ["post_id"], COMMENT_MEASURES, "column_name", "value")


def comment_posts_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the post table with its declared schema, keep one copy per post, write posts with a target
    to `out_dir`/clean and the others to `out_dir`/quarantine with a reason; returns the clean table.

    The writes overwrite their folders, so rerunning after a stop gives the same rows."""
    out_dir = out_dir or fresh_dir(spark, "comment-posts")
    rows = posts(spark, data_dir)
    rows.filter(F.col(TARGET).isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    (rows.filter(F.col(TARGET).isNull()).withColumn("reason", F.lit("missing target"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    return spark.read.parquet(os.path.join(out_dir, "clean"))


def comment_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: missing count, distinct present values and exact quartiles."""
    long_df = _measures_long(posts(spark, data_dir))
    counts = long_df.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_distinct("value").alias("n_distinct"),
    )
    q = exact_quantiles(long_df, ["column_name"], "value", (0.25, 0.5, 0.75), ("q25", "q50", "q75"))
    return counts.join(q, on="column_name", how="left").select(
        "column_name", "n_missing", "n_distinct", "q25", "q50", "q75")


def comment_histograms(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of every measure, all buckets 0..bins listed."""
    return histogram(_measures_long(posts(spark, data_dir)), ["column_name"], "value", bins)


def _per_column(stats: DataFrame, key: str, *values: str) -> dict[str, tuple]:
    """Collect a small per-column statistics table (one row per measure) to the driver."""
    return {r[key]: tuple(r[v] for v in values) for r in stats.collect()}


def impute_by_role(df: DataFrame) -> DataFrame:
    """Quantitative gaps get the exact median of the column's present values, categorical gaps 0,
    binary gaps 0.5. The medians (one number per column) are computed in one job and applied as
    literals, so the fill is a narrow projection that later steps do not recompute."""
    medians = _per_column(exact_quantiles(melt(df, ["post_id"], QUANTITATIVE, "c", "v"), ["c"], "v", (0.5,), ("m",)),
                          "c", "m")
    cols = []
    for c in COMMENT_MEASURES:
        if c in QUANTITATIVE:
            fill = medians.get(c, (None,))[0]
            cols.append((F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)).alias(c))
        elif c in CATEGORICAL:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0.5)).alias(c))
    return df.select("post_id", *cols)


def clip_and_scale(df: DataFrame, k: float = CLIP_K) -> DataFrame:
    """Clamp quantitative columns to [q1 - k iqr, q3 + k iqr] (exact quartiles), then scale to [0, 1] by the
    minimum and maximum after clamping (a constant column becomes 0). Other columns pass unchanged.
    The fences and the bounds are two small jobs whose results are applied as literals."""
    q = _per_column(exact_quantiles(melt(df, ["post_id"], QUANTITATIVE, "c", "v"), ["c"], "v", (0.25, 0.75),
                                    ("q1", "q3")), "c", "q1", "q3")

    def clamp(c: str):
        q1, q3 = q.get(c, (None, None))
        if q1 is None:
            return F.col(c)
        iqr = q3 - q1
        return F.least(F.greatest(F.col(c), F.lit(q1 - k * iqr)), F.lit(q3 + k * iqr))

    clamped = df.select("post_id", *[(clamp(c) if c in QUANTITATIVE else F.col(c)).alias(c) for c in COMMENT_MEASURES])
    row = clamped.agg(*[F.min(c).alias(f"{c}_mn") for c in QUANTITATIVE],
                      *[F.max(c).alias(f"{c}_mx") for c in QUANTITATIVE]).first()
    out = []
    for c in COMMENT_MEASURES:
        if c in QUANTITATIVE:
            mn, mx = row[f"{c}_mn"], row[f"{c}_mx"]
            if mn is None or mx == mn:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mn)) / F.lit(mx - mn)).alias(c))
        else:
            out.append(F.col(c))
    return clamped.select("post_id", *out)


def comment_impute_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with gaps filled by column role."""
    return impute_by_role(posts(spark, data_dir))


def comment_clip_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed posts with quantitative columns clipped to interquartile fences and scaled to [0, 1]."""
    return clip_and_scale(impute_by_role(posts(spark, data_dir)))


def category_slots(df: DataFrame) -> DataFrame:
    """(column_name, value, slot, width): each categorical column's distinct values sorted ascending."""
    values = melt(df.select("post_id", *CATEGORICAL), ["post_id"], CATEGORICAL, "column_name", "value")
    vocab = values.select("column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return (vocab.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("width", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int")))


def comment_one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per observed value of each categorical column, given as slot positions."""
    imputed = impute_by_role(posts(spark, data_dir))
    values = melt(imputed.select("post_id", *CATEGORICAL), ["post_id"], CATEGORICAL, "column_name", "value")
    return values.join(category_slots(imputed), on=["column_name", "value"]).select(
        "post_id", "column_name", "value", "slot", "width")


def correlation_screen(df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pearson r of each measure with the target (null for a constant column); selected = |r| > threshold."""
    measures = [c for c in COMMENT_MEASURES if c != TARGET]
    row = df.agg(*[F.try_divide(F.covar_samp(c, TARGET), F.stddev_samp(c) * F.stddev_samp(TARGET)).alias(c)
                   for c in measures])
    long_df = melt(row.withColumn("_k", F.lit(0)), ["_k"], measures, "column_name", "r")
    r = F.when(~F.isnan("r"), F.col("r"))
    return long_df.select("column_name", r.alias("r")).withColumn(
        "selected", F.coalesce(F.abs("r") > F.lit(threshold), F.lit(False)))


def comment_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each clipped and scaled measure with the target, and whether it passes 0.7."""
    return correlation_screen(clip_and_scale(impute_by_role(posts(spark, data_dir))))


def comment_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded shuffle giving exactly floor(0.8 n) posts to train."""
    return exact_split(posts(spark, data_dir).select("post_id"), "post_id", 0.8, 42).select("post_id", "split")


def prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped and scaled posts with their exact split, written once and read back so the fits below
    reuse it without recomputing quantiles."""
    ps = posts(spark, data_dir)
    prepared = clip_and_scale(impute_by_role(ps))
    split = exact_split(ps.select("post_id"), "post_id", 0.8, 42).select("post_id", "split")
    path = fresh_dir(spark, "comment-prepared")
    prepared.join(split, on="post_id").write.parquet(path)
    return spark.read.parquet(path)


def comment_ols_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of the target on the most correlated measure, fitted on train, with error and
    fit metrics per split."""
    rows = prepared_posts(spark, data_dir)
    screen = correlation_screen(rows.drop("split"))
    best = (screen.filter(F.col("r").isNotNull())
            .orderBy(F.abs("r").desc(), F.col("column_name").asc()).limit(1).first())
    if best is None:
        raise ValueError("no measure correlates with the target")
    feature = best["column_name"]
    fit = rows.filter(F.col("split") == "train").agg(
        F.regr_slope(TARGET, feature).alias("slope"), F.regr_intercept(TARGET, feature).alias("intercept"))
    scored = rows.crossJoin(F.broadcast(fit)).withColumn("_pred", F.col("slope") * F.col(feature) + F.col("intercept"))
    m = regression_metrics(scored, TARGET, "_pred", by=["split", "slope", "intercept"])
    return m.select("split", F.lit(feature).alias("feature"), "slope", "intercept", "n", "half_mse", "rmse",
                    "r2", "r2_pred_var", "root_half_mse")


def design(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Feature array (10 quantitative inputs, 14 day flags, then category indicator slots) and slot names."""
    slots = category_slots(rows).orderBy("column_name", "slot").collect()
    order = {c: i for i, c in enumerate(CATEGORICAL)}
    slots = sorted(slots, key=lambda r: (order[r["column_name"]], r["slot"]))
    names = list(INPUTS) + list(BINARY) + [f"{r['column_name']}={r['value']}" for r in slots]
    indicators = [F.when(F.col(r["column_name"]) == F.lit(r["value"]), 1.0).otherwise(0.0) for r in slots]
    x = F.concat(feature_array(list(INPUTS) + list(BINARY)), F.array(*indicators) if indicators else F.array())
    return rows.select("split", x.alias("x"), F.col(TARGET).cast("double").alias("y")), names


def _descent(spark: SparkSession, data_dir: str, method: str, steps: int, lr: float, out_dir: str | None):
    rows = prepared_posts(spark, data_dir)
    data, names = design(spark, rows)
    moments = moments_by_group(data, "x", "y", "split", len(names))
    train, test = moments["train"], moments["test"]
    if method == "adam":
        w, history = adam_history(train, test, steps, lr)
    else:
        w, history = gd_history(train, test, steps, lr)
    out_dir = out_dir or fresh_dir(spark, f"comment-{method}")
    params = json.dumps({"method": method, "steps": steps, "learning_rate": lr, "features": names})
    spark.createDataFrame([(i, n, float(v)) for i, (n, v) in enumerate(zip(names + ["intercept"], w))],
                          "slot int, name string, weight double").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "weights"))
    spark.createDataFrame([(params,)], "params string").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "params"))
    return spark.createDataFrame(history, "step int, train_half_mse double, test_half_mse double, "
                                          "test_rmse double, test_r2 double")


def comment_adam_regression(spark: SparkSession, data_dir: str, steps: int = 700, lr: float = 0.01,
                            out_dir: str | None = None) -> DataFrame:
    """Full-batch Adam on the train half-MSE from zero weights; loss history per step, final weights kept."""
    return _descent(spark, data_dir, "adam", steps, lr, out_dir)


def comment_gradient_descent(spark: SparkSession, data_dir: str, steps: int = 700, lr: float = 0.001,
                             out_dir: str | None = None) -> DataFrame:
    """Plain full-batch gradient descent on the train half-MSE from zero weights; loss history per step."""
    return _descent(spark, data_dir, "gd", steps, lr, out_dir)


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results.

_NULLED = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in COMMENT_MEASURES)
_POSTS = f"""p AS (SELECT post_id, {_NULLED} FROM comment_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1)"""
_LONG_ALL = "l AS (SELECT post_id, column_name, value FROM p, LATERAL (VALUES {vals}) t(column_name, value))".format(
    vals=", ".join(f"('{c}', {c})" for c in COMMENT_MEASURES))

COMMENT_COLUMN_PROFILE_SQL = f"""
WITH {_POSTS}, {_LONG_ALL}
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing, count(DISTINCT value) AS n_distinct,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM l GROUP BY column_name
"""

COMMENT_HISTOGRAMS_SQL = f"""
WITH {_POSTS}, {_LONG_ALL},
s AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 150.0 AS width
      FROM l WHERE value IS NOT NULL GROUP BY column_name),
b AS (SELECT l.column_name, CASE WHEN s.width = 0 THEN 0 WHEN l.value = s.hi THEN 150
             ELSE CAST(floor((l.value - s.lo) / s.width) AS INTEGER) END AS bucket
      FROM l JOIN s USING (column_name) WHERE l.value IS NOT NULL),
c AS (SELECT column_name, bucket, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT column_name, lo, width, CAST(unnest(range(0, 151)) AS INTEGER) AS bucket FROM s)
SELECT g.column_name, g.bucket, g.lo + g.bucket * g.width AS left_edge, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (column_name, bucket)
"""

_MEDIANS = ", ".join(f"(SELECT quantile_cont({c}, 0.5) FROM p) AS m_{c}" for c in QUANTITATIVE)
_FILLED = ", ".join(
    f"coalesce({c}, m_{c}) AS {c}" if c in QUANTITATIVE else
    (f"coalesce({c}, 0.0) AS {c}" if c in CATEGORICAL else f"coalesce({c}, 0.5) AS {c}")
    for c in COMMENT_MEASURES)
_IMPUTED = f"i AS (SELECT post_id, {_FILLED} FROM p, (SELECT {_MEDIANS}) m)"

COMMENT_IMPUTE_BY_ROLE_SQL = f"""
WITH {_POSTS}, {_IMPUTED}
SELECT * FROM i
"""

_FENCES = ", ".join(
    f"(SELECT quantile_cont({c}, 0.25) - 3.0 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM i) AS lo_{c}, "
    f"(SELECT quantile_cont({c}, 0.75) + 3.0 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM i) AS hi_{c}"
    for c in QUANTITATIVE)
_CLAMPED = ", ".join(f"least(greatest({c}, lo_{c}), hi_{c}) AS {c}" if c in QUANTITATIVE else c
                     for c in COMMENT_MEASURES)
_BOUNDS = ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in QUANTITATIVE)
_SCALED = ", ".join(f"CASE WHEN mx_{c} = mn_{c} THEN 0.0 ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}"
                    if c in QUANTITATIVE else c for c in COMMENT_MEASURES)

COMMENT_CLIP_AND_SCALE_SQL = f"""
WITH {_POSTS}, {_IMPUTED},
k AS (SELECT post_id, {_CLAMPED} FROM i, (SELECT {_FENCES}) f),
b AS (SELECT {_BOUNDS} FROM k)
SELECT post_id, {_SCALED} FROM k, b
"""

COMMENT_ONE_HOT_CATEGORIES_SQL = f"""
WITH {_POSTS}, {_IMPUTED},
l AS (SELECT post_id, column_name, value FROM i,
      LATERAL (VALUES ('category', category), ('base_time', base_time), ('hrs', hrs)) t(column_name, value)),
v AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS slot,
             CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS width
      FROM (SELECT DISTINCT column_name, value FROM l))
SELECT post_id, column_name, value, slot, width FROM l JOIN v USING (column_name, value)
"""

_CORRS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, corr({c}, output) AS r FROM s"
                            for c in COMMENT_MEASURES if c != TARGET)

COMMENT_CORRELATION_SCREEN_SQL = f"""
WITH s AS ({COMMENT_CLIP_AND_SCALE_SQL}),
r AS ({_CORRS})
SELECT column_name, CASE WHEN isnan(r) THEN NULL ELSE r END AS r, coalesce(abs(r) > 0.7 AND NOT isnan(r), false) AS selected
FROM r
"""

COMMENT_EXACT_SPLIT_SQL = f"""
WITH {_POSTS},
r AS (SELECT post_id, row_number() OVER (ORDER BY
        ('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8))::UBIGINT, post_id) AS rk,
      count(*) OVER () AS n FROM p)
SELECT post_id, CASE WHEN rk <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

_MEASURES_NO_TARGET = ", ".join(c for c in COMMENT_MEASURES if c != TARGET)

COMMENT_OLS_BASELINE_SQL = f"""
WITH s AS ({COMMENT_CLIP_AND_SCALE_SQL}),
sp AS ({COMMENT_EXACT_SPLIT_SQL}),
r AS ({COMMENT_CORRELATION_SCREEN_SQL}),
best AS (SELECT column_name FROM r WHERE r IS NOT NULL ORDER BY abs(r) DESC, column_name LIMIT 1),
l AS (UNPIVOT (SELECT post_id, {_MEASURES_NO_TARGET} FROM s) ON {_MEASURES_NO_TARGET} INTO NAME column_name VALUE x),
d AS (SELECT l.post_id, l.x, s.output, sp.split FROM l JOIN best USING (column_name)
      JOIN s USING (post_id) JOIN sp USING (post_id)),
fit AS (SELECT regr_slope(output, x) AS slope, regr_intercept(output, x) AS intercept FROM d WHERE split = 'train'),
pr AS (SELECT d.*, fit.slope * d.x + fit.intercept AS p, fit.slope, fit.intercept FROM d, fit)
SELECT split, (SELECT column_name FROM best) AS feature, slope, intercept, count(*) AS n,
       avg((p - output) ^ 2) / 2 AS half_mse, sqrt(avg((p - output) ^ 2)) AS rmse,
       CASE WHEN var_pop(output) > 0 THEN 1 - sum((p - output) ^ 2) / (var_pop(output) * count(*)) END AS r2,
       CASE WHEN var_samp(p) > 0 THEN 1 - avg((p - output) ^ 2) / var_samp(p) END AS r2_pred_var,
       sqrt(avg((p - output) ^ 2) / 2) AS root_half_mse
FROM pr GROUP BY split, slope, intercept
"""

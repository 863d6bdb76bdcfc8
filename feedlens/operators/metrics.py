"""Model evaluation: ROC AUC, binary classification counts and regression errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AUC_BUCKETS = 1 << 16


def roc_auc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """One row, `auc`: P(score of a random positive > score of a random negative), ties counting half.

    Exact. Positives and negatives are counted per distinct score; the scores are cut into 2^16
    equal-width buckets between their minimum and maximum, bucket totals give the negatives below each
    bucket (a bounded window), and only inside a bucket are distinct scores ordered, one window
    partition per bucket, so no task sorts the whole table. Null when a class is empty.
    """
    rows = df.select(F.col(label_col).cast("double").alias("y"), F.col(score_col).cast("double").alias("s"))
    rows = rows.filter(F.col("y").isNotNull() & F.col("s").isNotNull())
    per_score = rows.groupBy("s").agg(F.count_if(F.col("y") == 1.0).alias("pos"),
                                      F.count_if(F.col("y") != 1.0).alias("neg"))
    rng = per_score.agg(F.min("s").alias("_lo"), F.max("s").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(_AUC_BUCKETS))
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("s") - F.col("_lo")) / width), F.lit(_AUC_BUCKETS - 1))).cast("int")
    scored = per_score.crossJoin(F.broadcast(rng)).withColumn("b", bucket).drop("_lo", "_hi")
    totals = scored.groupBy("b").agg(F.sum("neg").alias("bneg"))
    w_before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("neg_before_bucket", F.coalesce(F.sum("bneg").over(w_before), F.lit(0)))
    w_in = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    inner = scored.withColumn("neg_before_in", F.coalesce(F.sum("neg").over(w_in), F.lit(0)))
    joined = inner.join(F.broadcast(totals.select("b", "neg_before_bucket")), on="b")
    below = F.col("neg_before_bucket") + F.col("neg_before_in")
    wins = F.col("pos") * (below.cast("double") + F.col("neg") * F.lit(0.5))
    agg = joined.agg(F.sum(wins).alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n")))
    return agg.select(auc.alias("auc"))


def binary_counts(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """One row: rows, accuracy, precision and recall of class 1 (null when a denominator is 0)."""
    y, p = F.col(label_col) == 1.0, F.col(pred_col) == 1.0
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label_col) == F.col(pred_col)).alias("_hit"),
        F.count_if(y & p).alias("_tp"),
        F.count_if(p).alias("_pp"),
        F.count_if(y).alias("_ap"),
    )
    return agg.select(
        "rows",
        F.try_divide(F.col("_hit"), F.col("rows").cast("double")).alias("accuracy"),
        F.try_divide(F.col("_tp"), F.col("_pp").cast("double")).alias("precision"),
        F.try_divide(F.col("_tp"), F.col("_ap").cast("double")).alias("recall"),
    )


def binary_metrics(df: DataFrame, label_col: str, pred_col: str, score_col: str) -> DataFrame:
    """One row: rows, auc, accuracy, precision, recall."""
    counts = binary_counts(df, label_col, pred_col)
    auc = roc_auc(df, label_col, score_col)
    return counts.crossJoin(auc).select("rows", "auc", "accuracy", "precision", "recall")


def regression_metrics(df: DataFrame, label_col: str, pred_col: str, by: list[str] | None = None) -> DataFrame:
    """n, half_mse, rmse, r2 (SST around the mean label), r2_pred_var (MSE over the sample variance of
    the predictions, null when that is 0) and root_half_mse, per `by` group."""
    by = by or []
    err = F.col(pred_col) - F.col(label_col)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(label_col).alias("_var_y"),
        F.var_samp(pred_col).alias("_var_p"),
    )
    sst = F.col("_var_y") * F.col("n")
    return agg.select(
        *by, "n",
        (F.col("_mse") / 2).alias("half_mse"),
        F.sqrt("_mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        F.when(F.col("_var_p") > 0, 1 - F.col("_mse") / F.col("_var_p")).alias("r2_pred_var"),
        F.sqrt(F.col("_mse") / 2).alias("root_half_mse"),
    )

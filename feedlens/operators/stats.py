"""Contingency tables and Pearson's chi-square test of independence."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


MAX_TERMS = 10_000_000  # enough for about 10^12 degrees of freedom; beyond it the p-value is refused


def chi2_upper_tail(statistic: float, dof: int) -> float:
    """P(X > statistic) for X chi-square with `dof` degrees of freedom (1.0 when dof is 0).

    The regularised upper incomplete gamma Q(dof/2, statistic/2): a power series below a + 1 and a
    Lentz continued fraction above it (Numerical Recipes, section 6.2).
    """
    if statistic is None or dof is None or (isinstance(statistic, float) and math.isnan(statistic)):
        return None
    if dof <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(MAX_TERMS):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"no convergence for statistic {statistic} with {dof} degrees of freedom")
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, MAX_TERMS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    else:
        raise ArithmeticError(f"no convergence for statistic {statistic} with {dof} degrees of freedom")
    return min(1.0, math.exp(log_prefix) * h)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised column form of `chi2_upper_tail` (one value per tested feature, so rows are few)."""
    return pd.Series([chi2_upper_tail(None if pd.isna(s) else float(s), None if pd.isna(k) else int(k))
                      for s, k in zip(statistic, dof)], dtype="float64")


def contingency_cells(counts: DataFrame, row: str, col: str, observed: str = "observed",
                      rows: DataFrame | None = None, cols: DataFrame | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Full grid of row values x column values with observed counts (absent pairs as 0), row, column and
    grand totals, expected counts and (O - E)^2 / E contributions.

    `counts` holds (by..., row, col, observed) for the present pairs. The grid is the product of the
    distinct row values and column values of each `by` group, so it is only used on bounded tables:
    a top-n list of rows, or a feature's values against a label.
    """
    by = list(by)
    row_vals = (rows if rows is not None else counts).select(*by, row).distinct()
    col_vals = (cols if cols is not None else counts).select(*by, col).distinct()
    grid = row_vals.join(col_vals, on=by, how="inner") if by else row_vals.crossJoin(col_vals)
    cells = (grid.join(counts, on=by + [row, col], how="left")
             .withColumn(observed, F.coalesce(F.col(observed), F.lit(0)).cast("long")))
    w_row = Window.partitionBy(*by, row)
    w_col = Window.partitionBy(*by, col)
    w_all = Window.partitionBy(*by)
    cells = (cells.withColumn("row_total", F.sum(observed).over(w_row))
             .withColumn("col_total", F.sum(observed).over(w_col))
             .withColumn("grand_total", F.sum(observed).over(w_all)))
    expected = F.try_divide(F.col("row_total") * F.col("col_total"), F.col("grand_total").cast("double"))
    cells = cells.withColumn("expected", expected)
    contribution = F.try_divide((F.col(observed) - F.col("expected")) ** 2, F.col("expected"))
    return cells.withColumn("contribution", contribution)


def chi_square_from_cells(cells: DataFrame, row: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """statistic = sum of contributions, dof = (rows - 1) * (cols - 1), and the upper-tail p-value;
    a grid with no degrees of freedom gives statistic 0 and p-value 1."""
    by = list(by)
    agg = cells.groupBy(*by).agg(
        F.coalesce(F.sum("contribution"), F.lit(0.0)).alias("_stat"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
    )
    dof = F.when((F.col("_r") > 0) & (F.col("_c") > 0),
                 F.greatest((F.col("_r") - 1) * (F.col("_c") - 1), F.lit(0))).otherwise(0).cast("int")
    agg = agg.withColumn("dof", dof)
    stat = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_stat"))
    agg = agg.withColumn("statistic", stat)
    return agg.select(*by, "statistic", "dof", chi2_p_value(F.col("statistic"), F.col("dof")).alias("p_value"))

"""Fitted feature encoders: category indexes, one-hot slots, mean imputation and scaling.

Fitting is an aggregation over the training rows that returns model-sized results (vocabularies,
means, deviations) to the driver; applying them is a projection of built-in expressions over every
row, so scoring stays inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import is_missing


def category_text(c: str | Column, dtype: str) -> Column:
    """The text a category value is indexed by; doubles are written like 1.0."""
    x = F.col(c) if isinstance(c, str) else c
    if dtype in ("double", "float"):
        return F.when(~F.isnan(x), x.cast("string"))
    return x.cast("string")


@dataclass
class CategoryIndex:
    """Per column, its training values by falling frequency, ties by ascending text.

    A value's index is its position in the list; null or unseen values get the index len(list)."""

    vocabularies: dict[str, list[str]] = field(default_factory=dict)

    def index(self, column: str, text: Column) -> Column:
        vocab = self.vocabularies[column]
        if not vocab:
            return F.lit(0)
        lookup = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
        return F.coalesce(F.element_at(lookup, text), F.lit(len(vocab))).cast("int")

    def one_hot(self, column: str, text: Column) -> Column:
        """len(vocabulary) indicator slots; null or unseen values give all zeros."""
        k = len(self.vocabularies[column])
        if k == 0:
            return F.array().cast("array<double>")
        # Cut from a row of zeros around a single 1, which costs far less than working out each slot.
        around = F.lit([0.0] * k + [1.0] + [0.0] * (k - 1))
        return F.slice(around, F.lit(k + 1) - self.index(column, text), k)

    def to_json(self) -> str:
        return json.dumps(self.vocabularies, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "CategoryIndex":
        return cls(json.loads(text))


def fit_category_index(train: DataFrame, columns: Sequence[str]) -> CategoryIndex:
    """Count every column's values over the training rows in one pass (unpivoted, partial-then-final
    aggregation) and order each vocabulary by frequency, then text."""
    dtypes = dict(train.dtypes)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), category_text(c, dtypes[c]).alias("v")) for c in columns
    ]))
    counts = (train.select(pairs.alias("p")).select("p.c", "p.v").filter(F.col("v").isNotNull())
              .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    vocab: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for row in counts.toLocalIterator():
        vocab[row["c"]].append((-row["n"], row["v"]))
    return CategoryIndex({c: [v for _, v in sorted(vocab[c])] for c in columns})


@dataclass
class MeanScale:
    """Per column, the training mean of present values and the sample deviation after imputation."""

    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)

    def impute(self, column: str) -> Column:
        x = F.col(column).cast("double")
        mean = self.means[column]
        fill = F.lit(mean if mean is not None else 0.0)
        return F.when(is_missing(x), fill).otherwise(x)

    def scale(self, column: str) -> Column:
        """Imputed value divided by the deviation, without centring; a zero deviation leaves it unchanged."""
        std = self.stds[column]
        x = self.impute(column)
        return x / F.lit(std) if std else x

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "stds": self.stds})

    @classmethod
    def from_json(cls, text: str) -> "MeanScale":
        d = json.loads(text)
        return cls(d["means"], d["stds"])


def fit_mean_scale(train: DataFrame, columns: Sequence[str]) -> MeanScale:
    """Means of present (not null, not NaN) training values, then the sample standard deviation of the
    imputed values: two single-row aggregations."""
    means_row = train.agg(*[F.avg(F.when(~is_missing(c), F.col(c).cast("double"))).alias(c)
                            for c in columns]).first()
    means = {c: means_row[c] for c in columns}
    model = MeanScale(means, {c: None for c in columns})
    std_row = train.agg(*[F.stddev_samp(model.impute(c)).alias(c) for c in columns]).first()
    model.stds = {c: std_row[c] for c in columns}
    return model


def save_json(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Store a small fitted encoder as a one-row table next to the model it belongs to."""
    spark.createDataFrame([(name, text)], "name string, spec string").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(path, name))


def load_json(spark: SparkSession, path: str, name: str) -> str:
    return spark.read.parquet(os.path.join(path, name)).first()["spec"]


def select_by_role(df: DataFrame, roles: dict[str, str], keep: Sequence[str] = (),
                   order: Sequence[str] = ("quantitative", "categorical", "binary", "label")) -> DataFrame:
    """Project the columns declared with a role, grouped in role order (declaration order within a
    role), after the `keep` columns. Roles are declared by hand, never inferred."""
    unknown = set(roles.values()) - set(order)
    if unknown:
        raise ValueError(f"unknown roles {sorted(unknown)}")
    cols = [c for r in order for c, role in roles.items() if role == r]
    return df.select(*keep, *cols)


def transform_columns(df: DataFrame, columns: Sequence[str], fn) -> DataFrame:
    """Apply one Column function to each listed column; the other columns pass through."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})

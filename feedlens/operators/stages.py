"""The fitted encoders as `pyspark.ml` stages, so they chain in a `Pipeline` with Spark's own stages,
fit on one table, transform another, and save and load with the pipeline.

Each estimator learns model-sized state with one aggregation (`feedlens.operators.features`); its model
applies it as built-in expressions, producing an `array<double>` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.features import (CategoryIndex, MeanScale, category_text, fit_category_index,
                                         fit_mean_scale)


class _State(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON text", typeConverter=TypeConverters.toString)
    column_types = Param(Params._dummy(), "column_types", "input column types, comma separated",
                         typeConverter=TypeConverters.toString)


class CategoryOneHot(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Index each input column by falling training frequency (ties by text) and emit one indicator
    slot per training value; null or unseen values give all zeros."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryOneHotModel":
        cols = self.getInputCols()
        model = CategoryOneHotModel(inputCols=cols, outputCol=self.getOutputCol())
        dtypes = dict(dataset.dtypes)
        model._set(state=fit_category_index(dataset, cols).to_json(),
                   column_types=",".join(dtypes[c] for c in cols))
        return model


class CategoryOneHotModel(Model, HasInputCols, HasOutputCol, _State, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        index = CategoryIndex.from_json(self.getOrDefault(self.state))
        types = self.getOrDefault(self.column_types).split(",")
        parts = [index.one_hot(c, category_text(c, t)) for c, t in zip(self.getInputCols(), types)]
        return dataset.withColumn(self.getOutputCol(), F.concat(*parts))


class MeanImputeScale(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fill null and NaN with the training mean, then divide by the training sample deviation of the
    filled values, without centring (a zero deviation leaves values unchanged)."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MeanImputeScaleModel":
        model = MeanImputeScaleModel(inputCols=self.getInputCols(), outputCol=self.getOutputCol())
        model._set(state=fit_mean_scale(dataset, self.getInputCols()).to_json(), column_types="")
        return model


class MeanImputeScaleModel(Model, HasInputCols, HasOutputCol, _State, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scale = MeanScale.from_json(self.getOrDefault(self.state))
        return dataset.withColumn(self.getOutputCol(), F.array(*[scale.scale(c) for c in self.getInputCols()]))


def feature_pipeline(categorical: Sequence[str], quantitative: Sequence[str], output: str = "features") -> Pipeline:
    """One-hot categorical slots followed by imputed, scaled quantitative values, as one array column."""
    cat = CategoryOneHot(inputCols=list(categorical), outputCol="_cat")
    num = MeanImputeScale(inputCols=list(quantitative), outputCol="_num")
    return Pipeline(stages=[cat, num, ConcatArrays(inputCols=["_cat", "_num"], outputCol=output)])


class ConcatArrays(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate array columns and drop the inputs."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        return dataset.withColumn(self.getOutputCol(), F.concat(*[F.col(c) for c in cols])).drop(*cols)

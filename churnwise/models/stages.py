"""Persistable preparation stages whose fitted state is a few numbers.

``MedianImputer`` fills numeric nulls (and infinities) with exact training
medians and categorical nulls with a placeholder; ``PopulationScaler``
standardises with the population standard deviation, mapping a constant
column to 0.  Both fit with one aggregation and transform with plain column
expressions, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import UNKNOWN_CATEGORY
from churnwise.functions.quantiles import exact_percentiles


def finite_or_null(c: Column) -> Column:
    """Null for NaN and infinite doubles, the value otherwise."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


class _ImputerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns to fill",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns to fill",
                            typeConverter=TypeConverters.toListString)
    placeholder = Param(Params._dummy(), "placeholder", "value for missing categories",
                        typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], placeholder=UNKNOWN_CATEGORY)


class MedianImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(Params._dummy(), "fillValues", "fill value per numeric column",
                       typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, placeholder=UNKNOWN_CATEGORY,
                 fillValues=None):
        super().__init__()
        self._setDefault(fillValues=[])
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict[str, float]:
        return dict(zip(self.getOrDefault(self.numericCols), self.getOrDefault(self.fillValues)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.fill_values()
        ph = self.getOrDefault(self.placeholder)
        cols = {}
        for c, v in fills.items():
            if c in dataset.columns:
                typ = dataset.schema[c].dataType.simpleString()
                cols[c] = F.coalesce(finite_or_null(F.col(c)), F.lit(v).cast(typ)).cast(typ)
        for c in self.getOrDefault(self.categoricalCols):
            if c in dataset.columns:
                cols[c] = F.coalesce(F.col(c).cast("string"), F.lit(ph))
            else:
                cols[c] = F.lit(ph)
        return dataset.withColumns(cols)


class MedianImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns exact medians (mean of the two middle values; 0 for an all-null column)."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, placeholder=UNKNOWN_CATEGORY):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getOrDefault(self.numericCols)
        fills = column_medians(dataset, cols)
        return MedianImputerModel(numericCols=cols, categoricalCols=self.getOrDefault(self.categoricalCols),
                                  placeholder=self.getOrDefault(self.placeholder),
                                  fillValues=[fills[c] for c in cols])


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Exact median of the finite non-null values of each column (0 when none)."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(c)).cast("double").alias("value"))
        for c in cols
    ])).alias("_kv")).select("_kv.*")
    found = {r["feature"]: r["percentiles"][0]
             for r in exact_percentiles(long, ["feature"], "value", [0.5]).collect()}
    return {c: float(found[c]) if found.get(c) is not None else 0.0 for c in cols}


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale",
                      typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "scaled output columns",
                       typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[])


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population standard deviations",
                 typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._setDefault(means=[], stds=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ins, outs = self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)
        mus, sds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        return dataset.withColumns({
            o: scaled(F.col(i), mu, sd) for i, o, mu, sd in zip(ins, outs, mus, sds)
        })


def scaled(c: Column, mean: float, std: float) -> Column:
    """``(c - mean) / std``, or 0 for a constant column (std 0)."""
    if std == 0 or std != std:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (c.cast("double") - F.lit(mean)) / F.lit(std)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns means and population standard deviations."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        ins = self.getOrDefault(self.inputCols)
        stats = column_moments(dataset, ins)
        return PopulationScalerModel(inputCols=ins, outputCols=self.getOrDefault(self.outputCols),
                                     means=[stats[c][0] for c in ins], stds=[stats[c][1] for c in ins])


def column_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (0, 0 when empty)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()

    def val(x):
        return float(x) if x is not None else 0.0

    return {c: (val(row[f"m_{c}"]), val(row[f"s_{c}"])) for c in cols}

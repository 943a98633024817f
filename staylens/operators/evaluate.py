"""Scoring and regression metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import col


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows with a fitted pipeline, keeping ``keep`` and the prediction."""
    scored = model.transform(df)
    return scored.select(*[col(c) for c in (keep or [])], "prediction") if keep else scored


def metric_columns(y: Column, p: Column) -> list[Column]:
    """R², MAE and RMSE of ``p`` against ``y`` as aggregate expressions.

    r2 = 1 - SSE / SST, null when every y is equal; the three share one pass.
    """
    y, p = y.cast("double"), p.cast("double")
    err = y - p
    sst = F.var_pop(y) * F.count(y)
    sse = F.sum(err * err)
    return [F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse")]


def regression_metrics(scored: DataFrame, label: str | Column, prediction: str | Column = "prediction") -> DataFrame:
    """One row: r2, mae, rmse."""
    y = col(label) if isinstance(label, str) else label
    p = col(prediction) if isinstance(prediction, str) else prediction
    return scored.agg(*metric_columns(y, p))


def split_report(train_rows: DataFrame, scored_test: DataFrame, label: str | Column,
                 prediction: str | Column = "prediction") -> DataFrame:
    """train_rows, test_rows, r2, mae, rmse in one row."""
    y = col(label) if isinstance(label, str) else label
    p = col(prediction) if isinstance(prediction, str) else prediction
    n_train = train_rows.agg(F.count(F.lit(1)).cast("long").alias("train_rows"))
    test = scored_test.agg(F.count(F.lit(1)).cast("long").alias("test_rows"), *metric_columns(y, p))
    return n_train.crossJoin(test).select("train_rows", "test_rows", "r2", "mae", "rmse")


def compare_models(scored: Mapping[str, DataFrame], label: str, prediction: str = "prediction") -> DataFrame:
    """The same metrics for several models scored on one split, one row per model."""
    parts = [df.select(F.lit(name).alias("model"), col(label).cast("double").alias("__y"),
                       col(prediction).cast("double").alias("__p")) for name, df in scored.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("model").agg(F.count(F.lit(1)).cast("long").alias("test_rows"),
                                      *metric_columns(F.col("__y"), F.col("__p")))

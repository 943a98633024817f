"""Price models, built from stock MLlib stages except for the random forest (see ``boosting``).

Every other model is one ``Pipeline``: category indexers and encoders, an
assembler and a regressor, fitted on training rows only, so that the saved
``PipelineModel`` carries its dictionaries and scores raw rows, unseen
categories included.  Stock stages only, so models save and load without
custom code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame

from staylens.operators import boosting
from staylens.operators.features import ModelSpec, assembler, indexer, one_hot

# The project's main model: strength 0.3, L1 share 0.8, 10 iterations.
ELASTIC_NET = {"regParam": 0.3, "elasticNetParam": 0.8, "maxIter": 10}


def feature_stages(spec: ModelSpec, output: str = "features") -> list:
    """Indexers, encoders and the assembler for ``spec``'s features."""
    cats = list(spec.categorical)
    stages = []
    if cats:
        stages += [indexer(cats), one_hot(cats)]
    stages.append(assembler([*spec.numeric, *[c + "_vec" for c in cats]], output))
    return stages


def fit_pipeline(train: DataFrame, spec: ModelSpec, estimator, tail: Sequence = ()) -> PipelineModel:
    """Fit feature stages, ``estimator`` and optional ``tail`` stages as one unit."""
    spec.check(train)
    return Pipeline(stages=[*feature_stages(spec), estimator, *tail]).fit(train)


def linear_regressor(spec: ModelSpec, label: str | None = None, **params) -> LinearRegression:
    kw = dict(featuresCol="features", labelCol=label or spec.label, predictionCol="prediction")
    if spec.weight:
        kw["weightCol"] = spec.weight
    kw.update(params)
    return LinearRegression(**kw)


def elastic_net(train: DataFrame, spec: ModelSpec, reg: float = 0.3, l1_ratio: float = 0.8,
                max_iter: int = 10) -> PipelineModel:
    """The main model: least squares with an elastic-net penalty."""
    return fit_pipeline(train, spec, linear_regressor(spec, regParam=reg, elasticNetParam=l1_ratio,
                                                      maxIter=max_iter))


def log_target_fit(train: DataFrame, spec: ModelSpec, log_label: str, kind: str = "log",
                   **params) -> PipelineModel:
    """Fit on a logged label; the model's last stage returns the price.

    ``prediction`` stays in log units (for log-unit metrics) and
    ``predicted_price`` undoes the log: exp for 'log', exp - 1 for 'log1p'.
    """
    undo = "EXP(prediction)" if kind == "log" else "EXP(prediction) - 1"
    to_price = SQLTransformer(statement=f"SELECT *, {undo} AS predicted_price FROM __THIS__")
    reg = linear_regressor(spec, label=log_label, **({**ELASTIC_NET, **params}))
    return fit_pipeline(train, spec, reg, tail=[to_price])


def weighted_fit(train: DataFrame, spec: ModelSpec, reg: float = 0.3, l1_ratio: float = 0.8,
                 max_iter: int = 10) -> PipelineModel:
    """Elastic net with row weights from ``spec.weight``; the weight is never a feature."""
    if not spec.weight:
        raise ValueError("weighted_fit needs a weight column in the spec")
    return elastic_net(train, spec, reg, l1_ratio, max_iter)


def random_forest(train: DataFrame, spec: ModelSpec, trees: int = 100, seed: int = 42,
                  max_depth: int = 8, binning: boosting.Binning | None = None) -> boosting.BoostedModel:
    """Average of bagged regression trees, all features considered at each split."""
    return boosting.forest(train, spec, trees, seed, max_depth, binning)


def boosted(spec: ModelSpec, iterations: int = 100, seed: int = 42, max_depth: int = 6,
            step: float = 0.1) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=spec.label, maxIter=iterations, seed=seed,
                        maxDepth=max_depth, stepSize=step, lossType="squared")


def boosted_trees(train: DataFrame, spec: ModelSpec, iterations: int = 100, seed: int = 42,
                  max_depth: int = 6, step: float = 0.1) -> PipelineModel:
    """Gradient-boosted regression trees with squared loss."""
    return fit_pipeline(train, spec, boosted(spec, iterations, seed, max_depth, step))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a fitted pipeline; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``."""
    return PipelineModel.load(path)

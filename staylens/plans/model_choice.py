"""Which price model to use: attributes worth keeping, and countries better served by a model of their own.

Both jobs compare ridge fits by the error on folds that a fit never saw.  A fold
follows from the listing number, so all scrapes of a listing share it.  Fits need
only sums of products, which Spark adds up per fold in one pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import col, hash_bucket
from staylens.operators.linear import Design, LinearFit, Moments, moment_sums
from staylens.plans.listings import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, clean_rows, complete_listing_rows
from staylens.session import written
from staylens.sources.tables import raw_listings

FOLDS = 5
FOLD_SEED = 7
PENALTY = 1.0
CANDIDATES = [*NUMERIC_FEATURES, "number_of_reviews", "review_scores_location"]
HOME_FEATURES = ["property_type", "room_type"]


def fold_of(key: str = "listing_id") -> Column:
    """Fold of a listing; rows without a listing number are in fold 0."""
    return F.coalesce(hash_bucket(key, FOLD_SEED, FOLDS), F.lit(0)).cast("int")


def with_first_levels(design: Design, sums: dict[int, Moments]) -> tuple[list[tuple[str, str | None]], dict[int, Moments]]:
    """Terms (column, level) and moment sums with an indicator for every level, the first ones included.

    Categories must not be null: a first level is what the others leave.
    """
    terms = [(c, None) for c in design.numeric] + [(c, v) for c, levels in design.levels.items() for v in levels]
    place = {t: i + 1 for i, t in enumerate([*((c, None) for c in design.numeric), *design.dummies])}
    turn = np.zeros((len(terms) + 2, len(place) + 2))
    turn[0, 0] = turn[-1, -1] = 1
    for row, term in enumerate(terms, 1):
        if term in place:
            turn[row, place[term]] = 1
        else:
            turn[row, 0] = 1
            turn[row, [place[t] for t in design.dummies if t[0] == term[0]]] = -1
    return terms, {g: Moments(turn @ m.zz @ turn.T) for g, m in sums.items()}


def ridge_fit(m: Moments, used: np.ndarray) -> LinearFit | None:
    """Least squares on the ``used`` features with squared weights penalized and a free intercept; None without rows."""
    if m.n == 0:
        return None
    sxx, sxy, _ = m.centered()
    weights = np.zeros(m.p)
    weights[used] = np.linalg.solve(sxx[np.ix_(used, used)] + PENALTY * np.eye(len(used)), sxy[used])
    means, label = m.means()
    return LinearFit(label - means @ weights, weights)


def select_attributes(rows: DataFrame, numeric: list[str], categorical: list[str], label: str = LABEL) -> list[tuple[int, str, float, bool]]:
    """(step, attribute, rmse, chosen): attributes in the order in which each lowers the held-out error most."""
    terms, folds = with_first_levels(*moment_sums(rows, numeric, categorical, col(label), fold_of()))
    if len(folds) < 2:
        return []
    total = sum(folds.values(), Moments(np.zeros((len(terms) + 2,) * 2)))

    def rmse(attributes: list[str]) -> float:
        used = np.array([i for i, (c, _) in enumerate(terms) if c in attributes], int)
        error = 0.0
        for held in folds.values():
            fit = ridge_fit(total - held, used)
            off = np.concatenate([[fit.intercept], fit.weights, [-1.0]])
            error += off @ held.zz @ off
        return float(np.sqrt(max(error, 0.0) / total.n))

    steps: list[tuple[str, float]] = []
    left = sorted([*numeric, *categorical])
    while left:
        error, best = min((rmse([*(a for a, _ in steps), c]), c) for c in left)
        steps.append((best, error))
        left.remove(best)
    last = min(range(len(steps)), key=lambda i: steps[i][1])
    return [(i + 1, a, error, i <= last) for i, (a, error) in enumerate(steps)]


def price_attribute_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The price model's attributes, most useful first, and which of them to keep.  No rows if all listings share a fold."""
    steps = select_attributes(complete_listing_rows(raw_listings(spark, folder)), CANDIDATES, CATEGORICAL_FEATURES)
    return spark.createDataFrame(steps, "step int, attribute string, rmse double, chosen boolean")


def compare_country_models(rows: DataFrame) -> DataFrame:
    """Per country: held-out mean absolute error of the shared price model and of one fitted on that country alone.

    Where a country has no rows outside a fold, the shared prediction counts for both.
    """
    spark = rows.sparkSession
    rows = written(rows.withColumn("fold", fold_of()), "country_model_rows")
    terms, folds = with_first_levels(*moment_sums(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES, col(LABEL), col("fold")))
    countries = sorted({v for c, v in terms if c == "country"})
    numbered = spark.createDataFrame(list(enumerate(countries)), "number int, country string")
    own_terms, own = with_first_levels(*moment_sums(rows.join(numbered, "country"), NUMERIC_FEATURES, HOME_FEATURES, col(LABEL),
                                                    col("number") * FOLDS + col("fold")))

    def without(sums: dict[int, Moments], groups: range, held: int, width: int) -> Moments:
        return sum((sums[g] for g in groups if g in sums and g != held), Moments(np.zeros((width + 2,) * 2)))

    def weights(fit: LinearFit | None, names: list[tuple[str, str | None]], country: str):
        """Intercept, weights of numbers, and weights of home levels by 'column=level'."""
        if fit is None:
            return None
        of = dict(zip(names, fit.weights.tolist()))
        return (float(fit.intercept + of.get(("country", country), 0.0)), [of[c, None] for c in NUMERIC_FEATURES],
                {f"{c}={v}": w for (c, v), w in of.items() if c in HOME_FEATURES})

    fits = []
    for fold in range(FOLDS):
        shared = ridge_fit(without(folds, range(FOLDS), fold, len(terms)), np.arange(len(terms)))
        for i, country in enumerate(countries):
            alone = ridge_fit(without(own, range(i * FOLDS, (i + 1) * FOLDS), i * FOLDS + fold, len(own_terms)), np.arange(len(own_terms)))
            both = weights(shared, terms, country)
            fits.append((country, fold, both, weights(alone, own_terms, country) or both))
    kind = "struct<start:double,numbers:array<double>,levels:map<string,double>>"
    table = written(spark.createDataFrame(fits, f"country string, fold int, shared {kind}, own {kind}"), "country_model_fits")

    def off(fit: str) -> Column:
        price = F.col(f"{fit}.start")
        for i, c in enumerate(NUMERIC_FEATURES):
            price = price + F.col(f"{fit}.numbers")[i] * F.col(c)
        for c in HOME_FEATURES:
            price = price + F.col(f"{fit}.levels")[F.concat(F.lit(f"{c}="), F.col(c))]
        return F.avg(F.abs(price - F.col(LABEL)))

    return (rows.join(table, ["country", "fold"]).groupBy("country")
            .agg(F.count(F.lit(1)).alias("listing_rows"), off("shared").alias("shared_mae"), off("own").alias("own_mae"))
            .withColumn("better", F.when(F.col("own_mae") < F.col("shared_mae"), "own").otherwise("shared")))


def country_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """Countries where a price model of their own beats the shared one."""
    return compare_country_models(clean_rows(raw_listings(spark, folder), extra=["listing_id"]))

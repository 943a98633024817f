"""Model choice against plain NumPy fits of every fold, and price ranges against sorted deviations."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from staylens.plans import model_choice, price_ranges
from staylens.plans.listings import CATEGORICAL_FEATURES, NUMERIC_FEATURES, clean_rows, complete_listing_rows
from staylens.sources.tables import raw_listings


def folds(ids: pd.Series) -> np.ndarray:
    return np.array([0 if pd.isna(i) else int(hashlib.md5(f"7:{int(i)}".encode()).hexdigest()[:8], 16) % 5 for i in ids])


def predicted(train: pd.DataFrame, test: pd.DataFrame, numeric: list[str], categorical: list[str]) -> np.ndarray:
    """Ridge predictions with an indicator for each level in ``train``."""
    levels = [(c, v) for c in categorical for v in sorted(train[c].unique())]

    def matrix(rows):
        return np.column_stack([*(rows[c].astype(float) for c in numeric), *((rows[c] == v).astype(float) for c, v in levels)])

    x, y = matrix(train), train["price"].to_numpy(float)
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return y.mean() + (matrix(test) - x.mean(axis=0)) @ w


def test_attributes_are_chosen_by_held_out_error(spark, tiny):
    rows = complete_listing_rows(raw_listings(spark, tiny)).toPandas()
    fold = folds(rows.listing_id)

    def rmse(used):
        error = 0.0
        for k in set(fold):
            train, test = rows[fold != k], rows[fold == k]
            guess = predicted(train, test, [c for c in used if c not in CATEGORICAL_FEATURES], [c for c in used if c in CATEGORICAL_FEATURES])
            error += ((guess - test.price) ** 2).sum()
        return (error / len(rows)) ** 0.5

    found = model_choice.price_attribute_selection(spark, tiny).orderBy("step").toPandas()
    used, left = [], sorted([*model_choice.CANDIDATES, *CATEGORICAL_FEATURES])
    for row in found.itertuples():
        error, best = min((rmse([*used, c]), c) for c in left)
        assert row.attribute == best and row.rmse == pytest.approx(error, rel=1e-8)
        used.append(best)
        left.remove(best)
    assert not left and found.chosen.sum() == found.rmse.argmin() + 1


def test_country_models_match_plain_fits(spark, sf001):
    rows = clean_rows(raw_listings(spark, sf001), extra=["listing_id"])
    plain = rows.toPandas()
    fold = folds(plain.listing_id)
    plain["shared"] = plain["own"] = 0.0
    for k in range(5):
        train, test = plain[fold != k], plain[fold == k]
        plain.loc[test.index, "shared"] = predicted(train, test, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        for country, part in test.groupby("country"):
            plain.loc[part.index, "own"] = predicted(train[train.country == country], part, NUMERIC_FEATURES, ["property_type", "room_type"])
    found = model_choice.compare_country_models(rows).toPandas().set_index("country")
    assert set(found.index) == set(plain.country)
    for country, part in plain.groupby("country"):
        row = found.loc[country]
        assert row.listing_rows == len(part)
        assert row.shared_mae == pytest.approx((part.shared - part.price).abs().mean(), rel=1e-8)
        assert row.own_mae == pytest.approx((part.own - part.price).abs().mean(), rel=1e-8)
        assert row.better == ("own" if row.own_mae < row.shared_mae else "shared")


def test_margins_match_sorted_deviations(spark):
    draw = np.random.default_rng(3)
    rows = pd.DataFrame({"room_type": draw.choice(["Private room", "Entire home/apt", "Shared room"], 600, p=[0.5, 0.47, 0.03]),
                         "deviation": draw.integers(0, 80, 600) / 64, "calibration": draw.random(600) < 0.5})
    table = price_ranges.margins(spark.createDataFrame(rows))
    quotes = spark.createDataFrame([(i, None, r, 100.0) for i, r in enumerate(["Private room", "Shared room", "Castle", None])],
                                   "request_id long, requested_at timestamp, room_type string, predicted_price double")
    found = {r.request_id: r for r in price_ranges.with_ranges(quotes, table).collect()}
    assert len(found) == 4
    for i, part in enumerate([rows[rows.room_type == "Private room"], rows, rows, rows]):
        fitted = np.sort(part.deviation[part.calibration])
        margin = next(d for d in fitted if 10 * (fitted <= d).sum() >= 9 * len(fitted))
        assert found[i].high_price == pytest.approx(100 * np.exp(margin)) and found[i].low_price == pytest.approx(100 / np.exp(margin))
        assert found[i].calibration_rows == len(fitted)
        assert found[i].coverage == pytest.approx((part.deviation[~part.calibration] <= margin).mean())
    none = price_ranges.with_ranges(quotes, table.limit(0)).collect()
    assert len(none) == 4 and all(r.low_price is None for r in none)


def test_ranges_hold_most_prices(spark, sf001):
    found = price_ranges.request_price_ranges(spark, sf001).toPandas()
    assert len(found) and (found.low_price < found.predicted_price).all() and (found.predicted_price < found.high_price).all()
    assert found.coverage.between(0.8, 0.98).all()

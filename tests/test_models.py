"""Price model jobs: save/load, scoring of raw requests, and report laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from staylens.operators import evaluate, models
from staylens.operators import features as fx
from staylens.plans import modelling, requests


def _toy(spark):
    rows = []
    for i in range(200):
        kind = ["Apartment", "House", "Loft"][i % 3]
        country = ["France", "Italy"][i % 2]
        room = ["Private room", "Entire home/apt"][(i // 2) % 2]
        acc, bath, bed = 1 + i % 6, 1.0 + (i % 3) * 0.5, i % 4
        price = int(20 + 15 * acc + 30 * bath + 10 * bed + (40 if room == "Entire home/apt" else 0))
        rows.append((i, price, country, kind, room, acc, bath, bed))
    return spark.createDataFrame(rows, "listing_id long, price int, country string, property_type string, "
                                       "room_type string, accommodates int, bathrooms double, bedrooms int")


def test_saved_model_predicts_the_same_on_unseen_categories(spark, scratch):
    df = _toy(spark)
    model = models.elastic_net(df, modelling.ROOM_SPEC)
    path = models.save_model(model, f"{scratch}/model")
    loaded = models.load_model(path)
    # Made-up rows with categories the model never saw, and nulls.
    unseen = spark.createDataFrame(
        [(1000, 0, "Atlantis", "Spaceship", "Hotel room", 3, 1.5, 1), (1001, 0, None, None, None, 2, 1.0, 0)],
        df.schema)
    rows = df.unionByName(unseen)
    before = model.transform(rows).select("listing_id", F.col("prediction").alias("a"))
    after = loaded.transform(rows).select("listing_id", F.col("prediction").alias("b"))
    joined = before.join(after, "listing_id").collect()
    assert len(joined) == 202 and all(r["a"] == r["b"] for r in joined)
    assert all(math.isfinite(r["a"]) for r in joined)


def test_saving_twice_needs_overwrite(spark, scratch):
    import pytest
    model = models.elastic_net(_toy(spark), modelling.ROOM_SPEC)
    path = models.save_model(model, f"{scratch}/model")
    with pytest.raises(Exception):
        models.save_model(model, path)
    models.save_model(model, path, overwrite=True)


def test_log_model_returns_currency(spark, scratch):
    df = _toy(spark).withColumn("log_price", F.log("price"))
    model = models.log_target_fit(df, modelling.LOG_SPEC, "log_price", kind="log")
    out = model.transform(df).select("prediction", "predicted_price").collect()
    assert all(math.isclose(math.exp(r["prediction"]), r["predicted_price"], rel_tol=1e-12) for r in out)


def test_weight_is_never_a_feature(spark):
    df = _toy(spark).withColumn("weights", F.lit(1))
    model = models.weighted_fit(df, modelling.WEIGHTED_SPEC)
    assembler = [s for s in model.stages if s.__class__.__name__ == "VectorAssembler"][0]
    assert "weights" not in assembler.getInputCols() and "price" not in assembler.getInputCols()


def test_room_predictions_reproduce_report(spark, tiny):
    report = modelling.room_price_model(spark, tiny).first()
    preds = modelling.room_model_test_predictions(spark, tiny)
    again = evaluate.regression_metrics(preds, "price", "prediction").first()
    assert preds.count() == report["test_rows"]
    assert math.isclose(again["r2"], report["r2"], rel_tol=1e-9)
    assert math.isclose(again["rmse"], report["rmse"], rel_tol=1e-9)


def test_roundtrip_query_is_identical(spark, tiny):
    rows = modelling.price_model_roundtrip(spark, tiny).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_request_scoring_statuses(spark, tiny):
    scored = requests.saved_model_request_scoring(spark, tiny).collect()
    checked = {r["request_id"]: r["status"] for r in requests.request_validation_report(spark, tiny).collect()}
    for r in scored:
        if checked[r["request_id"]] == "valid":
            assert r["status"] == "priced" and r["predicted_price"] > 0
        else:
            assert r["status"] == "rejected" and r["predicted_price"] is None


def test_group_mean_baseline_is_beaten(spark, sf001):
    baseline = modelling.group_mean_baseline_metrics(spark, sf001).first()
    weighted = modelling.weighted_price_model(spark, sf001).first()
    assert 0 < weighted["r2"] < 0.95
    assert weighted["rmse"] < baseline["rmse"]


def test_spec_checks_columns(spark):
    import pytest
    with pytest.raises(ValueError):
        fx.ModelSpec("price", ("missing",), ()).check(_toy(spark))


def test_price_model_drift_windows(spark, sf001):
    rows = {r["window"]: r for r in modelling.price_model_drift(spark, sf001).collect()}
    assert set(rows) == {"before_cutoff", "after_cutoff"}
    assert rows["before_cutoff"]["last_scrape"] < rows["after_cutoff"]["first_scrape"]
    assert all(r["rows"] > 0 and r["rmse"] > 0 for r in rows.values())

"""Jobs whose result has no SQL version: approximations against exact figures, files read back, models against laws."""

from __future__ import annotations

import bisect
from collections import Counter

import pytest

from staylens.operators.models import load_model
from staylens.plans import exports, modelling, requests, streams
from staylens.plans.listings import clean_rows
from staylens.sources.tables import raw_listings


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_exports_read_back_whole(spark, request, name):
    folder = request.getfixturevalue(name)
    raw = raw_listings(spark, folder)
    assert rows(exports.listing_csv_roundtrip(spark, folder)) == rows(raw)
    assert rows(exports.clean_listing_export(spark, folder)) == rows(clean_rows(raw))


def test_coefficients_reproduce_the_predictions(spark, tiny):
    weights = {r["term"]: r["coefficient"] for r in modelling.elastic_net_coefficients(spark, tiny).collect()}
    train, _ = modelling._split(clean_rows(raw_listings(spark, tiny), extra=["listing_id"]))
    model = modelling.models.elastic_net(train, modelling.ROOM_SPEC)
    for r in model.transform(train).limit(20).collect():
        own = weights["intercept"] + sum(weights[c] * r[c] for c in modelling.ROOM_SPEC.numeric)
        own += sum(weights.get(f"{c}_{r[c]}", 0) for c in modelling.ROOM_SPEC.categorical)
        assert own == pytest.approx(r["prediction"], rel=1e-6)


def test_streamed_prices_are_those_of_the_batch_job(spark, tiny):
    path, _ = modelling.train_log_price_model(spark, tiny)
    streamed = streams.stream_request_scoring(spark, tiny, model_path=path)
    batch = requests.score_validated(load_model(path), requests.request_validation_report(spark, tiny))
    assert rows(streamed.select(*batch.columns)) == rows(batch)

"""Streaming jobs: restarts neither lose nor repeat rows, and the final
result equals the batch report over the same rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.functions.validation import validated
from staylens.plans.requests import distinct_requests
from staylens.sources.tables import LISTING_SCHEMA, REQUEST_SCHEMA
from staylens.streaming import jobs


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _write(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_request_validation_survives_restart(spark, scratch):
    t0 = dt.datetime(2025, 6, 2, 12, 0, 0)
    day = dt.timedelta(days=1)
    # Made-up requests: a retry repeated in a later file, a late row, and bad fields.
    first = [(1, t0, "4", "1.5", "2", "Apartment", "France", "Private room"),
             (2, t0 + day, " four", "1", "1", "House", None, "Shared room"),
             (3, t0 + 5 * day, "2", "1,5", "", " Loft ", "Italy", "Entire home/apt")]
    second = [(1, t0, "4", "1.5", "2", "Apartment", "France", "Private room"),
              (4, t0 + 3 * day, "120", "0.5", "0", "Spaceship", "Atlantis", "Hotel room"),
              (5, t0 + 6 * day, None, None, None, None, None, None)]
    source = f"{scratch}/source"
    paths = jobs.StreamPaths(source, f"{scratch}/out", f"{scratch}/ckpt")
    _write(_requests(spark, first), source, "part=1")
    jobs.run(jobs.validate_requests(spark, paths, files_per_batch=1))
    assert spark.read.parquet(paths.output).count() == 3
    _write(_requests(spark, second), source, "part=2")
    jobs.run(jobs.validate_requests(spark, paths, files_per_batch=1))
    # A third start with nothing new must not add rows.
    jobs.run(jobs.validate_requests(spark, paths, files_per_batch=1))
    got = spark.read.parquet(paths.output)
    expected = validated(distinct_requests(_requests(spark, first + second)))
    assert sorted(got.select(*expected.columns).collect()) == sorted(expected.collect())
    reasons = {r["request_id"]: (r["status"], r["reason"]) for r in got.collect()}
    assert reasons[2] == ("rejected", "bad_accommodates")
    assert reasons[3] == ("rejected", "bad_bathrooms")
    assert reasons[4] == ("valid", None)
    assert reasons[5] == ("rejected", "missing_accommodates")


def _listing(i, country, price):
    row = {f.name: None for f in LISTING_SCHEMA.fields}
    row.update(listing_id=i, country=country, price=price, property_type="Apartment", room_type="Private room",
               accommodates=2, bathrooms=1.0, bedrooms=1)
    return tuple(row[f.name] for f in LISTING_SCHEMA.fields)


def test_country_means_survive_restart(spark, scratch):
    first = [_listing(1, "France", 100), _listing(2, "France", 300), _listing(3, "Italy", 0)]
    second = [_listing(4, "Italy", 50), _listing(5, "France", 200), _listing(6, "France ", 10),
              _listing(7, None, 80)]
    source = f"{scratch}/source"
    paths = jobs.StreamPaths(source, f"{scratch}/out", f"{scratch}/ckpt")
    _write(spark.createDataFrame(first, LISTING_SCHEMA), source, "part=1")
    jobs.run(jobs.country_price_means(spark, paths, files_per_batch=1))
    _write(spark.createDataFrame(second, LISTING_SCHEMA), source, "part=2")
    jobs.run(jobs.country_price_means(spark, paths, files_per_batch=1))
    got = {r["country"]: (r["AveragePrice"], r["listings"])
           for r in jobs.latest_country_means(spark, paths.output).collect()}
    assert got == {"France": (200.0, 3), "Italy": (50.0, 1), "France ": (10.0, 1)}


def test_clean_append_survives_restart(spark, scratch):
    rows = [_listing(i, "France", (i % 3) * 50) for i in range(12)]
    source = f"{scratch}/source"
    paths = jobs.StreamPaths(source, f"{scratch}/out", f"{scratch}/ckpt")
    for k in range(3):
        _write(spark.createDataFrame(rows[4 * k:4 * k + 4], LISTING_SCHEMA), source, f"part={k}")
        jobs.run(jobs.append_clean_listings(spark, paths, files_per_batch=1))
    out = spark.read.parquet(paths.output)
    assert out.count() == sum(1 for i in range(12) if i % 3 != 0)
    assert out.filter(F.col("price") == 0).count() == 0

"""Laws of the model-input jobs on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.plans import featuresets


def test_one_hot_follows_dictionary(spark, sf001):
    vectors = featuresets.one_hot_listing_vectors(spark, sf001)
    dictionary = featuresets.category_indexing(spark, sf001).collect()
    sizes = {}
    for r in dictionary:
        sizes[r["column_name"]] = sizes.get(r["column_name"], 0) + 1
    rows = vectors.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/raw_listings.parquet").count()
    for short, column in [("property", "property_type"), ("country", "country"), ("room", "room_type")]:
        k = sizes[column]
        for r in rows:
            vec, idx = r[f"{short}_vec"], r[f"{short}_index"]
            assert len(vec) == k and sum(vec) in (0.0, 1.0)
            assert (sum(vec) == 0.0) == (idx == k)
            if idx < k:
                assert vec[int(idx)] == 1.0


def test_dummy_arrays_sum_to_zero_or_one(spark, sf001):
    coded = featuresets.dummy_coded_listings(spark, sf001)
    for name in ["property_dummies", "country_dummies", "room_dummies"]:
        sums = coded.select(F.aggregate(name, F.lit(0), lambda a, b: a + b).alias("s")).distinct().collect()
        assert {r["s"] for r in sums} <= {0, 1}


def test_feature_vectors_hold_three_ones(spark, sf001):
    rows = featuresets.feature_vector_assembly(spark, sf001).collect()
    widths = {len(r["features"]) for r in rows}
    assert len(widths) == 1
    assert all(sum(1 for v in r["features"][3:] if v == 1.0) == 3 for r in rows)

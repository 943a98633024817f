"""Small hand-built inputs with the awkward cases each operator must handle."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staylens.functions.expressions import ascii_text, band_weight, price_band
from staylens.operators import clean, evaluate, stats
from staylens.operators import features as fx
from staylens.operators.ranking import average_rank, global_rank


def test_price_bands(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,), (100.0,), (100.5,), (101.0,), (999.0,), (1000.0,)],
                               "price double")
    got = [r[0] for r in df.select(price_band("price")).collect()]
    assert got == [None, None, "1-100", "1-100", None, "101-200", "901-999", None]


def test_band_weights(spark):
    df = spark.createDataFrame([(p,) for p in [100, 101, 400, 401, 500, 501, 900, 901, None, 0, -5]],
                               "price int")
    got = [r[0] for r in df.select(band_weight("price")).collect()]
    assert got == [10, 9, 7, 6, 6, 5, 2, 1, 1, 10, 10]


def test_weight_bounds_must_rise():
    with pytest.raises(ValueError):
        band_weight("price", [(100, 10), (400, 7), (400, 6)])


def test_rare_values_counted_once(spark):
    # Group a has 29 rows; group b has 30 rows, one of which has a rare 'b' value.
    rows = [("a", 1.0, 10)] * 29 + [("b", 1.0, 10)] * 29 + [("b", 9.5, 10)]
    rows += [("c", 1.0, 10)] * 30
    df = spark.createDataFrame(rows, "a string, b double, price int")
    kept = clean.drop_rare(df, ["a", "b"], min_count=30)
    counts = {r["a"]: r["n"] for r in kept.groupBy("a").agg(F.count(F.lit(1)).alias("n")).collect()}
    # 'b' keeps 29 rows although it had 30 when counted.
    assert counts == {"b": 29, "c": 30}


def test_ascii_text(spark):
    # Made-up text with an accented letter, an emoji and a combining accent.
    df = spark.createDataFrame([(None,), ("",), ("aé😀b",), ("éx",)], "s string")
    got = [r[0] for r in df.select(ascii_text("s")).collect()]
    assert got == [None, "", "a  b", "e x"]


def test_ascii_only_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "ü", 2.5)], "i int, s string, d double")
    out = clean.ascii_only(df)
    assert out.schema == df.schema
    assert out.collect()[0] == (1, " ", 2.5)


def test_category_dictionary_and_encoding(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    fit_rows = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "k string")
    apply_rows = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "k string")
    dictionary = {r["label"]: r["label_index"] for r in fx.category_dictionary(fit_rows, ["k"]).collect()}
    assert dictionary == {"b": 0, "a": 1, "c": 2}
    model = Pipeline(stages=[fx.indexer(["k"]), fx.one_hot(["k"])]).fit(fit_rows)
    out = model.transform(apply_rows).select("k_index", vector_to_array("k_vec").alias("v")).collect()
    assert [r["k_index"] for r in out] == [1.0, 0.0, 2.0, 3.0, 3.0]
    assert all(len(r["v"]) == 3 for r in out)
    assert out[3]["v"] == [0.0, 0.0, 0.0] and out[4]["v"] == [0.0, 0.0, 0.0]


def test_correlations_with_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, None, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, k double")
    pearson = {(r[0], r[1]): (r[2], r[3]) for r in stats.pearson_matrix(df, ["a", "b", "k"]).collect()}
    assert pearson[("a", "b")][0] == 3 and math.isclose(pearson[("a", "b")][1], 1.0)
    assert pearson[("a", "k")][1] is None
    spearman = {(r[0], r[1]): (r[2], r[3]) for r in stats.spearman_matrix(df, ["a", "b", "k"]).collect()}
    assert math.isclose(spearman[("a", "b")][1], 1.0)
    assert spearman[("a", "k")][1] is None
    assert [tuple(r) for r in stats.spearman_matrix(df.filter("a > 9"), ["a", "b"]).collect()] == [("a", "b", 0, None)]


def test_spearman_matches_pandas(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, 500).astype(float)
    y = x * 0.5 + rng.integers(0, 15, 500)
    x[::17] = np.nan
    y[::23] = np.nan
    pdf = pd.DataFrame({"x": x, "y": y})
    df = spark.createDataFrame([(None if np.isnan(a) else float(a), None if np.isnan(b) else float(b))
                                for a, b in zip(x, y)], "x double, y double")
    got = stats.spearman_matrix(df, ["x", "y"], partitions=5).collect()[0]
    assert math.isclose(got["r"], pdf.corr(method="spearman").loc["x", "y"], rel_tol=1e-9)
    assert got["pairs"] == int((~(np.isnan(x) | np.isnan(y))).sum())


def test_value_pairs_are_ranked_by_as_many_tasks_as_they_need(spark, monkeypatch):
    import numpy as np
    import pandas as pd
    asked, rank = [], stats.average_rank
    monkeypatch.setattr(stats, "average_rank", lambda *args, partitions: asked.append(partitions) or rank(*args, partitions=partitions))
    monkeypatch.setattr(stats, "BLOCK_ROWS", 50)
    monkeypatch.setattr(stats, "PAIRS_PER_TASK", 100)
    rng = np.random.default_rng(5)
    # A column with a value per row, one with a value that most rows have, and both signs of zero.
    pdf = pd.DataFrame({"each": rng.permutation(600) / 7, "most": np.where(rng.random(600) < 0.8, 1.0, rng.integers(0, 9, 600)),
                        "zero": rng.choice([0.0, -0.0, 1.0, -1.0], 600), "none": np.nan})
    pdf.loc[::11, "each"] = np.nan
    pdf.loc[::7, "most"] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in pdf.itertuples(index=False)]
    found = stats.spearman_matrix(spark.createDataFrame(rows, "each double, most double, zero double, none double"), list(pdf)).collect()
    want = pdf.corr(method="spearman")
    assert len(found) == 6 and max(n or 0 for n in asked) > 8
    for r in found:
        assert r["pairs"] == int(pdf[[r["x_column"], r["y_column"]]].notna().all(axis=1).sum())
        expected = want.loc[r["x_column"], r["y_column"]]
        assert r["r"] is None if np.isnan(expected) else math.isclose(r["r"], expected, abs_tol=1e-9)


def test_equal_values_are_ranked_as_one(spark):
    rows = spark.createDataFrame([("a", 1.0, 2), ("a", 1.0, 1), ("a", 3.0, 1), ("b", 0.0, 5)], "g string, v double, n long")
    ranks = average_rank(rows, ["g"], "v", "n", partitions=3).collect()
    assert sorted((r["g"], r["v"], r["n"], r["avg_rank"]) for r in ranks) == [("a", 1.0, 3, 2.0), ("a", 3.0, 1, 4.0), ("b", 0.0, 5, 3.0)]


def test_duplicates(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "x")], "a int, b string")
    assert clean.drop_duplicates(df).count() == 2
    surplus = clean.duplicate_rows(df).collect()
    assert sorted(surplus) == [(1, None), (1, None)]


def test_union_by_name(spark):
    left = spark.createDataFrame([(1, "x")], "a int, b string")
    right = spark.createDataFrame([(2.5, 3)], "c double, a int")
    out = clean.union_tables(left, right)
    assert out.columns == ["a", "b", "c"]
    assert sorted(out.collect(), key=lambda r: r[0]) == [(1, "x", None), (3, None, 2.5)]


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    m = evaluate.regression_metrics(df, "y", "p").first()
    assert math.isclose(m["mae"], 1.0) and math.isclose(m["rmse"], 1.0) and math.isclose(m["r2"], -0.5)


def test_metrics_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "y double, p double")
    assert evaluate.regression_metrics(df, "y", "p").first()["r2"] is None


def test_awkward_names(spark):
    # Names with spaces and dots, and levels with '/' and '&'.
    df = spark.createDataFrame([("Camper/RV", 1.0), ("Bed & Breakfast", 2.0)] * 20,
                               "`Property type` string, `a.b` double")
    assert clean.complete_rows(df).count() == 40
    assert clean.drop_rare(df, ["Property type", "a.b"], min_count=20).count() == 40
    coded = fx.dummy_arrays(df, {"Property type": "dummies"}).select("Property type", "dummies").distinct()
    assert sorted(map(tuple, coded.collect())) == [("Bed & Breakfast", [0]), ("Camper/RV", [1])]


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(5,), (5,), (None,)], "v int")
    rows = stats.histogram(df, "v", bins=36).collect()
    assert len(rows) == 1 and rows[0]["count"] == 2 and rows[0]["density"] is None


def test_histogram_keeps_empty_bins_and_max(spark):
    df = spark.createDataFrame([(0,), (10,)], "v int")
    rows = stats.histogram(df, "v", bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 1]
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in rows), 1.0)


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 8, 20]], "v double")
    rows = stats.kernel_density(df, "v", points=400).orderBy("point").collect()
    step = rows[1]["x"] - rows[0]["x"]
    assert all(r["density"] > 0 for r in rows)
    assert abs(sum(r["density"] for r in rows) * step - 1.0) < 0.01


def test_global_rank_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)] + [(3, 5)] * 5, "k int, v int")
    ranked = global_rank(df, [F.col("k"), F.col("v")], partitions=5).orderBy("row_rank").collect()
    assert [r["row_rank"] for r in ranked] == list(range(1, 206))
    keys = [(r["k"], r["v"]) for r in ranked]
    assert keys == sorted(keys)


def test_exact_split_size(spark):
    df = spark.createDataFrame([(i // 3, i) for i in range(101)], "listing_id long, v int")
    split = fx.exact_split(df, "listing_id", ["v"], seed=100, test_share=0.2)
    assert split.filter(F.col("split") == "test").count() == 21


def test_spec_rejects_label_as_feature():
    with pytest.raises(ValueError):
        fx.ModelSpec("price", ("price",), ())
    with pytest.raises(ValueError):
        fx.ModelSpec("price", ("weights",), (), weight="weights")


def test_rare_values_of_either_zero_are_one_value(spark):
    df = spark.createDataFrame([(0.0,)] * 20 + [(-0.0,)] * 20 + [(1.0,)] * 20 + [(None,)] * 40, "a double")
    assert clean.drop_rare(df, ["a"], min_count=30).count() == 40


def test_dummy_arrays_of_nulls_and_single_levels(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", None), (None, "x")], "k string, one string")
    rows = fx.dummy_arrays(df, {"k": "ks", "one": "ones"}).select("k", "ks", "ones").collect()
    assert {r["k"]: r["ks"] for r in rows} == {"a": [0, 0], "b": [1, 0], "c": [0, 1], None: [0, 0]}
    assert all(r["ones"] == [] for r in rows)


def test_surplus_copies_over_several_chunks(spark):
    df = spark.createDataFrame([(1, None)] * 8 + [(2, "b")] * 2 + [(3, "c")], "k int, s string")
    rows = sorted(r["k"] for r in clean.duplicate_rows(df, chunk=3).collect())
    assert rows == [1] * 7 + [2]


def test_exact_split_when_many_rows_share_a_key(spark):
    df = spark.createDataFrame([(None, i) for i in range(60)] + [(7, i) for i in range(40)], "listing_id long, v int")
    split = fx.exact_split(df, "listing_id", ["v"], test_share=0.2)
    assert sorted(r["v"] for r in split.filter("split = 'test'").collect()) == list(range(20))
    assert fx.exact_split(df.limit(0), "listing_id", ["v"]).count() == 0


def test_pearson_far_from_the_column_mean(spark):
    # x and y move together only in rows far from the mean of x; y is null elsewhere.
    rows = [(1e9 + i, float(i), 5.0) for i in range(5)] + [(0.0, None, None)] * 50
    df = spark.createDataFrame(rows, "x double, y double, c double")
    r = {(x["x_column"], x["y_column"]): x["r"] for x in stats.pearson_matrix(df, ["x", "y", "c"]).collect()}
    assert math.isclose(r["x", "y"], 1.0, abs_tol=1e-9)
    assert r["x", "c"] is None and r["y", "c"] is None


def test_histogram_skips_nan(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (float("nan"),)], "v double")
    assert [r["count"] for r in stats.histogram(df, "v", bins=2).orderBy("bin").collect()] == [1, 1]


def test_keyed_random_split_is_stable(spark):
    df = spark.createDataFrame([(i % 50, i) for i in range(1000)], "listing_id long, v int")
    a, b = fx.random_split(df, (0.8, 0.2), seed=42, key="listing_id")
    assert a.count() + b.count() == 1000
    again, _ = fx.random_split(df.repartition(7), (0.8, 0.2), seed=42, key="listing_id")
    assert sorted(a.collect()) == sorted(again.collect())
    keys_a = {r[0] for r in a.select("listing_id").distinct().collect()}
    keys_b = {r[0] for r in b.select("listing_id").distinct().collect()}
    assert not keys_a & keys_b


def test_sql_view_and_inline_rows(spark):
    from staylens.sources.tables import inline_rows, sql_view
    # A made-up request row typed by hand.
    df = inline_rows(spark, [(4, 1.0, 2, "Apartment", "Italy", "Private room")],
                     "accommodates int, bathrooms double, bedrooms int, property_type string, country string, "
                     "room_type string")
    out = sql_view(df, "one_request", "SELECT country, accommodates * 2 AS guests FROM one_request")
    assert out.collect() == [("Italy", 8)]


def test_drop_label(spark):
    df = spark.createDataFrame([(1, 2, 3)], "price int, weights int, beds int")
    assert clean.drop_label(df, "price", ["weights"]).columns == ["beds"]


def test_whole_rows_are_combined_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 50)
    single = spark.range(2000).select("id", F.lit(None).cast("double").alias("x"))
    # One row is there 3,000 times, another twice.
    df = single.union(single.filter("id = 7")).union(spark.range(3000).select(F.lit(-1).cast("long"), F.lit(0.5)))
    kept = clean.drop_duplicates(df)
    assert kept.rdd.getNumPartitions() > 100 and kept.columns == df.columns
    assert sorted(r["id"] for r in kept.collect()) == list(range(-1, 2000))
    assert sorted(r["id"] for r in clean.duplicate_rows(df).collect()) == [-1] * 2999 + [7]


def test_rows_are_read_once_to_count_and_once_to_combine(spark, scratch):
    # A row with 600 copies among 4,000 is no reason to read the table once more for it.
    rows = spark.range(4000).selectExpr("if(id < 600, null, id) as id", "if(id < 600, 'same', string(id)) as name")
    rows.write.parquet(f"{scratch}/rows")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.read.parquet(f"{scratch}/rows").mapInArrow(count, "id long, name string")
    assert clean.drop_duplicates(df).count() == 3401
    assert read.value == 2 * 4000


def test_copies_are_counted_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    asked, even = [], clean.in_even_tasks
    monkeypatch.setattr(clean, "in_even_tasks", lambda *args: asked.append(args) or even(*args))
    assert clean.duplicate_rows(spark.createDataFrame([(1,), (1,), (2,)], "k int")).count() == 1 and len(asked) == 1

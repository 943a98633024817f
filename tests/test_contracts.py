"""Input that once gave wrong answers: line breaks after digits, and lengths of assembled vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.functions import validation
from staylens.plans import featuresets


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("4",), ("4\n",), ("4.5\n",)], "v string")
    count, decimal = F.col("v").rlike(validation.COUNT_PATTERN), F.col("v").rlike(validation.DECIMAL_PATTERN)
    assert [tuple(r) for r in rows.select(count, decimal).collect()] == [(True, True), (False, False), (False, False)]


def test_vector_length_is_numbers_and_dictionary(spark, tiny):
    labels = featuresets.category_indexing(spark, tiny).count()
    lengths = featuresets.feature_vector_assembly(spark, tiny).select(F.size("features").alias("n")).distinct().collect()
    assert [r.n for r in lengths] == [3 + labels]

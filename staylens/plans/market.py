"""How listings are priced: spellings of their categories, effects of amenities, and prices from models that never saw them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import all_present, hash_bucket, log_value
from staylens.functions.parsing import brace_list
from staylens.operators import models
from staylens.operators.current import current_listings
from staylens.plans.inventory import all_exports
from staylens.plans.listings import CATEGORICAL_FEATURES, KEYS, LABEL
from staylens.plans.modelling import LOG_SPEC
from staylens.session import written
from staylens.sources.tables import raw_listings, score_requests

FOLDS = 5
FOLD_SEED = 7


def spelling_key(value: Column) -> Column:
    """Equal for spellings of one category: letter case, outer spaces and an escaped ``&`` don't matter."""
    return F.lower(F.trim(F.replace(value, F.lit("&amp;"), F.lit("&"))))


def category_spelling_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a category beside the known one: that with most listing rows, ties to the smallest.

    ``canonical`` is null for a category that no listing has.
    """
    def values(rows: DataFrame, name: str) -> DataFrame:
        # Hot values shrink to one row per task before they meet.
        long = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                               for c in CATEGORICAL_FEATURES])).alias("v")).select("v.*")
        return long.filter("trim(value) <> ''").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(name))

    counts = (values(all_exports(spark, folder), "listing_rows")
              .join(values(score_requests(spark, folder), "request_rows"), ["column_name", "value"], "full")
              .fillna(0, ["listing_rows", "request_rows"]))
    category = Window.partitionBy("column_name", spelling_key(F.col("value")))
    known = F.when(F.col("listing_rows") > 0, F.struct(-F.col("listing_rows"), F.col("value").alias("value")))
    return counts.select("column_name", "value", F.min(known).over(category)["value"].alias("canonical"), "listing_rows", "request_rows")


CATEGORY_SPELLING_DICTIONARY_SQL = f"""
WITH listings AS (SELECT * FROM raw_listings UNION ALL BY NAME SELECT * FROM city_exports), every AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, 1 AS l, 0 AS r FROM listings UNION ALL SELECT '{c}', {c}, 0, 1 FROM score_requests"
                      for c in CATEGORICAL_FEATURES)}
), counts AS (
  SELECT column_name, value, sum(l)::BIGINT AS listing_rows, sum(r)::BIGINT AS request_rows,
         lower(trim(replace(value, '&amp;', '&'))) AS spelling
  FROM every WHERE trim(value) <> '' GROUP BY 1, 2
)
SELECT column_name, value, (SELECT k.value FROM counts k WHERE k.column_name = c.column_name AND k.spelling = c.spelling AND k.listing_rows > 0
                            ORDER BY k.listing_rows DESC, k.value LIMIT 1) AS canonical, listing_rows, request_rows
FROM counts c
"""


def amenity_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """For every amenity the mean price of its listings, and that price relative to comparable listings.

    Listings with equal country, room type and size are comparable.  Rows are
    added up per group and amenity before groups meet their mean, so no row is joined.
    """
    group = ["country", "room_type", "accommodates"]
    rows = (raw_listings(spark, folder).select(*group, LABEL, brace_list("amenities").alias("amenities"))
            .dropna(subset=[*group, LABEL, "amenities"]).filter(F.col(LABEL) != 0))
    means = rows.groupBy(*group).agg(F.avg(LABEL).alias("usual"))
    sums = (rows.select(*group, LABEL, F.explode(F.array_distinct("amenities")).alias("amenity"))
            .groupBy(*group, "amenity").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("total")))
    return sums.join(means, group).groupBy("amenity").agg(
        F.sum("n").alias("listing_rows"), (F.sum("total") / F.sum("n")).alias("mean_price"),
        (F.sum(F.col("total") / F.col("usual")) / F.sum("n")).alias("relative_price"))


AMENITY_PRICE_EFFECTS_SQL = """
WITH usable AS (
  SELECT *, avg(price) OVER (PARTITION BY country, room_type, accommodates) AS usual,
         list_distinct(list_filter(list_transform(regexp_extract_all(amenities[2:-2], '"[^"]*"|[^",]+'), lambda x: replace(x, '"', '')), lambda x: x <> '')) AS items
  FROM raw_listings
  WHERE price <> 0 AND country IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL AND amenities LIKE '{%}'
), each AS (SELECT unnest(items) AS amenity, price, usual FROM usable)
SELECT amenity, count(*) AS listing_rows, avg(price) AS mean_price, avg(price / usual) AS relative_price FROM each GROUP BY 1
"""


def cross_fitted_prices(listings: DataFrame) -> DataFrame:
    """Expected price of every listing from a model trained on the other four folds of listings.

    The model is that of the log-price job.  A listing without a price, or with price 0, gets an expected price as well.
    """
    fold = hash_bucket("listing_id", FOLD_SEED, FOLDS).cast("int")
    rows = listings.filter(all_present(listings.schema, KEYS)).select("listing_id", LABEL, *KEYS, fold.alias("fold"))
    rows = written(rows.withColumn("log_price", log_value(LABEL)), "price_check_rows")

    def model_without(k: int) -> PipelineModel:
        return models.log_target_fit(rows.filter(F.col("log_price").isNotNull() & (F.col("fold") != k)), LOG_SPEC, "log_price", kind="log")

    parts = [model_without(k).transform(rows.filter(F.col("fold") == k)) for k in range(FOLDS)]
    parts = [part.select("listing_id", LABEL, "fold", F.col("predicted_price").alias("expected_price")) for part in parts]
    return reduce(DataFrame.unionByName, parts).withColumn("gap", F.when(F.col(LABEL) > 0, F.col(LABEL) - F.col("expected_price")))


def listing_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every current listing's price beside the price that similar listings suggest."""
    return cross_fitted_prices(current_listings(all_exports(spark, folder)))

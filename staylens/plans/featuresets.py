"""Model inputs built from the clean listing rows: category dictionaries,
indicator vectors, dummy arrays, assembled feature arrays, standardized
numbers and the two train/test splits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import features as fx
from staylens.plans.listings import (CATEGORICAL_FEATURES, MODEL_COLUMNS, NUMERIC_FEATURES, POPULATIONS_SQL,
                                     clean_rows)
from staylens.sources.tables import raw_listings

SPLIT_SEED = 42
TRAIN_SHARE = 80
SHUFFLE_SEED = 100
TEST_SHARE = 0.2

# Short output names of the three category columns.
SHORT = {"property_type": "property", "country": "country", "room_type": "room"}


def category_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Category dictionaries of the price models, fitted on the clean rows."""
    clean = clean_rows(raw_listings(spark, folder))
    return fx.category_dictionary(clean, CATEGORICAL_FEATURES)


CATEGORY_INDEXING_SQL = f"""
WITH {POPULATIONS_SQL}, counts AS (
  SELECT 'property_type' AS column_name, property_type AS label, count(*)::BIGINT AS rows FROM clean GROUP BY 2
  UNION ALL SELECT 'country', country, count(*)::BIGINT FROM clean GROUP BY 2
  UNION ALL SELECT 'room_type', room_type, count(*)::BIGINT FROM clean GROUP BY 2
)
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, label) - 1)::INT AS label_index, rows
FROM counts
"""


def encoder_pipeline(cols=CATEGORICAL_FEATURES) -> Pipeline:
    """String indexers and indicator encoders for the category columns."""
    return Pipeline(stages=[fx.indexer(cols), fx.one_hot(cols)])


def one_hot_listing_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's categories as indicator arrays from clean-row dictionaries."""
    raw = raw_listings(spark, folder)
    model = encoder_pipeline().fit(clean_rows(raw))
    coded = model.transform(raw.select("listing_id", *CATEGORICAL_FEATURES))
    out = [F.col("listing_id")]
    for c in CATEGORICAL_FEATURES:
        out += [F.col(c + "_index").alias(SHORT[c] + "_index"),
                vector_to_array(F.col(c + "_vec")).alias(SHORT[c] + "_vec")]
    return coded.select(*out)


def dummy_coded_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with 0/1 dummy arrays; each column's first level is the baseline."""
    clean = clean_rows(raw_listings(spark, folder))
    names = {c: SHORT[c] + "_dummies" for c in CATEGORICAL_FEATURES}
    return fx.dummy_arrays(clean, names).select(*MODEL_COLUMNS, *names.values())


def feature_vector_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's model input: three numbers then three indicator blocks.

    Indicator blocks keep every label of the dictionary (no unseen slot), so
    each block holds exactly one 1.0 on clean rows.
    """
    clean = clean_rows(raw_listings(spark, folder))
    stages = [fx.indexer(CATEGORICAL_FEATURES),
              fx.one_hot(CATEGORICAL_FEATURES),
              fx.assembler([*NUMERIC_FEATURES, *[c + "_vec" for c in CATEGORICAL_FEATURES]])]
    model = Pipeline(stages=stages).fit(clean)
    return model.transform(clean).select("price", vector_to_array("features").alias("features"))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows' numbers standardized with training-row statistics."""
    clean = fx.hash_split(clean_rows(raw_listings(spark, folder), extra=["listing_id"]),
                          seed=SPLIT_SEED, train_share=TRAIN_SHARE)
    is_train = F.col("split") == "train"
    z = fx.standardize(clean, NUMERIC_FEATURES, is_train)
    return z.select("listing_id", is_train.alias("is_train"), *[c + "_z" for c in NUMERIC_FEATURES])


STANDARDIZED_FEATURES_SQL = f"""
WITH {POPULATIONS_SQL}, split AS (
  SELECT *, coalesce((('0x' || substr(md5('42:' || listing_id::VARCHAR), 1, 8))::BIGINT % 100) < 80, false) AS is_train
  FROM clean
), st AS (
  SELECT avg(accommodates) AS ma, stddev_pop(accommodates) AS sa, avg(bathrooms) AS mb, stddev_pop(bathrooms) AS sb,
         avg(bedrooms) AS md, stddev_pop(bedrooms) AS sd FROM split WHERE is_train
)
SELECT listing_id, is_train,
       CASE WHEN sa > 0 THEN (accommodates - ma) / sa ELSE 0 END::DOUBLE AS accommodates_z,
       CASE WHEN sb > 0 THEN (bathrooms - mb) / sb ELSE 0 END::DOUBLE AS bathrooms_z,
       CASE WHEN sd > 0 THEN (bedrooms - md) / sd ELSE 0 END::DOUBLE AS bedrooms_z
FROM split, st
"""


def hash_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows split about 80/20 by a seeded hash of the listing number."""
    clean = clean_rows(raw_listings(spark, folder), extra=["listing_id"])
    return fx.hash_split(clean, seed=SPLIT_SEED, train_share=TRAIN_SHARE)


HASH_TRAIN_TEST_SPLIT_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT listing_id, {', '.join(MODEL_COLUMNS)},
       CASE WHEN (('0x' || substr(md5('42:' || listing_id::VARCHAR), 1, 8))::BIGINT % 100) < 80
            THEN 'train' ELSE 'test' END AS split
FROM clean
"""


def exact_size_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with exactly ceil(0.2 n) test rows chosen by a seeded shuffle."""
    clean = clean_rows(raw_listings(spark, folder), extra=["listing_id"])
    return fx.exact_split(clean, "listing_id", [*MODEL_COLUMNS, "listing_id"], seed=SHUFFLE_SEED, test_share=TEST_SHARE)


EXACT_SIZE_SPLIT_SQL = f"""
WITH {POPULATIONS_SQL}, ordered AS (
  SELECT listing_id, {', '.join(MODEL_COLUMNS)},
         row_number() OVER (ORDER BY ('0x' || substr(md5('100:' || listing_id::VARCHAR), 1, 8))::BIGINT NULLS LAST,
                            {', '.join(c + ' NULLS LAST' for c in [*MODEL_COLUMNS, 'listing_id'])}) AS pos,
         count(*) OVER () AS n
  FROM clean
)
SELECT listing_id, {', '.join(MODEL_COLUMNS)},
       CASE WHEN pos <= ceil(n * 0.2 - 1e-9) THEN 'test' ELSE 'train' END AS split
FROM ordered
"""

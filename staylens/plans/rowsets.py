"""Row-level jobs over the listing exports: column selection, derived price
columns, deduplication, unions and the regional modelling table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.expressions import PRICE_BANDS, band_weight, log1p_value, log_value, price_band
from staylens.operators import clean as ops
from staylens.plans.listings import POPULATIONS_SQL, clean_rows
from staylens.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, city_exports, raw_listings

DEFAULT_COUNTRY = "United States"


def numeric_column_select(spark: SparkSession, folder: str) -> DataFrame:
    """Only the numeric columns of the raw export, of every numeric type."""
    return ops.select_by_type(raw_listings(spark, folder), ops.NUMERIC)


def price_log_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both log transforms of price used as model targets."""
    raw = raw_listings(spark, folder)
    return raw.select("listing_id", "price", log_value("price").alias("log_price"),
                      log1p_value("price").alias("log1p_price"))


PRICE_LOG_COLUMNS_SQL = """
SELECT listing_id, price,
       CASE WHEN price > 0 THEN ln(price) END AS log_price,
       CASE WHEN price > -1 THEN ln(1 + price) END AS log1p_price
FROM raw_listings
"""


def price_band_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's inclusive hundred-wide price band, null where none applies."""
    raw = raw_listings(spark, folder)
    return raw.select("listing_id", "price", price_band("price").alias("Price_Range"))


def price_band_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's training weight of the weighted price model."""
    raw = raw_listings(spark, folder)
    return raw.select("listing_id", "price", band_weight("price").alias("weights"))


PRICE_BAND_WEIGHTS_SQL = """
SELECT listing_id, price,
       (CASE WHEN price <= 100 THEN 10 WHEN price <= 200 THEN 9 WHEN price <= 300 THEN 8
             WHEN price <= 400 THEN 7 WHEN price <= 500 THEN 6 WHEN price <= 600 THEN 5
             WHEN price <= 700 THEN 4 WHEN price <= 800 THEN 3 WHEN price <= 900 THEN 2
             ELSE 1 END)::INT AS weights
FROM raw_listings
"""


def distinct_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct whole row of the raw export."""
    return ops.drop_duplicates(raw_listings(spark, folder))


DISTINCT_LISTING_ROWS_SQL = "SELECT DISTINCT * FROM raw_listings"


def surplus_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of repeated raw rows: k copies give k - 1 rows."""
    return ops.duplicate_rows(raw_listings(spark, folder))


SURPLUS_DUPLICATE_ROWS_SQL = f"""
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(LISTING_COLUMNS)}) AS copy_no FROM raw_listings
) WHERE copy_no > 1
"""


def union_listing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export followed by both city exports, matched by column name."""
    return ops.union_tables(raw_listings(spark, folder), city_exports(spark, folder))


def _raw_columns_sql(source: str) -> str:
    return f"SELECT {', '.join(LISTING_COLUMNS)} FROM {source}"


UNION_LISTING_SOURCES_SQL = f"{_raw_columns_sql('raw_listings')} UNION ALL {_raw_columns_sql('city_exports')}"


def country_listing_rows(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Raw rows of one country, compared exactly."""
    return ops.filter_equals(raw_listings(spark, folder), "country", country)


COUNTRY_LISTING_ROWS_SQL = "SELECT * FROM raw_listings WHERE country = 'United States'"


def regional_rows(raw: DataFrame, cities: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's rows plus the city exports, deduplicated, fully complete."""
    combined = ops.union_tables(ops.filter_equals(raw, "country", country), cities)
    # Completeness is a property of the row, so filtering before the
    # deduplication gives the same rows and shuffles fewer of them.
    return ops.drop_duplicates(ops.complete_rows(combined))


def regional_listing_rows(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The regional modelling table built from the raw and city exports."""
    return regional_rows(raw_listings(spark, folder), city_exports(spark, folder), country)


def ascii_text_listing_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export with every non-ASCII code point in text replaced by a space."""
    return ops.ascii_only(raw_listings(spark, folder))


def category_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct property type, country and room type triples of the clean rows."""
    clean = clean_rows(raw_listings(spark, folder))
    return ops.distinct_values(clean, ["property_type", "country", "room_type"])


REGIONAL_LISTING_ROWS_SQL = f"""
WITH combined AS (
  SELECT {', '.join(LISTING_COLUMNS)} FROM raw_listings WHERE country = 'United States'
  UNION ALL SELECT {', '.join(LISTING_COLUMNS)} FROM city_exports
)
SELECT DISTINCT * FROM combined
WHERE {' AND '.join(f"{c} IS NOT NULL" for c in LISTING_COLUMNS)}
  AND NOT isnan(longitude) AND NOT isnan(bathrooms) AND NOT isnan(reviews_per_month)
"""

ASCII_TEXT_LISTING_EXPORT_SQL = "SELECT " + ", ".join(
    f"regexp_replace({f.name}, '[^\\x00-\\x7F]', ' ', 'g') AS {f.name}" if f.dataType.simpleString() == "string"
    else f.name
    for f in LISTING_SCHEMA.fields) + " FROM raw_listings"

NUMERIC_COLUMN_SELECT_SQL = "SELECT " + ", ".join(
    f.name for f in LISTING_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "int", "double")
) + " FROM raw_listings"

PRICE_BAND_LABELS_SQL = "SELECT listing_id, price, CASE " + " ".join(
    f"WHEN price BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in PRICE_BANDS
) + " END AS Price_Range FROM raw_listings"

CATEGORY_COMBINATIONS_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT DISTINCT property_type, country, room_type FROM clean
"""

"""The listing populations every report and model starts from.

* modelling rows: the seven modelling columns, none null or NaN;
* priced rows: modelling rows whose price is not 0;
* clean rows: priced rows whose six attribute values each occur in at least
  30 priced rows (counted once, before any row is dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylens.functions.expressions import all_present, col
from staylens.operators.clean import drop_rare, filter_nonzero

LABEL = "price"
# The six listing attributes the price models use, as group keys.
KEYS = ["country", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms"]
MODEL_COLUMNS = ["price", "country", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms"]
NUMERIC_FEATURES = ["accommodates", "bathrooms", "bedrooms"]
CATEGORICAL_FEATURES = ["property_type", "country", "room_type"]
MIN_COUNT = 30


def modelling_rows(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows whose seven modelling columns are present, projected to them.

    ``extra`` columns (such as ``listing_id``) are carried along unchecked.
    """
    keep = (extra or []) + MODEL_COLUMNS
    return raw.filter(all_present(raw.schema, MODEL_COLUMNS)).select(*[col(c) for c in keep])


def priced_rows(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Modelling rows with a price other than 0."""
    return filter_nonzero(modelling_rows(raw, extra), LABEL)


def clean_rows(raw: DataFrame, extra: list[str] | None = None, min_count: int = MIN_COUNT) -> DataFrame:
    """Priced rows without a rare attribute value."""
    return drop_rare(priced_rows(raw, extra), KEYS, min_count=min_count)


def complete_listing_rows(raw: DataFrame) -> DataFrame:
    """Rows with no null or NaN in any column."""
    return raw.filter(all_present(raw.schema, raw.columns))


# DuckDB text of the same populations, over a view named raw_listings; the
# oracle queries of the reports start from these common table expressions.
POPULATIONS_SQL = """
modelling AS (
  SELECT * FROM raw_listings
  WHERE price IS NOT NULL AND country IS NOT NULL AND property_type IS NOT NULL
    AND room_type IS NOT NULL AND accommodates IS NOT NULL AND bathrooms IS NOT NULL
    AND NOT isnan(bathrooms) AND bedrooms IS NOT NULL
),
priced AS (SELECT * FROM modelling WHERE price <> 0),
clean AS (
  SELECT * FROM priced
  WHERE country IN (SELECT country FROM priced GROUP BY 1 HAVING count(*) >= 30)
    AND property_type IN (SELECT property_type FROM priced GROUP BY 1 HAVING count(*) >= 30)
    AND room_type IN (SELECT room_type FROM priced GROUP BY 1 HAVING count(*) >= 30)
    AND accommodates IN (SELECT accommodates FROM priced GROUP BY 1 HAVING count(*) >= 30)
    AND bathrooms IN (SELECT bathrooms FROM priced GROUP BY 1 HAVING count(*) >= 30)
    AND bedrooms IN (SELECT bedrooms FROM priced GROUP BY 1 HAVING count(*) >= 30)
),
complete AS (
  SELECT * FROM raw_listings
  WHERE listing_id IS NOT NULL AND name IS NOT NULL AND host_id IS NOT NULL AND host_name IS NOT NULL
    AND host_response_rate IS NOT NULL AND host_is_superhost IS NOT NULL
    AND host_total_listings_count IS NOT NULL AND street IS NOT NULL AND city IS NOT NULL
    AND neighbourhood_cleansed IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND property_type IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL
    AND bathrooms IS NOT NULL AND NOT isnan(bathrooms) AND bedrooms IS NOT NULL
    AND amenities IS NOT NULL AND price IS NOT NULL AND minimum_nights IS NOT NULL
    AND maximum_nights IS NOT NULL AND availability_365 IS NOT NULL
    AND calendar_last_scraped IS NOT NULL AND number_of_reviews IS NOT NULL
    AND last_review_date IS NOT NULL AND review_scores_rating IS NOT NULL
    AND review_scores_accuracy IS NOT NULL AND review_scores_cleanliness IS NOT NULL
    AND review_scores_checkin IS NOT NULL AND review_scores_communication IS NOT NULL
    AND review_scores_location IS NOT NULL AND review_scores_value IS NOT NULL
    AND reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)
)
"""

"""Named input tables and their declared schemas.

A dataset folder holds one Parquet table per name (``raw_listings``,
``city_exports``, ``score_requests``), stored either as a single file
``<name>.parquet`` or as a folder of part files with that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 35 columns of a listing export, in export order, with the types the
# modelling jobs expect.
LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_response_rate", T.StringType()),
    T.StructField("host_is_superhost", T.StringType()),
    T.StructField("host_total_listings_count", T.IntegerType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighbourhood_cleansed", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.IntegerType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("amenities", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("maximum_nights", T.IntegerType()),
    T.StructField("availability_365", T.IntegerType()),
    T.StructField("calendar_last_scraped", T.StringType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("last_review_date", T.StringType()),
    T.StructField("review_scores_rating", T.StringType()),
    T.StructField("review_scores_accuracy", T.IntegerType()),
    T.StructField("review_scores_cleanliness", T.IntegerType()),
    T.StructField("review_scores_checkin", T.IntegerType()),
    T.StructField("review_scores_communication", T.IntegerType()),
    T.StructField("review_scores_location", T.IntegerType()),
    T.StructField("review_scores_value", T.IntegerType()),
    T.StructField("reviews_per_month", T.DoubleType()),
])

LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

# Raw pricing requests: every attribute arrives as typed text.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("accommodates", T.StringType()),
    T.StructField("bathrooms", T.StringType()),
    T.StructField("bedrooms", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("room_type", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob over the table's files, usable as a file stream source.

    A streaming file source needs a folder or a pattern; the pattern also
    matches a table stored as a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing export, with the columns, order and letter case of its file."""
    return read_table(spark, folder, "raw_listings")


def city_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The two city files of the second export, columns in their own order."""
    return read_table(spark, folder, "city_exports")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw pricing requests."""
    return read_table(spark, folder, "score_requests")


def inline_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows, such as a hand-typed pricing request."""
    return spark.createDataFrame(rows, schema)


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)

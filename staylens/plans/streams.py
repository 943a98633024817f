"""Streaming jobs run over a dataset folder's tables until every file present
is processed, returning what their sinks hold afterwards.

Outputs and progress live in a new folder under the shared checkpoint
location; calling the job again with the same folders would resume, not
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.modelling import train_log_price_model
from staylens.plans.requests import REQUEST_VALIDATION_REPORT_SQL
from staylens.session import job_folder
from staylens.sources.tables import table_glob
from staylens.streaming import jobs


def _paths(spark: SparkSession, folder: str, table: str, job: str) -> jobs.StreamPaths:
    base = job_folder(spark, job)
    return jobs.StreamPaths(source=table_glob(folder, table), output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def stream_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate pricing requests as they arrive, each distinct request once."""
    paths = _paths(spark, folder, "score_requests", "stream_request_validation")
    jobs.run(jobs.validate_requests(spark, paths))
    return spark.read.parquet(paths.output)


def stream_request_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Price arriving requests with the saved log-price model, in currency units."""
    path = model_path or train_log_price_model(spark, folder)[0]
    paths = _paths(spark, folder, "score_requests", "stream_request_scoring")
    jobs.run(jobs.score_requests(spark, paths, path))
    return spark.read.parquet(paths.output)


def stream_clean_listing_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append complete, non-zero-price modelling rows as listing files arrive."""
    paths = _paths(spark, folder, "raw_listings", "stream_clean_listing_append")
    jobs.run(jobs.append_clean_listings(spark, paths))
    return spark.read.parquet(paths.output)


def stream_country_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean price and row count per country over arriving listing files."""
    paths = _paths(spark, folder, "raw_listings", "stream_country_price_means")
    jobs.run(jobs.country_price_means(spark, paths))
    return jobs.latest_country_means(spark, paths.output)


# The streamed results equal these batch reports over the whole tables.
STREAM_CLEAN_LISTING_APPEND_SQL = """
SELECT price, country, property_type, room_type, accommodates, bathrooms, bedrooms FROM raw_listings
WHERE price IS NOT NULL AND country IS NOT NULL AND property_type IS NOT NULL AND room_type IS NOT NULL
  AND accommodates IS NOT NULL AND bathrooms IS NOT NULL AND NOT isnan(bathrooms) AND bedrooms IS NOT NULL
  AND price <> 0
"""

STREAM_COUNTRY_PRICE_MEANS_SQL = f"""
SELECT country, avg(price) AS AveragePrice, count(*)::BIGINT AS listings
FROM ({STREAM_CLEAN_LISTING_APPEND_SQL}) GROUP BY country
"""

STREAM_REQUEST_VALIDATION_SQL = REQUEST_VALIDATION_REPORT_SQL

"""Pricing requests: validation and scoring with the saved log-price model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.validation import REJECTED, validated
from staylens.operators import models
from staylens.plans.modelling import train_log_price_model
from staylens.sources.tables import REQUEST_SCHEMA, score_requests

PRICED = "priced"
SCORED_COLUMNS = ["request_id", "requested_at", "accommodates", "bathrooms", "bedrooms", "property_type",
                  "country", "room_type", "status", "predicted_price"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One copy of each whole request row (a retry repeats the whole row)."""
    return requests.select(*REQUEST_SCHEMA.fieldNames()).dropDuplicates()


def request_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request validated and cast, with status and first reason."""
    return validated(distinct_requests(score_requests(spark, folder)))


REQUEST_VALIDATION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, accommodates, bathrooms, bedrooms, property_type, country,
                  room_type FROM score_requests),
t AS (
  SELECT request_id, requested_at, trim(accommodates) AS a, trim(bathrooms) AS b, trim(bedrooms) AS d,
         trim(property_type) AS property_type, trim(country) AS country, trim(room_type) AS room_type
  FROM r
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS INT) END AS av,
            CASE WHEN regexp_full_match(b, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS bv,
            CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS INT) END AS dv
  FROM t
),
w AS (
  SELECT *, coalesce(
      CASE WHEN a IS NULL OR a = '' THEN 'missing_accommodates' WHEN av IS NULL THEN 'bad_accommodates' END,
      CASE WHEN b IS NULL OR b = '' THEN 'missing_bathrooms' WHEN bv IS NULL THEN 'bad_bathrooms' END,
      CASE WHEN d IS NULL OR d = '' THEN 'missing_bedrooms' WHEN dv IS NULL THEN 'bad_bedrooms' END) AS reason
  FROM v
)
SELECT request_id, requested_at, av AS accommodates, bv AS bathrooms, dv AS bedrooms, property_type, country,
       room_type, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM w
"""


def score_validated(model: PipelineModel, checked: DataFrame) -> DataFrame:
    """Price valid requests with a saved log-price pipeline; keep rejected ones.

    The pipeline ends with ``predicted_price`` in currency units.  Rejected
    rows pass through the same projection and get a null price, so valid and
    rejected requests leave in one pass, without a union.
    """
    scored = model.transform(checked)
    ok = F.col("status") != REJECTED
    return scored.select(
        "request_id", "requested_at", "accommodates", "bathrooms", "bedrooms", "property_type", "country",
        "room_type", F.when(ok, F.lit(PRICED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(ok, F.col("predicted_price")).alias("predicted_price"))


def saved_model_request_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Validate requests and price the valid ones with the saved log-price model.

    Without ``model_path`` the log-price model is trained on the listing
    export and saved first; the scorer always loads the model from its folder.
    """
    path = model_path or train_log_price_model(spark, folder)[0]
    model = models.load_model(path)
    return score_validated(model, request_validation_report(spark, folder))


def replay_accuracy(requests: DataFrame, model: PipelineModel, true_price: str = "price") -> DataFrame:
    """How far quotes are off, per country, for requests whose ``true_price`` is known.

    Requests pass validation and the saved model as new ones do, and repeated
    rows count each time.  Countries are those of the validated requests.
    """
    numbered = requests.select(*REQUEST_SCHEMA.fieldNames(), F.col(true_price).alias("true_price"))
    # The validated row keeps the request number only, so the price travels in a struct with it.
    checked = validated(numbered.withColumn("request_id", F.struct("request_id", "true_price")))
    scored = score_validated(model, checked).withColumn("true_price", F.col("request_id.true_price"))
    priced = F.col("status") == PRICED
    off = F.abs(F.col("predicted_price") - F.col("true_price"))
    return scored.groupBy("country").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~priced).alias("rejected"),
        F.avg(F.when(priced, F.col("true_price"))).alias("mean_price"), F.avg("predicted_price").alias("mean_quote"), F.avg(off).alias("mae"))

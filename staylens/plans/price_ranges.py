"""Price ranges for quotes: how far off the saved model is on listings that it never saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import hash_bucket
from staylens.operators import models
from staylens.operators.ranking import prefix_before
from staylens.plans.modelling import SPLIT_SEED, log_price_rows, train_log_price_model
from staylens.plans.requests import PRICED, request_validation_report, score_validated
from staylens.session import written

# Test listings below this bucket set the margins, the others check them.
CHECK_FROM = 90
# Room types with fewer calibration rows share one margin.
LEAST_ROWS = 30
# Percentage of calibration rows that a margin covers.
COVERED = 90


def margins(deviations: DataFrame) -> DataFrame:
    """(room_type, together, margin, calibration_rows, coverage) of rows (room_type, deviation, calibration).

    One row per room type and one for all of them ``together``, each with
    calibration rows.  ``margin`` is the smallest deviation that at least
    ``COVERED`` percent of the calibration rows don't exceed, ``coverage`` the share
    of the other rows within it, null where there are none.
    """
    groups = F.array(F.struct(F.col("room_type"), F.lit(0).alias("together")), F.struct(F.lit("").alias("room_type"), F.lit(1).alias("together")))
    rows = written(deviations.withColumn("group", F.explode(groups))
                   .groupBy("group.room_type", "group.together", "deviation", "calibration").agg(F.count(F.lit(1)).alias("rows")),
                   "quote_deviations")
    keys = ["room_type", "together"]
    fitted = rows.filter("calibration").drop("calibration")
    totals = fitted.groupBy(*keys).agg(F.sum("rows").alias("calibration_rows"))
    margin = (prefix_before(fitted, keys, "deviation", "rows").join(totals, keys)
              .filter(100 * (F.col("before") + F.col("rows")) >= COVERED * F.col("calibration_rows"))
              .groupBy(*keys, "calibration_rows").agg(F.min("deviation").alias("margin")))
    within = F.sum(F.when(F.col("deviation") <= F.col("margin"), F.col("rows")).otherwise(0))
    coverage = rows.filter("not calibration").join(margin, keys).groupBy(*keys).agg((within / F.sum("rows")).alias("coverage"))
    return written(margin.join(coverage, keys, "left").select(*keys, "margin", "calibration_rows", "coverage"), "quote_margins")


def with_ranges(quotes: DataFrame, table: DataFrame) -> DataFrame:
    """Quotes with ``low_price`` and ``high_price`` by the margins in ``table``.

    A room type that is null, unseen or has fewer than ``LEAST_ROWS`` calibration
    rows takes the margin of all room types; without any, the range is null.
    """
    values = F.struct("margin", "calibration_rows", "coverage")
    own = table.filter((F.col("together") == 0) & (F.col("calibration_rows") >= LEAST_ROWS)).select("room_type", values.alias("own"))
    # An aggregate without keys is always one row.
    every = table.filter("together = 1").agg(F.first(values).alias("every"))
    ranged = quotes.join(own, "room_type", "left").crossJoin(every).withColumn("by", F.coalesce("own", "every"))
    factor = F.exp("by.margin")
    return ranged.select("request_id", "requested_at", "room_type", "predicted_price", (F.col("predicted_price") / factor).alias("low_price"),
                         (F.col("predicted_price") * factor).alias("high_price"), "by.calibration_rows", "by.coverage")


def request_price_ranges(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every quote with a range that holds the true price nine times in ten.

    Without ``model_path`` the log-price model is trained and saved first; quotes
    and margins both come from the model loaded from its folder.
    """
    model = models.load_model(model_path or train_log_price_model(spark, folder)[0])
    _, test = log_price_rows(spark, folder)
    known = model.transform(test.filter("listing_id is not null"))
    deviations = known.select("room_type", F.abs(F.col("log_price") - F.col("prediction")).alias("deviation"),
                              (hash_bucket("listing_id", SPLIT_SEED, 100) < CHECK_FROM).alias("calibration"))
    quotes = score_validated(model, request_validation_report(spark, folder)).filter(F.col("status") == PRICED)
    return with_ranges(quotes, margins(deviations))

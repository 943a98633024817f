"""Price model jobs: the elastic-net recipes, their saved models, held-out
reports and coefficients, and the baseline they must beat.

Training and test rows come from a seeded MD5 bucket of the listing number,
so every engine and every run picks the same rows.  The estimators persist
their own prepared input while they iterate and release it afterwards, so
the jobs cache nothing themselves.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import band_weight, log_value
from staylens.operators import evaluate
from staylens.operators import features as fx
from staylens.operators import models
from staylens.plans.exports import read_clean_export, write_clean_export
from staylens.plans.listings import (CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES,
                                     POPULATIONS_SQL, clean_rows, complete_listing_rows, modelling_rows)
from staylens.session import job_folder, written
from staylens.sources.tables import raw_listings

SPLIT_SEED = 42
TRAIN_SHARE = 80

ROOM_SPEC = fx.ModelSpec(LABEL, tuple(NUMERIC_FEATURES), tuple(CATEGORICAL_FEATURES))
LOCATION_SPEC = fx.ModelSpec(LABEL, (*NUMERIC_FEATURES, "review_scores_location"), ("property_type", "country"))
LOG_SPEC = fx.ModelSpec("log_price", tuple(NUMERIC_FEATURES), tuple(CATEGORICAL_FEATURES))
WEIGHTED_SPEC = fx.ModelSpec(LABEL, tuple(NUMERIC_FEATURES), tuple(CATEGORICAL_FEATURES), weight="weights")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    marked = fx.hash_split(df, seed=SPLIT_SEED, train_share=TRAIN_SHARE)
    return marked.filter(F.col("split") == "train"), marked.filter(F.col("split") == "test")


def _elastic_net_report(rows: DataFrame, spec: fx.ModelSpec) -> DataFrame:
    train, test = _split(rows)
    model = models.elastic_net(train, spec)
    report = evaluate.split_report(train, model.transform(test), spec.label)
    return report


def room_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Main elastic-net price model on fully complete rows; held-out R², MAE, RMSE."""
    return _elastic_net_report(complete_listing_rows(raw_listings(spark, folder)), ROOM_SPEC)


def location_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net model with the location score in place of room type."""
    return _elastic_net_report(complete_listing_rows(raw_listings(spark, folder)), LOCATION_SPEC)


def room_model_and_split(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """The main model fitted on its training rows, and its test rows."""
    train, test = _split(complete_listing_rows(raw_listings(spark, folder)))
    model = models.elastic_net(train, ROOM_SPEC)
    return model, test


def room_model_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction beside the actual price for every held-out row of the main model."""
    model, test = room_model_and_split(spark, folder)
    return model.transform(test).select("listing_id", "price", "prediction")


def price_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the main model with its encoders, load it back, compare predictions."""
    model, test = room_model_and_split(spark, folder)
    path = models.save_model(model, job_folder(spark, "price_model") + "/model")
    loaded = models.load_model(path)
    inputs = ["listing_id", *ROOM_SPEC.columns]
    before = model.transform(test).select(*inputs, F.col("prediction").alias("prediction_before"))
    after = loaded.transform(before)
    return after.select("listing_id", "price", "prediction_before", F.col("prediction").alias("prediction_after"))


def elastic_net_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the main elastic-net model fitted on clean training rows.

    Terms are 'intercept', the numeric columns and '<column>_<label>' for each
    indicator slot, in the dictionaries' order.
    """
    train, _ = _split(clean_rows(raw_listings(spark, folder), extra=["listing_id"]))
    model = models.elastic_net(train, ROOM_SPEC)
    return coefficient_table(spark, model, ROOM_SPEC)


def coefficient_table(spark: SparkSession, model: PipelineModel, spec: fx.ModelSpec) -> DataFrame:
    """(term, coefficient) rows of a fitted linear pipeline."""
    from pyspark.ml.feature import StringIndexerModel
    from pyspark.ml.regression import LinearRegressionModel
    indexer = next((s for s in model.stages if isinstance(s, StringIndexerModel)), None)
    reg = next(s for s in model.stages if isinstance(s, LinearRegressionModel))
    terms = list(spec.numeric)
    if indexer is not None:
        for column, labels in zip(spec.categorical, indexer.labelsArray):
            terms += [f"{column}_{label}" for label in labels]
    coefs = reg.coefficients.toArray().tolist()
    rows = [("intercept", float(reg.intercept))] + [(t, float(c)) for t, c in zip(terms, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def log_price_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the log-price model.

    These are modelling rows with a positive price (the log of 0 or a negative
    price is undefined).
    """
    rows = modelling_rows(raw_listings(spark, folder), extra=["listing_id"])
    return _split(rows.filter(F.col(LABEL) > 0).withColumn("log_price", log_value(LABEL)))


def train_log_price_model(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Fit the log-price model, save it, and return its folder and report.

    The saved pipeline ends by returning ``predicted_price`` = exp(prediction),
    in currency units.
    """
    train, test = log_price_rows(spark, folder)
    model = models.log_target_fit(train, LOG_SPEC, "log_price", kind="log")
    path = models.save_model(model, job_folder(spark, "log_price_model") + "/model")
    report = evaluate.split_report(train, model.transform(test), "log_price")
    return path, report


def log_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net on ln(price); held-out metrics in log units; the model is saved."""
    _, report = train_log_price_model(spark, folder)
    return report


def weighted_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net on the exported clean rows with price-band row weights.

    The clean rows are written as a headed CSV folder and read back, as the
    training job receives them.  The export carries the listing number beside
    the seven modelling columns, because the split is keyed on it.  The weight
    is used only as a row weight; the held-out metrics are unweighted.
    """
    export_path = write_clean_export(spark, raw_listings(spark, folder), job_folder(spark, "clean_export"),
                                     extra=["listing_id"])
    clean = read_clean_export(spark, export_path, extra=["listing_id"])
    train, test = _split(clean.withColumn("weights", band_weight(LABEL)))
    model = models.weighted_fit(train, WEIGHTED_SPEC)
    return evaluate.split_report(train, model.transform(test), LABEL)


def group_mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out clean rows scored with their room type's training mean price.

    The per-room-type means are a small aggregated table joined back to the
    test rows (adaptive execution broadcasts it once measured); a room type
    missing from training falls back to the overall training mean.
    """
    rows = fx.hash_split(clean_rows(raw_listings(spark, folder), extra=["listing_id"]),
                         seed=SPLIT_SEED, train_share=TRAIN_SHARE)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    # Written first, so that Spark knows how small the means are when it joins them.
    means = written(train.groupBy("room_type").agg(F.avg(LABEL).alias("__group_mean")), "group_means")
    overall = train.agg(F.avg(LABEL).alias("__all_mean"))
    scored = (test.join(means, "room_type", "left").crossJoin(F.broadcast(overall))
              .withColumn("prediction", F.coalesce("__group_mean", "__all_mean")))
    return evaluate.split_report(train, scored, LABEL)


GROUP_MEAN_BASELINE_METRICS_SQL = f"""
WITH {POPULATIONS_SQL}, split AS (
  SELECT *, coalesce((('0x' || substr(md5('42:' || listing_id::VARCHAR), 1, 8))::BIGINT % 100) < 80, false) AS is_train
  FROM clean
), means AS (SELECT room_type, avg(price) AS gm FROM split WHERE is_train GROUP BY 1),
overall AS (SELECT avg(price) AS am, count(*) AS n_train FROM split WHERE is_train),
scored AS (
  SELECT price::DOUBLE AS y, coalesce(gm, am) AS p FROM split LEFT JOIN means USING (room_type), overall
  WHERE NOT is_train
)
SELECT (SELECT n_train FROM overall)::BIGINT AS train_rows, count(*)::BIGINT AS test_rows,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse
FROM scored
"""


def price_model_drift(spark: SparkSession, folder: str, cutoff: str | None = None,
                      cutoff_share: float = 0.8) -> DataFrame:
    """How the main price model holds up on later scrapes.

    Rows are the fully complete rows with a readable scrape date.  The model
    is trained on the hash-split training part of scrapes before ``cutoff``
    (by default the date below which ``cutoff_share`` of the rows fall, from
    an approximate quantile) and scored on two windows: the held-out rows of
    the same period ('before_cutoff') and every row scraped on or after it
    ('after_cutoff').  A rising error after the cutoff means the prices have
    moved away from what the model learned.  Rows scraped late keep their own
    scrape date, so they count in the window of that date.
    """
    rows = complete_listing_rows(raw_listings(spark, folder)).withColumn(
        "scraped", F.try_to_date("calendar_last_scraped", "yyyy-MM-dd"))
    rows = rows.filter(F.col("scraped").isNotNull())
    if cutoff is None:
        day = rows.agg(F.percentile_approx(F.unix_date("scraped"), cutoff_share, 10000).alias("d")).first()["d"]
        cutoff_col = F.date_from_unix_date(F.lit(day))
    else:
        cutoff_col = F.to_date(F.lit(cutoff))
    marked = fx.hash_split(rows, seed=SPLIT_SEED, train_share=TRAIN_SHARE).withColumn(
        "window", F.when(F.col("scraped") < cutoff_col, F.lit("before_cutoff")).otherwise(F.lit("after_cutoff")))
    train = marked.filter((F.col("window") == "before_cutoff") & (F.col("split") == "train"))
    model = models.elastic_net(train, ROOM_SPEC)
    scored = model.transform(marked.filter((F.col("window") == "after_cutoff") | (F.col("split") == "test")))
    n_train = train.agg(F.count(F.lit(1)).cast("long").alias("train_rows"))
    per_window = scored.groupBy("window").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                              F.min("scraped").alias("first_scrape"),
                                              F.max("scraped").alias("last_scrape"),
                                              *evaluate.metric_columns(F.col(LABEL), F.col("prediction")))
    return per_window.crossJoin(n_train).select("window", "train_rows", "rows", "first_scrape", "last_scrape",
                                                "r2", "mae", "rmse")

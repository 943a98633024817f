"""Export jobs: the clean modelling rows as a headed CSV folder, and a
lossless CSV round trip of the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import profile
from staylens.plans.listings import KEYS, LABEL, MODEL_COLUMNS, clean_rows, priced_rows
from staylens.operators.clean import value_counts_long
from staylens.session import job_folder
from staylens.sources import csv
from staylens.sources.tables import LISTING_SCHEMA, raw_listings

CLEAN_SCHEMA = T.StructType([LISTING_SCHEMA[c] for c in MODEL_COLUMNS])


def write_clean_export(spark: SparkSession, raw: DataFrame, folder: str, mode: str = "errorifexists",
                       extra: list[str] | None = None) -> str:
    """Write the clean rows (seven modelling columns, plus ``extra``) as headed CSV."""
    path = folder.rstrip("/") + "/clean_rows"
    csv.write_csv(clean_rows(raw, extra), path, mode=mode)
    return path


def read_clean_export(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """Read a clean-row CSV folder back with the modelling columns' types."""
    schema = T.StructType([LISTING_SCHEMA[c] for c in (extra or [])] + list(CLEAN_SCHEMA.fields))
    return csv.read_csv_declared(spark, path, schema)


def cleaning_reports(raw: DataFrame) -> dict[str, DataFrame]:
    """The figures the cleaning job reports before writing its export."""
    from staylens.functions.expressions import all_present
    model_ok = all_present(raw.schema, MODEL_COLUMNS)
    priced = priced_rows(raw)
    clean = clean_rows(raw)
    return {
        "stage_counts": profile.row_counts(raw, [
            ("raw", F.lit(True)), ("complete_model", model_ok),
            ("nonzero_price", model_ok & (F.col(LABEL) != 0))]).unionByName(
            clean.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("clean").alias("stage"), "rows")),
        "price_summary": priced.agg(F.min(LABEL).alias("min_price"), F.max(LABEL).alias("max_price"),
                                    F.avg(LABEL).alias("avg_price"),
                                    profile.approx_median(priced, LABEL).alias("median_price")),
        "value_counts": value_counts_long(priced, KEYS),
        "band_counts": profile.band_counts(clean),
    }


def clean_listing_export(spark: SparkSession, folder: str, output: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Cut, clean and write the modelling rows as a headed CSV folder.

    Beside the rows, the job writes its reports (rows per cleaning stage,
    price summary of priced rows, rows per attribute value before the rare
    filter, clean rows per price band) as small Parquet tables under
    ``reports/``.
    Writes into ``output`` (a new folder under the shared checkpoint location
    by default) and returns the rows read back from it with their types.  An
    existing output folder is an error unless ``mode`` is 'overwrite'.
    """
    raw = raw_listings(spark, folder)
    target = (output or job_folder(spark, "clean_listing_export")).rstrip("/")
    path = write_clean_export(spark, raw, target, mode=mode)
    for name, report in cleaning_reports(raw).items():
        report.write.mode(mode).parquet(f"{target}/reports/{name}")
    return read_clean_export(spark, path)


def listing_csv_roundtrip(spark: SparkSession, folder: str, output: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the raw export as headed CSV and read it back with the declared schema."""
    raw = raw_listings(spark, folder)
    path = (output or job_folder(spark, "listing_csv")) .rstrip("/") + "/raw_listings"
    csv.write_csv(raw, path, mode=mode)
    return csv.read_csv_declared(spark, path, raw.schema)

"""Structured Streaming jobs over arriving export and request files.

Every job reads a folder (or file pattern) of Parquet files as a stream,
keeps its progress in a checkpoint folder, and writes to a sink that commits
each micro-batch exactly once, so a job stopped at any point and started
again with the same folders neither loses nor repeats output:

* appended rows go to a Parquet file sink, whose own log records which
  batches are committed;
* running aggregates keep their state in the checkpoint and publish the
  whole result of each batch into a folder named after the batch, which a
  replay of that batch overwrites with the same rows.

``run`` drives a job until every available file is processed
(``availableNow``); a long-running deployment uses a processing-time trigger
instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.expressions import all_present
from staylens.functions.validation import validated
from staylens.plans.listings import LABEL, MODEL_COLUMNS
from staylens.plans.requests import score_validated
from staylens.sources.tables import LISTING_SCHEMA, REQUEST_SCHEMA

# Requests can arrive up to three days after later ones; the deduplication
# state is kept a day longer than that before it is dropped.
REQUEST_LATENESS = "4 days"


@dataclass
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    output: str
    checkpoint: str


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a job started with an ``availableNow`` trigger to finish."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, paths: StreamPaths, name: str, available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def deduplicated_requests(stream: DataFrame, lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Drop whole-row repeats across batches, with state bounded by a watermark.

    A request that arrives more than ``lateness`` after a newer one is dropped.
    """
    cols = REQUEST_SCHEMA.fieldNames()
    return stream.select(*cols).withWatermark("requested_at", lateness).dropDuplicates(cols)


def validate_requests(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                      available_now: bool = True, lateness: str = REQUEST_LATENESS) -> StreamingQuery:
    """Validate arriving requests, each distinct request row once, into a Parquet sink."""
    stream = read_stream(spark, paths.source, REQUEST_SCHEMA, files_per_batch)
    return _append(validated(deduplicated_requests(stream, lateness)), paths, "validate_requests", available_now)


def score_requests(spark: SparkSession, paths: StreamPaths, model_path: str, files_per_batch: int | None = None,
                   available_now: bool = True, lateness: str = REQUEST_LATENESS) -> StreamingQuery:
    """Price arriving requests with a saved log-price model loaded once."""
    model = PipelineModel.load(model_path)
    stream = read_stream(spark, paths.source, REQUEST_SCHEMA, files_per_batch)
    scored = score_validated(model, validated(deduplicated_requests(stream, lateness)))
    return _append(scored, paths, "score_requests", available_now)


def append_clean_listings(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append each arriving row with complete modelling columns and a non-zero price.

    Rows are judged one at a time (no rare-value filter), so late rows need no
    state and are simply kept.
    """
    stream = read_stream(spark, paths.source, LISTING_SCHEMA, files_per_batch)
    kept = stream.filter(all_present(LISTING_SCHEMA, MODEL_COLUMNS) & (F.col(LABEL) != 0)).select(*MODEL_COLUMNS)
    return _append(kept, paths, "append_clean_listings", available_now)


def country_price_means(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Running mean price and row count per country, published after each batch.

    The per-country sums live in the state store (one entry per country, and
    partially aggregated per task before the shuffle, so a dominant country is
    no hot spot).  Each batch's complete result is written to
    ``<output>/batch=<id>``; ``latest_country_means`` reads the newest one.
    """
    stream = read_stream(spark, paths.source, LISTING_SCHEMA, files_per_batch)
    kept = stream.filter(all_present(LISTING_SCHEMA, MODEL_COLUMNS) & (F.col(LABEL) != 0))
    means = kept.groupBy("country").agg(F.avg(LABEL).alias("AveragePrice"),
                                        F.count(F.lit(1)).alias("listings"))
    output = paths.output.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:020d}")

    writer = (means.writeStream.outputMode("complete").queryName("country_price_means")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_country_means(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published per-country result of ``country_price_means``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(output)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    batches = sorted(s.getPath().getName() for s in fs.listStatus(jvm_path)
                     if s.getPath().getName().startswith("batch="))
    if not batches:
        return spark.createDataFrame([], "country string, AveragePrice double, listings bigint")
    return spark.read.parquet(f"{output.rstrip('/')}/{batches[-1]}")

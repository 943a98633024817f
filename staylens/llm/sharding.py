"""Training shards that all have the mixture of the whole corpus.

Rows of each source are shuffled by a seeded hash and ranked; a row's place in
its source, as a fraction of the source's rows, is its place in the corpus.
Sorted by that fraction the sources are interleaved in proportion, and cutting
the order into equal runs gives shards whose row counts differ by at most one
and which hold every source in the same share.

Both rankings are made from counts: hashes and fractions are evenly spread, so
rows are numbered inside small ranges of them and shifted by the counts of the
ranges before.  No source, however large, is ever sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.blocks import written
from staylens.sources.tables import read_table

ROWS_PER_RANGE = 20_000


def numbered(rows: DataFrame, group: list[str], bucket: str, order: list[str | Column], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within ``group`` by ``bucket``, then ``order`` inside the bucket.

    ``bucket`` splits every group into small ranges; the table of range counts
    is joined back, not collected.
    """
    counts = rows.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    return (rows.withColumn("inside", F.row_number().over(inside) - 1).join(starts, [*group, bucket])
            .withColumn(name, F.col("start") + F.col("inside")).drop("start", "inside"))


def proportional_shards(docs: DataFrame, shards: int = 16, source: str = "source", text: str = "text",
                        id_column: str = "doc_id", seed: int = 7) -> DataFrame:
    """Deal ``docs`` into ``shards``; returns id, source, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none).  Rows
    without a source form a source of their own.  Repeated rows are dealt one
    by one; rows that agree in id, source and text can't be told apart, so
    their order has no effect.  The result is the same for every partitioning.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = written(docs.select(F.col(id_column), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("stratum"),
                               size.alias("size"), crc.alias("text_crc32"))
                   .withColumn("draw", F.xxhash64(F.lit(seed), "stratum", id_column, "text_crc32")), "shard_rows")
    total = rows.count()
    ranges = max(1, total // ROWS_PER_RANGE)
    strata = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("stratum_rows"))
    ties = ["draw", id_column, "text_crc32", "size"]
    rows = rows.withColumn("range", F.pmod(F.shiftright("draw", 32), F.lit(ranges)))
    ranked = numbered(rows, ["stratum"], "range", ties, "rank").join(strata, "stratum")
    place = (F.col("rank") + F.lit(0.5)) / F.col("stratum_rows")
    ranked = written(ranked.select(id_column, "stratum", "size", "text_crc32", "draw", place.alias("place"))
                     .withColumn("range", F.floor(F.col("place") * ranges)), "shard_ranks").withColumn("all", F.lit(0))
    dealt = numbered(ranked, ["all"], "range", ["place", "stratum", *ties], "position")
    return (dealt.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
            .select(id_column, F.col("stratum").alias("source"), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards with equal row counts and the corpus's mixture of sources."""
    dealt = proportional_shards(read_table(spark, sf_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")

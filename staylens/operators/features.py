"""Feature preparation: category dictionaries, indicator coding, assembly,
standardization and train/test splits.

Only small things reach the driver: category labels (bounded by a column's
number of distinct values) and one-row statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import col, hash_prefix
from staylens.operators.clean import value_counts_long
from staylens.operators.ranking import global_rank
from staylens.session import written


@dataclass(frozen=True)
class ModelSpec:
    """What a price model reads: label, numeric and categorical features, weight."""

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    weight: str | None = None

    def __post_init__(self):
        features = set(self.numeric) | set(self.categorical)
        if self.label in features:
            raise ValueError(f"the label {self.label!r} cannot also be a feature")
        if self.weight and self.weight in features:
            raise ValueError(f"the weight {self.weight!r} is derived from the label and cannot be a feature")

    def check(self, df: DataFrame) -> None:
        """Fail early when a named column is missing or of the wrong kind."""
        from pyspark.sql import types as T
        types = {f.name: f.dataType for f in df.schema.fields}
        for name in (self.label, *self.numeric, *self.categorical, *([self.weight] if self.weight else [])):
            if name not in types:
                raise ValueError(f"column {name!r} is not in the input")
        for name in (self.label, *self.numeric):
            if not isinstance(types[name], T.NumericType):
                raise ValueError(f"column {name!r} must be numeric, not {types[name].simpleString()}")

    @property
    def columns(self) -> list[str]:
        return [self.label, *self.numeric, *self.categorical, *([self.weight] if self.weight else [])]


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's labels numbered from 0 by falling row count, ties by label.

    Returns ``column_name``, ``label``, ``label_index`` and ``rows``.  The
    counts come from one grouping-sets aggregation; the numbering window runs
    over that aggregated table.
    """
    counts = value_counts_long(df, cols).withColumnRenamed("key_column", "column_name") \
        .withColumnRenamed("key_value", "label")
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("label"))
    return counts.select("column_name", "label", (F.row_number().over(w) - 1).cast("int").alias("label_index"),
                         "rows")


def indexer(cols: Sequence[str], invalid: str = "keep", suffix: str = "_index") -> StringIndexer:
    """Numbers labels by falling frequency, ties alphabetically; unseen or null get k."""
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         handleInvalid=invalid, stringOrderType="frequencyDesc")


def one_hot(cols: Sequence[str], in_suffix: str = "_index", out_suffix: str = "_vec") -> OneHotEncoder:
    """Index to indicator vector of width k; unseen or null values give all zeros.

    The indexer (with 'keep') already maps unseen values to the extra index k,
    so that index is the encoder's last category and ``dropLast`` removes it.
    """
    return OneHotEncoder(inputCols=[c + in_suffix for c in cols], outputCols=[c + out_suffix for c in cols],
                         dropLast=True)


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenates numbers and vectors, in order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def dummy_arrays(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add one 0/1 integer array per category column, named by ``names``.

    An array has one entry per level of the column in ``df``, in code-point
    order, without the first level; a null value gives zeros.  Levels are joined
    from a written table, so their number is bounded only by the arrays' length.
    """
    order = Window.partitionBy("key_column").orderBy("key_value")
    levels = written(value_counts_long(df, list(names)).select(
        "key_column", F.col("key_value").alias("__level"), (F.row_number().over(order) - 1).alias("__at")), "levels")
    sizes = {r["key_column"]: r["count"] for r in levels.groupBy("key_column").count().collect()}
    out = df
    for column, name in names.items():
        part = levels.filter(F.col("key_column") == column).select("__level", "__at")
        entries = F.array_remove(F.sequence(F.lit(0), F.lit(max(sizes.get(column, 1) - 1, 0))), 0)
        ones = F.transform(entries, lambda i: F.coalesce((i == F.col("__at")).cast("int"), F.lit(0)))
        out = (out.join(part, col(column).cast("string") == F.col("__level"), "left")
               .withColumn(name, ones).drop("__level", "__at"))
    return out


def standardize(df: DataFrame, cols: Sequence[str], is_train: Column, suffix: str = "_z") -> DataFrame:
    """Centre and scale with training-row mean and population deviation.

    The statistics are a one-row aggregate over training rows, broadcast to
    every row; a column constant on training rows becomes 0.
    """
    stats = df.filter(is_train).agg(*[x for i, c in enumerate(cols) for x in (
        F.avg(col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(col(c).cast("double")).alias(f"s{i}"))])
    joined = df.crossJoin(F.broadcast(stats))
    for i, c in enumerate(cols):
        z = F.when(F.col(f"s{i}") > 0, (col(c).cast("double") - F.col(f"m{i}")) / F.col(f"s{i}")).otherwise(0.0)
        joined = joined.withColumn(c + suffix, z)
    return joined.drop(*[x for i in range(len(cols)) for x in (f"m{i}", f"s{i}")])


def hash_split(df: DataFrame, key: str = "listing_id", seed: int = 42, train_share: int = 80,
               name: str = "split") -> DataFrame:
    """'train' when the seeded MD5 bucket of the key (mod 100) is below the share.

    Rows with the same key always fall on the same side, in any engine.
    """
    bucket = hash_prefix(key, seed) % 100
    return df.withColumn(name, F.when(bucket < train_share, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 key: str | None = None) -> list[DataFrame]:
    """Seeded split with about the given shares.

    With ``key``, rows go by a seeded MD5 bucket of the key, so the same rows
    are chosen on any partitioning and in any engine; without it, Spark's
    per-partition sampler is used, whose choice depends on the partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bucket = hash_prefix(key, seed) % 10000
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = 10000.0 if i == len(weights) - 1 else low + 10000.0 * w / total
        parts.append(df.filter((bucket >= F.lit(low)) & (bucket < F.lit(high))))
        low = high
    return parts


def _bucket_of(counts: DataFrame, position: int) -> tuple[int, int]:
    """The bucket that holds the row at ``position`` (from 1), and the rows in earlier buckets."""
    before = 0
    for bucket, rows in sorted((r["bucket"], r["rows"]) for r in counts.collect()):
        if before + rows >= position:
            return bucket, before
        before += rows
    return -1, before


def exact_split(df: DataFrame, key: str, tiebreak: Sequence[str], seed: int = 100,
                test_share: float = 0.2, name: str = "split") -> DataFrame:
    """Exactly ceil(test_share * n) 'test' rows, chosen by a seeded shuffle.

    Rows are ordered by the seeded MD5 prefix of the key, then ``tiebreak``,
    nulls last, and the first ceil(test_share * n) are test rows.  The prefix at
    which the test rows end is found by counting rows per upper half of the
    prefix, then per lower half within one upper half (at most 65,537 counts
    each), so only rows with that very prefix are sorted.  The input is written
    first, as it's read for every count.
    """
    df = written(df, "split_input")
    place = F.coalesce(hash_prefix(key, seed).cast("long"), F.lit(1 << 32))
    upper = F.shiftright(place, 16)
    rows = F.count(F.lit(1)).alias("rows")
    per_upper = written(df.groupBy(upper.alias("bucket")).agg(rows), "split_counts")
    wanted = test_rows_for(per_upper.agg(F.sum("rows")).first()[0] or 0, test_share)
    half, before = _bucket_of(per_upper, wanted)
    edge, within = _bucket_of(df.filter(upper == half).groupBy(place.alias("bucket")).agg(rows), wanted - before)
    clear = df.filter(place != edge).withColumn(name, F.when(place < edge, F.lit("test")).otherwise(F.lit("train")))
    ranked = global_rank(df.filter(place == edge), [col(c).asc_nulls_last() for c in tiebreak], name="__pos")
    test = F.col("__pos") <= wanted - before - within
    return clear.unionByName(ranked.withColumn(name, F.when(test, F.lit("test")).otherwise(F.lit("train")))
                             .drop("__pos"))


def test_rows_for(n: int, test_share: float) -> int:
    """Number of test rows ``exact_split`` gives for ``n`` rows."""
    return math.ceil(n * test_share - 1e-9)

"""Cleaning operators: projections, null and value filters, rare-value
filtering, deduplication and unions.

The rare-value filter counts every key's values in one aggregation over
grouping sets (a single scan, partially aggregated on the map side, so a hot
value such as one country holding a third of the rows never reaches a single
task).  The frequent values are written as a table, and rows are kept by
semi-joins with it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.expressions import all_present, ascii_text, col
from staylens.session import written

NUMERIC = "numeric"
NON_NUMERIC = "non_numeric"
STRING = "string"
# Whole rows that one task combines.
ROWS_PER_TASK = 500_000
# A key with so many times a task's average rows is skewed, as in Spark's own joins.
SKEW_FACTOR = 5


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric, non-numeric or string columns, in table order."""
    checks = {
        NUMERIC: lambda t: isinstance(t, T.NumericType),
        NON_NUMERIC: lambda t: not isinstance(t, T.NumericType),
        STRING: lambda t: isinstance(t, T.StringType),
    }
    keep = checks[kind]
    return df.select(*[col(f.name) for f in df.schema.fields if keep(f.dataType)])


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[col(c) for c in cols])


def drop_label(df: DataFrame, label: str, derived: Sequence[str] = ()) -> DataFrame:
    """Every column except the target and columns computed from it, as features."""
    return df.drop(label, *derived)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, anywhere."""
    return df.filter(all_present(df.schema, df.columns))


def complete_on(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` first, so only nulls there drop a row."""
    projected = project(df, cols)
    return projected.filter(all_present(projected.schema, list(cols)))


def filter_nonzero(df: DataFrame, name: str) -> DataFrame:
    """Keep rows whose value is not 0; negatives stay, nulls go."""
    return df.filter(col(name) != 0)


def filter_equals(df: DataFrame, name: str, value) -> DataFrame:
    """Keep rows whose value equals ``value`` exactly; null never matches."""
    return df.filter(col(name) == F.lit(value))


def filter_below(df: DataFrame, name: str, limit) -> DataFrame:
    """Keep rows whose value is strictly below ``limit``."""
    return df.filter(col(name) < F.lit(limit))


def _key_counts(df: DataFrame, keys: Sequence[str], value: str | None = None) -> DataFrame:
    """Rows per value of each key: columns ``k0``.. in the keys' own types, ``key`` (its number) and ``rows``."""
    names = [f"k{i}" for i in range(len(keys))]
    keyed = df.select(*[col(k).alias(names[i]) for i, k in enumerate(keys)],
                      *([col(value).alias("v")] if value else []))
    measure = F.count("v") if value else F.count(F.lit(1))
    grouped = (keyed.groupingSets([[c] for c in names], *names)
               .agg(measure.cast("long").alias("rows"), F.grouping_id(*names).alias("gid")))
    # grouping_id has one bit per key, the first key being the highest bit;
    # the key that is grouped on is the single zero bit.
    n = len(keys)
    key = F.lit(None).cast("int")
    for i in range(n):
        key = F.when(F.col("gid") == ((1 << n) - 1) ^ (1 << (n - 1 - i)), F.lit(i)).otherwise(key)
    return grouped.select(*names, key.alias("key"), "rows")


def value_counts_long(df: DataFrame, keys: Sequence[str], value: str | None = None) -> DataFrame:
    """Rows per value of each key, in one pass over grouping sets.

    Returns ``key_column``, ``key_value`` (the value as text) and ``rows``.  With
    ``value`` given, only rows where it is non-null are counted.  Rows whose key
    is null are not counted for that key.  Keys are grouped with their own
    types; only the aggregated keys are turned into text.
    """
    key_column = F.lit(None).cast("string")
    key_value = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        key_column = F.when(F.col("key") == i, F.lit(k)).otherwise(key_column)
        key_value = F.when(F.col("key") == i, F.col(f"k{i}").cast("string")).otherwise(key_value)
    out = _key_counts(df, keys, value).select(key_column.alias("key_column"), key_value.alias("key_value"), "rows")
    return out.filter(F.col("key_value").isNotNull())


def frequent_values(df: DataFrame, keys: Sequence[str], value: str | None = None,
                    min_count: int = 30) -> DataFrame:
    """Values of each key with at least ``min_count`` rows (a HAVING filter)."""
    return value_counts_long(df, keys, value).filter(F.col("rows") >= min_count)


def join_counts(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of rows to per-value counts; null keys never match."""
    return df.join(counts, on=key, how="inner")


def drop_rare(df: DataFrame, keys: Sequence[str], value: str | None = None, min_count: int = 30) -> DataFrame:
    """Keep a row only if its value in each key has at least ``min_count`` rows.

    All counts come from ``df`` once, before any row is dropped, so a kept value
    can end up with fewer than ``min_count`` surviving rows.  Text compares
    exactly, 0.0 and -0.0 are one value, and a null key drops the row.

    The frequent values are written to the shared folder in their own types, and
    each key is one left-semi join with them; Spark picks the join by their size.
    """
    frequent = written(_key_counts(df, keys, value).filter(F.col("rows") >= min_count), "frequent_values")
    out = df
    for i, k in enumerate(keys):
        allowed = frequent.filter(F.col("key") == i).select(F.col(f"k{i}").alias("__allowed"))
        out = out.join(allowed, col(k) == F.col("__allowed"), "left_semi")
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the named columns."""
    return project(df, cols).distinct()


def in_even_tasks(df: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``combine(df)`` with as many tasks as the rows need, whatever the session's number of shuffle partitions.

    ``combine`` gets the rows with a column ``__group``, equal for equal ``keys``, and must group by it.  A key with more
    rows than a task is to combine, or with several times a task's average, is combined on its own, so that each task
    shrinks it before it moves.  One pass counts all rows and finds such keys; without any, one more pass does the work.
    """
    rows = df.withColumn("__group", F.xxhash64(*[col(k) for k in keys]))
    large = F.when(F.col("count") > ROWS_PER_TASK // 10, F.struct("__group", "count"))
    total, large = rows.groupBy("__group").count().agg(F.sum("count"), F.collect_list(large)).first()
    tasks = max((total or 0) // ROWS_PER_TASK + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    frequent = [r["__group"] for r in large if r["count"] > min(ROWS_PER_TASK, SKEW_FACTOR * total // tasks)]
    if not frequent:
        return combine(rows.repartition(tasks, "__group"))
    hot = F.col("__group").isin(frequent)
    return combine(rows.filter(~hot).repartition(tasks, "__group")).unionByName(combine(rows.filter(hot)))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each whole row; nulls compare equal to nulls."""
    return in_even_tasks(df, df.columns, lambda rows: rows.dropDuplicates()).drop("__group")


def duplicate_rows(df: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Surplus copies: a row present k times appears k - 1 times.

    Rows are counted in one aggregation.  A repeated row first becomes one row
    per ``chunk`` copies; these are dealt over all tasks, and each task writes
    out its chunks, so the copies of one row don't fall to one task.
    """
    cols = df.columns
    surplus = in_even_tasks(df, cols, lambda rows: rows.groupBy("__group", *[col(c) for c in cols])
                            .agg((F.count(F.lit(1)) - 1).alias("__copies")).filter(F.col("__copies") > 0))
    chunks = (surplus.withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1,
                                                                F.lit(chunk).cast("long"))))
              .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    size = F.least(F.lit(chunk).cast("long"), F.col("__copies") - F.col("__from")).cast("int")
    return (chunks.withColumn("__copy", F.explode(F.sequence(F.lit(1), size)))
            .select(*[col(c) for c in cols]))


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates.

    The first table's columns and types lead; a column missing from a table is
    null in its rows.
    """
    first, *rest = dfs
    out = first
    for other in rest:
        aligned = other.select(*[
            col(f.name).cast(f.dataType).alias(f.name) if f.name in other.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in first.schema.fields
        ] + [col(c) for c in other.columns if c not in first.columns])
        out = out.unionByName(aligned, allowMissingColumns=True)
    return out


def ascii_only(df: DataFrame) -> DataFrame:
    """Replace each non-ASCII code point in every string column by one space."""
    return df.select(*[
        ascii_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else col(f.name)
        for f in df.schema.fields
    ])

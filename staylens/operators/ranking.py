"""Distributed ranks and prefix sums.

A window ordered over a whole table runs in a single task.  These helpers get
the same numbers with work spread over the cluster:

* ``prefix_before``: for rows with a group, a value and a weight, the total
  weight of the group's rows with a smaller value, from a range-partitioned
  sort, running sums per task and offsets of earlier partitions.  Equal values
  become one row before the sort.
* ``global_rank``: 1..n positions in a total order, via a range-partitioned
  sort, per-partition counts and partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import written


def prefix_before(df: DataFrame, group: Sequence[str], value: str, weight: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``before``: the weight of same-group rows with a smaller ``value``.

    Rows with the same ``group`` and ``value`` become one, their other columns
    added up.  Rows are range-partitioned and sorted on (group, value), so a
    large group spreads over several partitions; each task adds up running
    weights with pandas, and the totals of earlier partitions of the same group
    (a table with at most one row per group and partition) are added
    afterwards.  The numbered rows are written to the shared folder, so the
    totals and the final join read the same partitions and the sort runs once.
    """
    from pyspark.sql import types as T

    keys = [*group, value]
    parted = (df.repartitionByRange(*([partitions] if partitions else []), *[F.col(k) for k in keys])
              .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in df.columns if c not in keys])
              .sortWithinPartitions(*keys))
    schema = T.StructType(list(parted.schema.fields) + [T.StructField("__part", T.IntegerType()),
                                                        T.StructField("__local", T.LongType())])
    group = list(group)

    def running(batches):
        import pandas as pd
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        carry_key, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            local = pdf.groupby(group, sort=False)[weight].cumsum() - pdf[weight]
            first_key = tuple(pdf[group].iloc[0])
            last_key = tuple(pdf[group].iloc[-1])
            if carry_key is not None and first_key == carry_key:
                same = (pdf[group] == pd.Series(first_key, index=group)).all(axis=1)
                local = local + same.astype("int64") * carry
            last = (pdf[group] == pd.Series(last_key, index=group)).all(axis=1)
            carry = int(pdf.loc[last, weight].sum()) + (carry if carry_key == last_key else 0)
            carry_key = last_key
            yield pdf.assign(__part=part, __local=local.astype("int64"))

    numbered = written(parted.mapInPandas(running, schema), "running_weights")
    totals = numbered.groupBy("__part", *group).agg(F.sum(weight).alias("__total"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(earlier), F.lit(0))).drop("__total")
    offsets = written(offsets, "earlier_weights")
    return (numbered.join(offsets, on=["__part", *group], how="inner")
            .withColumn("before", F.col("__offset") + F.col("__local"))
            .drop("__part", "__local", "__offset"))


def average_rank(df: DataFrame, group: Sequence[str], value: str, weight: str, **kw) -> DataFrame:
    """Add ``avg_rank``: the 1-based rank of ``value`` in its group, ties averaged.

    Rows are distinct values with a row count ``weight``; tied rows share
    before + (count + 1) / 2.
    """
    return prefix_before(df, group, value, weight, **kw).withColumn(
        "avg_rank", F.col("before") + (F.col(weight) + F.lit(1)) / F.lit(2.0))


def global_rank(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                name: str = "row_rank") -> DataFrame:
    """Add ``name`` = 1..n, the position of each row in ``order``.

    Rows are range-partitioned and sorted on the full ordering, numbered within
    their partition, and shifted by the row count of earlier partitions.  The
    sorted rows are checkpointed to the shared checkpoint folder so that the
    counts and the numbering read the very same partitions.  The offsets table
    has one row per partition, a bound fixed by ``partitions``, so it is
    broadcast.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from staylens.session import checkpoint_root
    checkpoint_root(spark)
    numbered = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("__id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("__id"), 33)
    local = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    return (numbered.withColumn("__part", part)
            .join(F.broadcast(offsets), on="__part", how="inner")
            .withColumn(name, F.col("__offset") + local + F.lit(1))
            .drop("__part", "__offset", "__id"))

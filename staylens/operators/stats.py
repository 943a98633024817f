"""Correlations and distributions.

Pearson correlations of all column pairs come from pairwise-complete moment
matrices summed over the tasks.  Spearman correlations rank value counts rather
than rows (see ``ranking``).  Histograms and the kernel density estimate are
aggregations over value counts joined to a small grid whose size is a
parameter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.expressions import col
from staylens.operators.ranking import average_rank
from staylens.session import written

# Rows whose value pairs one task counts at once, and value pairs that one task ranks.
BLOCK_ROWS = 100_000
PAIRS_PER_TASK = 500_000


def _value(df: DataFrame, name: str) -> Column:
    """The column as double, NaN turned into null."""
    x = col(name).cast("double")
    return F.when(~F.isnan(x), x)


def _guarded_r(sxy: Column, sxx: Column, syy: Column) -> Column:
    """sxy / sqrt(sxx * syy), null for a constant side, clamped to [-1, 1]."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # least and greatest skip nulls, so clamp only where r exists.
    return F.when((sxx > 0) & (syy > 0) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_list(cols: Sequence[str]) -> list[tuple[str, str]]:
    """Every (x, y) pair with x before y in the given order."""
    return list(combinations(cols, 2))


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every column pair over that pair's complete rows.

    Returns ``x_column``, ``y_column``, ``pairs`` (rows where both are present)
    and ``r`` (null with fewer than two rows or a constant side).

    Pairwise-complete sums are matrix products: with M the 0/1 presence
    matrix and A the values (0 where missing), the pair counts are M'M, the
    sums of x over rows where y is present are A'M, the sums of squares
    (A*A)'M and the cross sums A'A.  Each task computes them for its Arrow
    batches with NumPy, a shuffle adds the tasks' 4 p^2 numbers, and r follows
    on the driver from those few numbers.  Values are shifted by the column
    means (a first, one-row aggregation) to keep the sums well conditioned.
    """
    spark = df.sparkSession
    p = len(cols)
    vals = df.select(*[_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    means = vals.agg(*[F.avg(f"v{i}").alias(f"m{i}") for i in range(p)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(p)])
    names = [f"v{i}" for i in range(p)]

    def partial(batches):
        acc = np.zeros((4, p, p))
        for pdf in batches:
            if pdf.empty:
                continue
            raw = pdf[names].to_numpy(dtype=float)
            present = ~np.isnan(raw)
            m = present.astype(float)
            a = np.where(present, raw - shift, 0.0)
            acc[0] += m.T @ m
            acc[1] += a.T @ m
            acc[2] += (a * a).T @ m
            acc[3] += a.T @ a
        flat = acc.ravel()
        yield pd.DataFrame({"k": np.arange(flat.size, dtype="int32"), "s": flat})

    sums = (vals.mapInPandas(partial, "k int, s double").groupBy("k").agg(F.sum("s").alias("s")).collect())
    acc = np.zeros(4 * p * p)
    for r in sums:
        acc[r["k"]] = r["s"]
    n, sa, saa, sab = acc.reshape(4, p, p)
    rows, narrow = [], []
    for i, j in combinations(range(p), 2):
        count = n[i, j]
        r = None
        if count >= 2:
            sx, sy = sa[i, j], sa[j, i]
            sxx, syy = saa[i, j], saa[j, i]
            vx, vy = sxx - sx * sx / count, syy - sy * sy / count
            cov = sab[i, j] - sx * sy / count
            if vx <= 1e-6 * sxx or vy <= 1e-6 * syy:
                narrow.append((len(rows), f"v{i}", f"v{j}"))
            else:
                r = float(min(1.0, max(-1.0, cov / np.sqrt(vx * vy))))
        rows.append((cols[i], cols[j], int(count), r))
    if narrow:
        # Sides that are constant, or far from the column's mean for their spread:
        # rounding hides their variance in these sums, so Spark centres each pair itself.
        exact = vals.agg(*[_guarded_r(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)).alias(f"r{at}")
                           for at, x, y in narrow]).first()
        for at, _, _ in narrow:
            rows[at] = (*rows[at][:3], exact[f"r{at}"])
    return spark.createDataFrame(rows, "x_column string, y_column string, pairs bigint, r double")


def pair_value_counts(df: DataFrame, cols: Sequence[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """(pair, x, y, c): how many rows hold each value pair where both are present.

    Each task counts blocks of ``BLOCK_ROWS`` rows, pair by pair, and holds no
    more than that.  A value pair has one count per block it occurs in; they
    are for the reader to add up, as two columns of many different values give
    nearly as many value pairs as rows.
    """
    idx = {c: i for i, c in enumerate(cols)}
    pair_idx = [(idx[a], idx[b]) for a, b in pairs]
    names = [f"v{i}" for i in range(len(cols))]
    vals = df.select(*[_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    block_rows = BLOCK_ROWS

    def blocks(batches):
        held, n = [], 0
        for pdf in batches:
            held.append(pdf[names].to_numpy(dtype=float))
            n += len(pdf)
            if n >= block_rows:
                yield np.concatenate(held)
                held, n = [], 0
        if n:
            yield np.concatenate(held)

    def count(batches):
        for block in blocks(batches):
            # Every column as numbers of its different values, -1 where it has none.
            codes, values = zip(*(pd.factorize(block[:, i]) for i in range(len(names))))
            for p, (i, j) in enumerate(pair_idx):
                both = (codes[i] >= 0) & (codes[j] >= 0)
                if not both.any():
                    continue
                found = pd.Series(codes[i][both] * len(values[j]) + codes[j][both]).value_counts(sort=False)
                x, y = np.divmod(found.index.to_numpy(), len(values[j]))
                yield pd.DataFrame({"pair": np.int32(p), "x": values[i][x], "y": values[j][y],
                                    "c": found.to_numpy(dtype="int64")})

    return vals.mapInPandas(count, "pair int, x double, y double, c long")


def _name_pairs(df: DataFrame, pairs: list[tuple[str, str]], result: DataFrame) -> DataFrame:
    """Attach column names to per-pair results; pairs without rows get 0 and null."""
    names = df.sparkSession.createDataFrame(
        [(p, a, b) for p, (a, b) in enumerate(pairs)], "pair int, x_column string, y_column string")
    return (names.join(F.broadcast(result), "pair", "left")
            .select("x_column", "y_column", F.coalesce(F.col("pairs"), F.lit(0).cast("long")).alias("pairs"),
                    "r"))


def target_correlation(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson r between ``target`` and each column, over rows where both are present."""
    t = _value(df, target)
    aggs = []
    for i, c in enumerate(cols):
        x = _value(df, c)
        aggs.append(F.struct(F.regr_sxy(t, x).alias("sxy"), F.regr_sxx(t, x).alias("sxx"),
                             F.regr_syy(t, x).alias("syy")).alias(f"c{i}"))
    wide = df.agg(*aggs)
    stack = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"c{i}"))])
    return wide.select(stack.alias("column_name", "m")).select(
        "column_name", _guarded_r(F.col("m.sxy"), F.col("m.sxx"), F.col("m.syy")).alias("r"))


def spearman_matrix(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Spearman r for every column pair, ranks taken within the pair's complete rows.

    Rows become (pair, x, y) counts, written once.  x is the column with fewer
    different values, so its ranks are a small table to join.  The other side,
    which can have a value per row, isn't joined: its values carry the sum of
    their rows' x ranks through the ranking.  r is the weighted Pearson
    correlation of the two ranks.
    """
    pairs = pair_list(cols)
    different = df.agg(*[F.approx_count_distinct(_value(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    size = dict(zip(cols, different))
    joint = written(pair_value_counts(df, cols, [tuple(sorted(pair, key=size.get)) for pair in pairs]), "value_pairs")
    x_counts = joint.groupBy("pair", "x").agg(F.sum("c").alias("cx"), F.count(F.lit(1)).alias("joined"))
    x_ranks = written(average_rank(x_counts, ["pair"], "x", "cx", partitions=partitions)
                      .select("pair", "x", "cx", "joined", F.col("avg_rank").alias("rx")), "value_ranks")
    # Every task ranks about as many value pairs, however many there are.
    tasks = partitions or (x_ranks.agg(F.sum("joined")).first()[0] or 0) // PAIRS_PER_TASK + 1
    sides = joint.join(x_ranks.drop("cx", "joined"), ["pair", "x"]).select("pair", "y", "c", (F.col("c") * F.col("rx")).alias("crx"))
    y_ranks = average_rank(sides, ["pair"], "y", "c", partitions=tasks)
    c, rx, ry = F.col("cx").cast("double"), F.col("rx"), F.col("avg_rank")
    x_moments = x_ranks.groupBy("pair").agg(F.sum(c * rx).alias("sx"), F.sum(c * rx * rx).alias("sxx"))
    c = F.col("c").cast("double")
    moments = y_ranks.groupBy("pair").agg(
        F.sum("c").alias("n"), F.sum(c * ry).alias("sy"), F.sum(c * ry * ry).alias("syy"),
        F.sum(F.col("crx") * ry).alias("sxy")).join(x_moments, "pair")
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # A constant side has rank variance 0 up to rounding of the raw sums.
    r = F.when((F.col("n") >= 2) & (vx > F.lit(1e-12) * F.col("sxx")) & (vy > F.lit(1e-12) * F.col("syy")),
               _guarded_r(cov, vx, vy))
    result = moments.select("pair", F.col("n").cast("long").alias("pairs"), r.alias("r"))
    return _name_pairs(df, pairs, result)


def histogram(values: DataFrame, name: str, bins: int = 36) -> DataFrame:
    """Equal-width histogram with every bin, count and density.

    ``values`` holds the values in column ``name`` (nulls and NaN are skipped).  The
    range and count come from a one-row aggregate that is joined to the
    values, so no figure goes through the driver; the grid of bins is built
    from that row with ``sequence``.
    """
    v = col(name).cast("double")
    vals = values.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (vals.crossJoin(F.broadcast(stats))
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (stats.filter(F.col("n") > 0)
            .select("lo", "hi", "n",
                    F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), F.lit(1))
                                         .otherwise(F.lit(bins)))).alias("bin")))
    w = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(width)
    lower = F.col("lo") + (F.col("bin") - 1) * w
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return (grid.join(binned, "bin", "left")
            .select(F.col("bin").cast("int"), lower.alias("lower"), (lower + w).alias("upper"),
                    cnt.alias("count"),
                    F.when(F.col("hi") != F.col("lo"), cnt / (F.col("n") * w)).cast("double").alias("density")))


def kernel_density(values: DataFrame, name: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth.

    h = s * n^(-1/5) with s the sample deviation; the grid runs from
    min - 3h to max + 3h.  Values are first reduced to distinct values with
    counts, then crossed with the grid of ``points`` rows (a size fixed by the
    parameter, so it is broadcast), and summed per grid point.
    """
    v = col(name).cast("double")
    vals = values.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    stats = (vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                      F.min("v").alias("lo"), F.max("v").alias("hi"))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .filter(F.col("h").isNotNull() & (F.col("h") > 0)))
    start = F.col("lo") - 3 * F.col("h")
    step = ((F.col("hi") + 3 * F.col("h")) - start) / F.lit(float(points - 1))
    grid = stats.select("n", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                        start.alias("start"), step.alias("step")).select(
        "point", (F.col("start") + (F.col("point") - 1) * F.col("step")).alias("x"), "n", "h")
    z = (F.col("x") - F.col("v")) / F.col("h")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (counts.crossJoin(F.broadcast(grid))
            .groupBy("point", "x", "n", "h")
            .agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("mass"))
            .select(F.col("point").cast("int"), "x", (F.col("mass") / norm).alias("density")))


def numeric_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric column names in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]

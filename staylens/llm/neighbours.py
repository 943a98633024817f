"""Approximate nearest neighbours with learned partitions.

On a bounded sample, every vector is linked with its nearest neighbours, and the
graph is cut into partitions of equal size that keep neighbours together.  A
softmax classifier learns in which partitions a vector's neighbours are.  It then
places every vector of the table in one partition and sends a query to several,
where exact distances decide.  Large partitions are searched in chunks, so a
vector that is repeated very often doesn't make a task large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.blocks import written
from staylens.sources.tables import read_table

CHUNK_ROWS = 4096


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of about the ``k`` nearest vectors of each query, in any order."""
    far = (vectors ** 2).sum(1) - 2 * queries @ vectors.T
    # Copied, as a view would keep the indexes of all vectors in memory.
    return np.argpartition(far, min(k, len(vectors) - 1), axis=1)[:, :k].copy()


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` (a power of two) of nearly equal size.

    Starts from halves along the direction of largest spread, then moves vectors
    to the partition most of their neighbours are in while it has room.
    """
    n = len(vectors)
    label = np.zeros(n, np.int64)
    count = 1
    while count < parts:
        for p in range(count):
            own = np.flatnonzero(label == p)
            centred = vectors[own] - vectors[own].mean(0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[own[np.argsort(centred @ axis)[len(own) // 2:]]] = p + count
        count *= 2
    most = int(np.ceil(1.1 * n / parts))
    for _ in range(rounds):
        votes = np.bincount((np.arange(n)[:, None] * parts + label[graph]).ravel(), minlength=n * parts).reshape(n, parts)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), label]
        size = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain):
            if gain[i] <= 0:
                break
            if size[best[i]] < most:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i] = best[i]
    return label


def fit_router(vectors: np.ndarray, parts: int, neighbours: int = 16, rounds: int = 150) -> np.ndarray:
    """Weights (dimensions + 1, parts) that score how likely a vector's neighbours are in each partition."""
    # Small blocks: a block's distances to the whole sample are held at once.
    graph = np.concatenate([nearest_rows(vectors[a:a + 100], vectors, neighbours + 1) for a in range(0, len(vectors), 100)])
    label = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors))[:, None], label[graph]), 1 / graph.shape[1])
    inputs = np.hstack([vectors / vectors.std(), np.ones((len(vectors), 1))])
    weights = np.zeros((inputs.shape[1], parts))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        slope = inputs.T @ (chances(inputs @ weights) - target) / len(inputs) + 1e-5 * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (moment / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    weights[:-1] /= vectors.std()
    return weights


def chances(scores: np.ndarray) -> np.ndarray:
    """Softmax of each row, written over ``scores``."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def usable(vector: str) -> Column:
    """True for vectors with finite numbers only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector: str = "embedding", k: int = 10,
            mass: float = 0.95, part_rows: int = 400, most_parts: int = 256, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``vectors`` that ``queries`` selects.

    Returns query_id, rank (from 1), the neighbour's id and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.  Null,
    zero and non-finite vectors take no part, nor do vectors of another length
    than most of the sample.  The router is fitted on at most ``sample_rows``
    rows, chosen by a hash of their ids; all rows are indexed.  A query is sent to
    its most probable partitions until they hold ``mass`` of the probability (few
    where vectors form groups, many where they don't) and enough rows; tables of up to 2 * ``part_rows`` rows are one partition, so exact.
    """
    rows = vectors.filter(usable(vector)).select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                                                 F.coalesce(queries, F.lit(False)).alias("asks"))
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    lengths = pc.list_value_length(sample).to_numpy(zero_copy_only=False)
    width = int(np.bincount(lengths).argmax()) if len(sample) else 1
    sample = sample.filter(pa.array(lengths == width)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    parts = min(most_parts, 1 << max(0, total // part_rows).bit_length() - 1) if total > 2 * part_rows else 1
    weights = fit_router(sample, parts) if parts > 1 else np.zeros((width + 1, 1))
    rows = rows.filter(F.size("v") == width)

    @F.pandas_udf("struct<order:array<int>,first:int>")
    def by_chance(v: pd.Series) -> pd.DataFrame:
        """Partitions by falling chance, and how many of them hold ``mass`` of it."""
        chance = chances(np.array(v.tolist(), float).reshape(-1, width) @ weights[:-1] + weights[-1])
        order = np.argsort(-chance, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        return pd.DataFrame({"order": list(order.astype(np.int32)), "first": (sums < mass).sum(1).astype(np.int32) + 1})

    placed = written(rows.withColumn("route", by_chance("v")).select(
        "id", "v", F.col("route.order")[0].alias("part"), F.when(F.col("asks"), F.col("route")).alias("route")), "vector_parts")
    sizes = {r.part: r.n for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a partition
    size = np.array([sizes.get(p, 0) for p in range(parts)])
    chunks = np.maximum(1, -(-size // CHUNK_ROWS))

    @F.pandas_udf("array<struct<part:int,chunk:int>>")
    def visits(order: pd.Series, first: pd.Series) -> pd.Series:
        out = []
        for own, likely in zip(order, first):
            enough = int(np.searchsorted(np.cumsum(size[own]), k + 1)) + 1
            out.append([{"part": int(p), "chunk": c} for p in own[:max(likely, enough)] for c in range(chunks[p])])
        return pd.Series(out)

    asked = placed.filter("route is not null").select(F.col("id").alias("query_id"), "v", F.explode(visits("route.order", "route.first")).alias("at"))
    asked = asked.select("query_id", "v", "at.part", "at.chunk")
    n_chunks = F.element_at(F.array(*[F.lit(int(c)) for c in chunks]), F.col("part") + 1)
    index = placed.select("id", "v", "part", F.pmod(F.xxhash64("id"), n_chunks).cast("int").alias("chunk"))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            ids = found["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], np.array(found["v"].tolist())[order]
            norms = (v ** 2).sum(1)
            for a in range(0, len(queries), 256):
                part = queries.iloc[a:a + 256]
                q = np.array(part["v"].tolist())
                rough = norms - 2 * q @ v.T + (q ** 2).sum(1)[:, None]
                last = np.partition(rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                slack = 1e-9 * (1 + norms.max() + (q ** 2).sum(1))
                for i, name in enumerate(part["query_id"]):
                    near = np.flatnonzero((rough[i] <= last[i] + slack[i]) & (ids != name))
                    exact = np.sqrt(((v[near] - q[i]) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[:k]  # ids are in order, so ties are too
                    out.append(pd.DataFrame({"query_id": name, "id": ids[near[best]], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    near = asked.groupBy("part", "chunk").cogroup(index.groupBy("part", "chunk")).applyInPandas(
        search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)

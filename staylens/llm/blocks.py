"""Corpus-wide counts of 64-bit keys without a row per key.

Several operators must know, for each of very many short keys (hashes of word
runs, byte windows, n-grams), how often it occurs in the whole corpus.  A Spark
row per key would cost far more than the key itself, so documents are packed:

1. ``pack`` cuts the input into blocks of a few MB.  A block is one row that
   holds its documents (as a compressed Arrow stream), its distinct keys in
   sorted order and their local counts.  The table is written to the shared folder, so a
   lost executor only costs a reread.
2. ``combine`` cuts every block's keys into parts, shuffles the parts, merges
   them, and returns each block's values in the block's own order.  A key
   occurs at most once per block, so the most frequent key is no more work
   than any other; the number of parts follows the number of keys.
3. The operator joins the values to the blocks, makes each block's keys again
   (cheaper than moving them) and finishes its documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import slices
from staylens.session import job_folder

BLOCK_BYTES = 4 << 20
KEYS_PER_PART = 1 << 20
BLOCK_SCHEMA = "block string, rows binary, keys binary, counts binary"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared location and read it back."""
    folder = f"{job_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    table.written_to = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made, once everything that reads them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.written_to)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def to_stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_stream(data: bytes) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(data)))


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts (or their number)."""
    if counts is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint32)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], (np.add.reduceat(counts.astype(np.uint64), first) if len(keys) else counts[:0])


def pack(docs: DataFrame, text: str, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
         name: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` as blocks; ``keys_of`` gives a block's distinct sorted keys and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, block_bytes):
                keys, counts = keys_of(part)
                yield pa.record_batch(
                    [pa.array([uuid.uuid4().hex]), pa.array([to_stream(part)], pa.binary()),
                     pa.array([keys.astype("<u8").tobytes()], pa.binary()),
                     pa.array([counts.astype("<u4").tobytes()], pa.binary())],
                    names=["block", "rows", "keys", "counts"])

    return written(docs.mapInArrow(run, BLOCK_SCHEMA), name)


def by_hash(keys: np.ndarray, parts: int) -> np.ndarray:
    """Default routing, also for keys that are chosen for being small: their upper half is dealt out in turn."""
    return (keys >> np.uint64(32)) % np.uint64(parts)


def by_range(keys: np.ndarray, parts: int) -> np.ndarray:
    """Routing of evenly spread keys that keeps their order, so a block's values can be read without its keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def combine(blocks: DataFrame, merge: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]],
            route: Callable[[np.ndarray, int], np.ndarray] = by_hash, columns: tuple[str, ...] = ()) -> DataFrame:
    """Merge equal keys of all blocks; returns ``columns``, block and its merged ``values``.

    ``merge`` gets the sorted keys and the counts that several blocks sent for
    one part, by block id, and returns one array of bytes-like values for each.  ``route``
    gives the part, below their number, to which each key goes.
    """
    total = blocks.agg(F.sum(F.length("keys"))).first()[0] or 0
    parts = max(1, -(-total // 8 // KEYS_PER_PART), min(64, total // 8 // 4096))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(batch.column(c) for c in ("block", "keys", "counts"))):
                keys, counts = np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<u4")
                order, ends = part_order(keys, parts, route)
                keys, counts = keys[order], counts[order]
                own = [(p, slice(a, b)) for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
                yield pa.record_batch(
                    [pa.array([p for p, _ in own], pa.int32()), pa.array([block.as_py()] * len(own), pa.string()),
                     pa.array([keys[s].tobytes() for _, s in own], pa.binary()),
                     pa.array([counts[s].tobytes() for _, s in own], pa.binary())],
                    names=["part", "block", "keys", "counts"])

    def met(table: pa.Table) -> pa.Table:
        # Rows arrive in any order; a part that is computed again must give the same answer.
        table = table.sort_by("block")
        keys = [np.frombuffer(x.as_py(), "<u8") for x in table.column("keys")]
        counts = [np.frombuffer(x.as_py(), "<u4") for x in table.column("counts")]
        values = merge(keys, counts)
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "data": pa.array([v.tobytes() for v in values], pa.binary())})

    pieces = blocks.select("block", "keys", "counts").mapInArrow(cut, "part int, block string, keys binary, counts binary")
    return (pieces.groupBy("part").applyInArrow(met, "part int, block string, data binary")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "data"))).alias("values"))
            .withColumn("parts", F.lit(parts)))


def part_order(keys: np.ndarray, parts: int, route: Callable[[np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Order that puts keys of one part together, and where each part ends."""
    part = route(keys, parts).astype(np.uint16 if parts <= 65536 else np.uint32)
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts)).tolist()


def in_block_order(keys: np.ndarray, values: list, parts: int, dtype: str,
                   route: Callable[[np.ndarray, int], np.ndarray] = by_hash) -> np.ndarray:
    """Values that ``combine`` returned for a block, aligned with the block's keys."""
    order, _ = part_order(keys, parts, route)
    out = np.empty(len(keys), dtype)
    if len(keys):
        out[order] = np.frombuffer(b"".join(v["data"] for v in values), dtype)
    return out


def range_values(values: list | None, dtype: str) -> np.ndarray:
    """A block's values in the order of its keys, where ``combine`` sent them ``by_range``."""
    return np.frombuffer(b"".join(v["data"] for v in values or []), dtype)


def finish(blocks: DataFrame, values: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
           done: Callable[..., Iterator[pa.RecordBatch]], schema, dtype: str, route: Callable[[np.ndarray, int], np.ndarray] = by_hash) -> DataFrame:
    """Join each block with its values; ``done`` turns (block, documents, keys, values) into result rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("block", "rows", "values", "parts")}
                documents = from_stream(row["rows"])
                keys, _ = keys_of(documents)
                found = in_block_order(keys, row["values"] or [], row["parts"] or 1, dtype, route)
                yield from done(row["block"], documents, keys, found)

    joined = blocks.select("block", "rows").join(values, "block", "left")
    return joined.mapInArrow(run, schema)


def first_sender(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Merge rule: twice the corpus-wide count of a key, plus one for the first block (by id) that has it."""
    every, sums = add_up(np.concatenate(keys), np.concatenate(counts))
    sent = np.zeros(len(every), bool)
    out = []
    for k in keys:
        at = np.searchsorted(every, k)
        out.append((2 * sums[at].astype(np.uint64) + ~sent[at]).astype("<u8"))
        sent[at] = True
    return out


def arrow_types(schema: str) -> dict[str, pa.DataType]:
    """Arrow type of each column of a Spark schema string."""
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_type

    return {f.name: to_arrow_type(f.dataType) for f in T._parse_datatype_string(schema)}

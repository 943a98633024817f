"""Token ids of a corpus as compact files: canonical Huffman codes in blocks that are read independently.

The whole corpus's id counts give one code table.  Code lengths are limited,
so a block is decoded by looking up the next few bits in a table; codes are
canonical, so the lengths are all that is stored of them.  The files are two
Parquet tables in one folder:

* ``codes``: ``token`` and its code length in ``bits``;
* ``blocks``: whole documents in ascending order of their id, until a block
  holds ``BLOCK_IDS`` ids.  ``documents`` and ``sizes`` list their ids and
  lengths, ``data`` their codes, highest bit first, and ``points`` the bit at
  which every ``STEP``-th code starts.  ``start`` is the number of ids in the
  file part before the block.  ``parts`` gives the number of ids before each part.

A reader can start at any of the ``points``; here all of them are followed at
once with NumPy.  Documents with a null or empty text hold their end id only.
Documents without an id come first; equal ids are ordered by their contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm import blocks as bl
from staylens.llm.byte_vocabulary import vocabulary, vocabulary_file
from staylens.llm.textbytes import slices
from staylens.session import job_folder
from staylens.sources.tables import read_table

BLOCK_IDS = 1 << 18
STEP = 256
LONGEST_CODE = 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of every token's code, none over ``longest``, with the fewest bits in total; 0 where the count is 0.

    Package-merge: ``longest`` times, neighbours in the sorted list are packed
    in pairs and merged with the single tokens; a token's code is as long as the
    number of lists in which it's among the cheapest entries.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} tokens need codes of more than {longest} bits")
    single = counts[used].astype(np.int64)
    packed, lists = single[:0], []
    for _ in range(longest):
        both = np.concatenate([single, packed])
        order = np.argsort(both, kind="stable")
        lists.append(order < len(single))
        both = both[order]
        packed = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_single in reversed(lists):
        tokens = int(is_single[:taken].sum())
        lengths[used[:tokens]] += 1
        taken = 2 * (taken - tokens)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of every token, tokens in the order of their codes): shorter codes first, then smaller tokens."""
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    size = np.int64(1) << (LONGEST_CODE - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(size) - size) >> (LONGEST_CODE - lengths[order].astype(np.int64))).astype(np.uint64)
    return codes, order


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(code bits of ``ids``, the bit at which every ``STEP``-th of them starts)."""
    bits = lengths[ids].astype(np.uint64)
    ends = np.cumsum(bits)
    starts = ends - bits
    words = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        # A code lies in one or two neighbouring words of 32 bits.
        value = codes[ids] << (np.uint64(64) - bits - (starts & np.uint64(31)))
        word = (starts >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words[word[first]] |= np.bitwise_or.reduceat(value >> np.uint64(32), first)
        words[word[first] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), starts[::STEP]


def code_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token, bits) for every value of the next ``LONGEST_CODE`` bits."""
    _, order = canonical_codes(lengths)
    size = np.int64(1) << (LONGEST_CODE - lengths[order].astype(np.int64))
    tokens, bits = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.uint8)
    tokens[:size.sum()], bits[:size.sum()] = np.repeat(order, size), np.repeat(lengths[order], size)
    return tokens, bits


def decode_ids(data: bytes, points: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; the codes after each of its ``points`` are read side by side."""
    tokens, bits = table
    padded = np.frombuffer(data + bytes(8), np.uint8)
    view = np.ndarray((len(data) + 1,), ">u4", padded, strides=(1,))
    at, last = points.astype(np.int64), 8 * len(data)
    out = np.empty((STEP, len(at)), np.uint32)
    for k in range(STEP):
        ahead = (view[at >> 3].astype(np.int64) >> (12 - (at & 7))) & ((1 << LONGEST_CODE) - 1)
        out[k] = tokens[ahead]
        at = np.minimum(at + bits[ahead], last)  # the last point may have fewer codes
    return out.T.ravel()[:n]


def tokenized(docs: DataFrame, tokenizer: str, id_column: str, text: str, end_id: int) -> DataFrame:
    """(id, ``ids`` as bytes, ``tie`` to order equal ids) of every document, each ended by ``end_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                ids = [own + end for own in words.encode([t or "" for t in part.column(text).to_pylist()])]
                yield pa.record_batch([part.column(id_column), pa.array(ids, pa.binary())], names=["document", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(run, f"document {kind}, ids binary").withColumn("tie", F.xxhash64("ids"))


def write_ids(docs: DataFrame, folder: str, tokenizer: str | None = None, id_column: str = "doc_id",
              text: str = "text", end_id: int = 0) -> None:
    """Encode the texts of ``docs`` with a byte-level tokenizer file and write their ids to ``folder``.

    A document is encoded and stored whole by one task, so a text must fit into a task's memory several times.
    """
    spark = docs.sparkSession
    with open(vocabulary_file(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    words = vocabulary(definition)
    dtype, size = words.dtype, max(words.size, end_id + 1)
    ids = bl.written(tokenized(docs, definition, id_column, text, end_id), "token_ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for own in batch.column("ids"):
                total += np.bincount(np.frombuffer(own.as_buffer(), dtype), minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["token", "n"])

    # One row per token of the vocabulary at most.
    counted = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, np.int64)
    for row in counted:
        counts[row["token"]] = row["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(t), int(lengths[t])) for t in np.flatnonzero(lengths)], "token long, bits int").coalesce(1) \
        .write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codes, _ = canonical_codes(lengths)
        part, start = TaskContext.get().partitionId(), 0

        def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            own = pa.Table.from_batches(rows).combine_chunks()
            sizes = [len(x.as_buffer()) // dtype.itemsize for x in own["ids"]]
            data, points = encode_ids(np.frombuffer(b"".join(x.as_buffer() for x in own["ids"]), dtype), codes, lengths)
            return pa.record_batch(
                [pa.array([part]), pa.array([start]), pa.array([sum(sizes)]),
                 pa.array([own["document"].to_pylist()], pa.list_(own["document"].type)), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([data], pa.binary()), pa.array([points.astype("<u8").tobytes()], pa.binary())],
                names=["part", "start", "n", "documents", "sizes", "data", "points"])

        rows, held = [], 0
        for batch in batches:
            for own in slices(batch, "ids", BLOCK_IDS * dtype.itemsize // 4):
                rows.append(own)
                held += sum(len(x.as_buffer()) for x in own.column("ids")) // dtype.itemsize
                if held >= BLOCK_IDS:
                    yield block(rows)
                    rows, start, held = [], start + held, 0
        if rows:
            yield block(rows)

    kind = docs.schema[id_column].dataType.simpleString()
    order = ("document", "tie")
    (ids.repartitionByRange(*order).sortWithinPartitions(*order).select("document", "ids")
     .mapInArrow(encode, f"part long, start long, n long, documents array<{kind}>, sizes array<long>, data binary, points binary")
     .write.parquet(f"{folder}/blocks"))
    # One row per written part.
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    totals.select("part", before.alias("before")).write.parquet(f"{folder}/parts")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the files: ``document``, ``start`` (ids before it) and ``ids`` (32-bit little-endian numbers)."""
    lengths = spark.read.parquet(f"{folder}/codes").collect()
    bits = np.zeros(max((r["token"] for r in lengths), default=0) + 1, np.uint8)
    for row in lengths:
        bits[row["token"]] = row["bits"]
    stored = spark.read.parquet(f"{folder}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code_table(bits)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                points = np.frombuffer(row["points"].as_buffer(), "<u8")
                ids = decode_ids(row["data"].as_py(), points, row["n"].as_py(), table).astype("<u4")
                ends = np.cumsum(row["sizes"].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch(
                    [row["documents"].values, pa.array(starts + row["start"].as_py() + row["before"].as_py()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["document", "start", "ids"])

    kind = stored.schema["documents"].dataType.elementType.simpleString()
    return (stored.join(spark.read.parquet(f"{folder}/parts"), "part")
            .mapInArrow(decode, f"document {kind}, start long, ids binary"))


def document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as files, read them back and tell each one's place, length and checksum."""
    folder = job_folder(spark, "id_files")
    write_ids(read_table(spark, sf_dir, "documents"), folder)
    return read_ids(spark, folder).select(F.col("document").alias("doc_id"), "start",
                                          F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Benchmark passages in training documents.

A benchmark item is a set of windows of ``n`` neighbouring words (an item of
fewer words is one window).  Documents are scanned against a broadcast set of
window hashes; every hit is verified on its words, and overlapping hits join to
spans that can be cut, or documents with hits are dropped.

The set that is broadcast holds at most ``MOST_WINDOWS`` windows.  A larger
benchmark is scanned for in several passes with one such set each, and the
spans that a pass finds are carried to the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.blocks import BLOCK_BYTES
from staylens.llm.textbytes import ALPHANUMERIC, LOWER, find_words, hash_windows, slices, text_bytes
from staylens.sources.tables import read_table

MOST_WINDOWS = 500_000
FOUND = "n_words long, n_hit long, spans array<struct<start:long,end:long,words:long,first:long>>, items array<string>"


def item_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """(n, hash, words, item) for each window of each item; ``words`` are joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            found = find_words(data, offsets, ALPHANUMERIC)
            words = [data[a:b].tobytes() for a, b in zip(found.starts, found.ends)]
            rows = []
            for item, a, b in zip(batch.column("item").to_pylist(), found.first[:-1], found.first[1:]):
                k = min(n, b - a)
                if k:
                    hashes = hash_windows(found.hashes[a:b], k).view(np.int64).tolist()
                    rows += [(int(k), h, b" ".join(words[a + i:a + i + k]), item) for i, h in enumerate(hashes)]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(
                zip(*rows) if rows else ((), (), (), ()), (pa.int32(), pa.int64(), pa.binary(), pa.string()))],
                names=["n", "hash", "words", "item"])

    return benchmark.mapInArrow(run, "n int, hash long, words binary, item string").distinct()


class WindowSet:
    """Bounded set of windows: sorted hashes by window length, a bitmap to skip most words, items by words."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, list] = defaultdict(list)
        by_length = defaultdict(list)
        for row in rows:
            self.items[bytes(row.words)].append(row.item)
            by_length[row.n].append(row.hash)
        self.hashes = {n: np.unique(np.array(h, np.int64).view(np.uint64)) for n, h in by_length.items()}
        self.bitmaps = {}
        for n, h in self.hashes.items():
            self.bitmaps[n] = np.zeros(1 << 22, bool)
            self.bitmaps[n][h >> np.uint64(42)] = True


def scan(windows: WindowSet, batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, list, list]:
    """Per row of ``batch``: number of words, verified spans of hit words, items found."""
    data, offsets = text_bytes(batch.column(text))
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    owner_end = np.repeat(words.first[1:], np.diff(words.first))
    hits, items = [], defaultdict(set)
    for n, known in windows.hashes.items():
        hashes = hash_windows(words.hashes, n)
        at = np.flatnonzero(windows.bitmaps[n][hashes >> np.uint64(42)])
        at = at[(at + n <= owner_end[at])]
        at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
        docs = np.searchsorted(words.first, at, side="right") - 1
        for i, d in zip(at.tolist(), docs.tolist()):
            found = windows.items.get(b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[i:i + n], words.ends[i:i + n])))
            if found:
                hits.append((d, i, i + n))
                items[d].update(found)
    spans = [[] for _ in range(batch.num_rows)]
    for d, a, b in sorted(hits):
        own = spans[d]
        if own and a <= own[-1][1]:
            own[-1][1] = max(own[-1][1], b)
        else:
            own.append([a, b])
    named = [[{"start": int(words.starts[a] - offsets[d]), "end": int(words.ends[b - 1] - offsets[d]), "words": b - a,
               "first": int(a - words.first[d])} for a, b in own] for d, own in enumerate(spans)]
    return np.diff(words.first), named, [items.get(d, set()) for d in range(batch.num_rows)]


def joined(spans: list[dict]) -> list[dict]:
    """Spans of several passes as ordered spans without overlap."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: (s["first"], s["words"])):
        if out and s["first"] <= out[-1]["first"] + out[-1]["words"]:
            last = out[-1]
            last["words"] = max(last["words"], s["first"] + s["words"] - last["first"])
            last["end"] = max(last["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", n: int = 10, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """Add to every row of ``docs``: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII
    characters.  A word is hit if it lies in an occurrence of a window.
    ``spans`` are the hit words as byte ranges of the UTF-8 text, ``items`` the
    distinct ids of items found, as strings.  Null and empty texts have no words;
    windows of an item without id count as hits, but aren't named.
    """
    names = ["n_words", "n_hit", "spans", "items"]
    columns = [c for c in docs.columns if c not in names]
    docs = docs.select(*columns)
    windows = item_windows(benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")), n)
    passes = max(1, -(-windows.count() // most_windows))
    schema = T.StructType(list(docs.schema.fields) + list(T._parse_datatype_string(FOUND)))
    added = [pa.int64(), pa.int64(), pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "words", "first")])),
             pa.list_(pa.string())]

    def one_pass(df: DataFrame, k: int) -> DataFrame:
        rows = windows.filter(F.pmod("hash", F.lit(passes)) == k).collect()
        shared = df.sparkSession.sparkContext.broadcast(WindowSet(rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, text, BLOCK_BYTES):
                    count, spans, items = scan(shared.value, batch, text)
                    if k:
                        spans = [joined(a + b) for a, b in zip(spans, batch.column("spans").to_pylist())]
                        items = [a | set(b) for a, b in zip(items, batch.column("items").to_pylist())]
                    values = [count, [sum(s["words"] for s in own) for own in spans], spans,
                              [sorted(i for i in own if i is not None) for own in items]]
                    yield pa.record_batch([*(batch.column(c) for c in columns), *map(pa.array, values, added)],
                                          names=[*columns, *names])

        return df.mapInArrow(run, schema)

    return reduce(one_pass, range(passes), docs)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", whole: bool = True, **settings) -> DataFrame:
    """``docs`` without documents that hold a benchmark window, or (``whole=False``) without the hit spans."""
    found = find_leaks(docs, benchmark, text, **settings)
    if whole:
        return found.filter("n_hit = 0").select(*docs.columns)
    # Ends of spans are byte positions: cut the UTF-8 form; spans begin and end between characters.
    raw = F.col(text).cast("binary")
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")),
                       lambda r: F.substring(raw, r["a"].cast("int") + 1, (r["b"] - r["a"]).cast("int")).cast("string"))
    return found.withColumn(text, F.when(F.col("n_hit") > 0, F.array_join(kept, "")).otherwise(F.col(text))).select(*docs.columns)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items every document holds, and how many of its words they cover."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

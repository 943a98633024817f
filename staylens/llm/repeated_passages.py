"""Passages that occur more than once in a corpus, found with suffix arrays.

A byte is repeated if a string of ``length`` bytes around it also starts
somewhere else, in the same or in another document.  Finding all of them takes
two exchanges of packed keys (see ``blocks``):

1. **Where can repeats be?**  Every window of ``length`` bytes is named by the
   smallest hash of the short strings inside it; equal windows have equal names.
   Neighbouring windows mostly share a name and form a *run*.  A run whose name
   occurs once in the corpus holds no repeat.  A run whose whole text occurs
   again is a repeat from end to end.  What remains are the edges of repeated
   passages, and one copy of each passage that they may match.
2. **Where exactly?**  Each block sorts the suffixes of that remaining text
   (Larsson-Sadakane refinement), takes common prefixes of neighbouring suffixes
   (Kasai) and so knows its repeats and its distinct windows.  Blocks then send
   one sorted list of window digests each, and lists are merged by binary search
   to find windows that other blocks have as well.

Where only passages of many words count, a third exchange compares the word runs
inside repeated text: neighbouring strings may each repeat another document,
without a longer string that does.

No text but the remaining one is sorted, no key is sent twice by a block, and a
passage that a third of all documents share is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm import blocks as bl
from staylens.llm.textbytes import BETWEEN_SPACES, MULTIPLIER, OTHER, eight_bytes, find_words, hash_ranges, mix, text_bytes
from staylens.sources.tables import read_table

# Sorting suffixes takes about 100 times the memory of the text.
BLOCK_BYTES = 2 << 20


class Hashes:
    """Hashes of the 2^k-byte strings at every position of ``data``, made by doubling."""

    def __init__(self, data: np.ndarray, longest: int) -> None:
        self.levels = {8: mix(eight_bytes(data)[:-1] * OTHER + MULTIPLIER)}
        size = 8
        while 2 * size <= longest:
            h = self.levels[size]
            double = h * MULTIPLIER
            double[:-size] += h[size:] ^ OTHER
            self.levels[2 * size] = mix(double)
            size *= 2

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of strings of at least 8 bytes: two overlapping powers of two cover each."""
        length = np.broadcast_to(np.asarray(length, np.int64), start.shape)
        out = np.empty(len(start), np.uint64)
        for size, h in self.levels.items():
            now = (length >= size) & ((length < 2 * size) | (size == max(self.levels)))
            s, n = start[now], length[now]
            out[now] = mix((h[s] * OTHER + h[s + n - size]) ^ n.astype(np.uint64))
        return out


def sliding(choose: np.ufunc, h: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum of every ``width`` neighbours."""
    if len(h) < width:
        return h[:0]
    size = 1
    while 2 * size <= width:
        h = choose(h[:-size], h[size:])
        size *= 2
    return h if size == width else choose(h[:len(h) - (width - size)], h[width - size:])


def named_twice(h: np.ndarray, names: np.ndarray, width: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Does the short string that names a run occur at two places in the run's windows?"""
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, names, edge]), width) == h)
    low, high = np.searchsorted(chosen, first), np.searchsorted(chosen, last + width)
    count = np.zeros(len(first), np.int64)
    active = np.flatnonzero(high > low)
    while len(active):
        count[active] += h[chosen[low[active]]] == names[first[active]]
        low[active] += 1
        active = active[(low[active] < high[active]) & (count[active] < 2)]
    return count > 1


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring windows with one name: (first window, last window, name, weight, hash of the run's text).

    ``weight`` is 2 where the name is known to occur twice within the run.
    """
    short = 1 << (max(8, length // 3).bit_length() - 1)
    hashes = Hashes(data, 2 * length - 1)
    width = length - short + 1
    strings = hashes.levels[short][:max(0, len(data) - short + 1)]
    names = sliding(np.minimum, strings, width)
    size = np.diff(offsets)
    inside = np.zeros(len(names) + 1, np.int32)
    long = size >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.concatenate([[True], (names[1:] != names[:-1]) | (inside[1:] != inside[:-1])])
    change[offsets[:-1][long]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(names)) - 1
    first, last = first[inside[first]], last[inside[first]]
    weight = 1 + named_twice(strings, names, width, first, last)
    # Very long runs come from periodic text; cut them so that their text has less than twice the length.
    pieces = -(-(last - first + 1) // (length - 1))
    if len(first) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = np.repeat(last, pieces)
        first = np.repeat(first, pieces) + nth * (length - 1)
        last, weight = np.minimum(first + length - 2, end), np.repeat(weight, pieces)
    whole = hashes.of(first, last - first + length)
    return first, last, names[first], weight, mix(whole + OTHER), hashes


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text``, by Larsson-Sadakane refinement.

    Starts from 8 bytes and doubles; each round sorts only suffixes that still
    tie, by the rank of the suffix that follows what is known to be equal.
    """
    n = len(text)
    keys = eight_bytes(text)[:-1].byteswap()
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    known = 8
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank[order] = first
    tied = np.flatnonzero(~starts | np.append(~starts[1:], False))
    while len(tied):
        suffix, group = order[tied], first[tied]
        follow = rank[np.minimum(suffix + known, n)] + 1
        by = np.argsort((group << 32) | follow)
        suffix, follow = suffix[by], follow[by]
        order[tied] = suffix
        new = np.concatenate([[True], (follow[1:] != follow[:-1]) | (group[1:] != group[:-1])])
        first[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[suffix] = first[tied]
        tied = tied[~new | np.append(~new[1:], False)]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, step: int = 64) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``limit`` (Kasai's rule).

    The suffix one byte further shares at least one byte less with its own
    neighbour.  Stretches of ``step`` suffixes are walked side by side.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    view = eight_bytes(text)
    shared = np.zeros(n, np.int32)
    at = np.arange(0, n, step)
    have = np.zeros(len(at), np.int64)
    for _ in range(step):
        have = np.maximum(have - 1, 0)
        near = before[at]
        active = np.flatnonzero((near >= 0) & (have < limit))
        have[near < 0] = 0
        while len(active):
            a, b = at[active] + have[active], near[active] + have[active]
            fits = np.maximum(a, b) < n
            active, a, b = active[fits], a[fits], b[fits]
            differ = view[a] ^ view[b]
            low = differ & (~differ + np.uint64(1))  # lowest bit that differs
            equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
            equal = np.minimum(equal, n - np.maximum(a, b))
            have[active] += equal
            active = active[(equal == 8) & (have[active] < limit)]
        shared[at] = np.minimum(have, limit)
        at = at + 1
        if len(at) and at[-1] >= n:
            at, have = at[:-1], have[:-1]
    return shared


def repeated_windows(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int):
    """Suffix-sort the text under the windows first..last; returns (windows, repeated here, one of each kind)."""
    # Ranges that touch or overlap are sorted as one text; a gap keeps windows from crossing into the next.
    opens = np.concatenate([[True], first[1:] > last[:-1] + 1])
    start, stop = first[opens], last[np.append(opens[1:], True)]
    size = stop - start + length
    place = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(place[-1]) - np.repeat(place[:-1] - start, size)
    text = data[source]
    order = suffix_order(text)
    shared = common_prefixes(text, order, length)
    # A suffix is a window unless it starts in the tail of its range.
    window = source <= np.repeat(stop, size)
    order = order[window[order] | (shared[order] < length)]  # tails only separate groups that they don't belong to
    chained = shared[order] >= length
    group = np.cumsum(~chained)
    real = window[order]
    order, group = order[real], group[real]
    fresh = np.concatenate([[True], group[1:] != group[:-1]])
    again = ~fresh | np.append(~fresh[1:], False)
    return source[order], again, fresh


def covered(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte ranges under the ranges start..stop (sorted by start)."""
    if not len(start):
        return start, stop
    end = np.maximum.accumulate(stop)
    opens = np.concatenate([[True], start[1:] > end[:-1]])
    return start[opens], end[np.append(opens[1:], True)]


def word_runs(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, length: int,
              n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, digest) of every run of ``n`` words that holds no other windows than first..last."""
    words = find_words(data, offsets, BETWEEN_SPACES)
    if not len(first) or len(words.starts) < n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(change) > 0)])
    start, stop = words.starts[:len(words.starts) - n + 1], words.ends[n - 1:]
    windows = stop - start - length + 1
    chosen = np.flatnonzero(before[start + np.maximum(windows, 0)] - before[start] == windows)
    # All words but the last are hashed with the white space behind them.
    spaced = hash_ranges(eight_bytes(data), words.starts[:-1], words.starts[1:])
    digest = np.full(len(chosen), n, np.uint64)
    for k in range(n - 1):
        digest = mix((digest + spaced[chosen + k]) * OTHER)
    return start[chosen], stop[chosen], mix((digest + words.hashes[chosen + n - 1]) * OTHER)


def to_runs(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted window positions as runs first..last."""
    if not len(windows):
        return windows, windows
    cut = np.flatnonzero(np.diff(windows) > 1)
    return windows[np.concatenate([[0], cut + 1])], windows[np.append(cut, len(windows) - 1)]


def elsewhere(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Merge rule: is a block's digest in another block's sorted list too?"""
    every = np.sort(np.concatenate(keys))
    return [(np.searchsorted(every, k, "right") - np.searchsorted(every, k) > 1).astype("u1") for k in keys]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch.column(c)[i].as_py() for c in batch.schema.names}


def cut_repeats(docs: DataFrame, text: str = "text", length: int = 400, n_words: int = 0) -> DataFrame:
    """Add to every row of ``docs`` what remains of its text without repeated bytes.

    Added columns: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary,
    as a cut may fall inside a character).  Every occurrence of a repeated string
    of ``length`` bytes or more is removed, judged on the input texts.  With
    ``n_words``, every repeated run of at least so many whole words is removed
    instead, whatever its length; words lie between ASCII white space.  A null
    text is empty; rows with equal texts repeat each other.  A task holds a few
    MB of text, or one text if that is longer.
    """
    if n_words:  # the shortest such run has one-letter words
        length = max(8, 2 * n_words - 1)
    columns = [F.col(c).alias(f"in_{i}") for i, c in enumerate(docs.columns)]
    source, column = docs.select(*columns), f"in_{docs.columns.index(text)}"

    def keys_of(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(column))
        if not (np.diff(offsets) >= length).any():
            return np.empty(0, np.uint64), np.empty(0, np.uint32)
        _, _, names, weight, whole, _ = window_runs(data, offsets, length)
        return tuple(x if k == 0 else x.astype(np.uint32) for k, x in enumerate(
            bl.add_up(np.concatenate([names, whole]), np.concatenate([weight, np.ones(len(whole), np.int64)]))))

    def edges(block: str, batch: pa.RecordBatch, keys: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Per block: windows known to repeat, windows to ask about, and their digests."""
        data, offsets = text_bytes(batch.column(column))
        sure = asked = np.empty(0, np.int64)
        digests = np.empty(0, np.uint64)
        sure_last = sure
        if len(keys):
            first, last, names, weight, whole, hashes = window_runs(data, offsets, length)
            name, run = found[np.searchsorted(keys, names)], found[np.searchsorted(keys, whole)]
            names_seen, runs_seen = name >> np.uint64(1), run >> np.uint64(1)
            repeat = runs_seen > 1
            # Of a repeated run one copy is kept for comparison, if its name also occurs in other runs.
            lead = np.zeros(len(whole), bool)
            lead[np.unique(whole, return_index=True)[1]] = True
            compare = np.where(repeat, lead & ((run & np.uint64(1)) > 0) & (names_seen > runs_seen * weight), names_seen > 1)
            sure, sure_last = first[repeat], last[repeat]
            if compare.any():
                windows, again, fresh = repeated_windows(data, first[compare], last[compare], length)
                here = np.sort(windows[again])
                a, b = to_runs(here)
                order = np.argsort(np.concatenate([sure, a]))
                sure, sure_last = np.concatenate([sure, a])[order], np.concatenate([sure_last, b])[order]
                asked = windows[fresh]
                digests = hashes.of(asked, length)
                order = np.argsort(digests)
                asked, digests = asked[order], digests[order]
                alone = ~again[fresh][order]  # the answer matters only for windows not known to repeat
                asked = np.where(alone, asked, -1)
        yield pa.record_batch(
            [pa.array([block]), pa.array([digests.tobytes()], pa.binary()), pa.array([np.ones(len(digests), "<u4").tobytes()], pa.binary()),
             pa.array([np.stack([sure, sure_last]).astype("<i4").tobytes()], pa.binary()),
             pa.array([asked.astype("<i4").tobytes()], pa.binary()), pa.array([bl.to_stream(batch)], pa.binary())],
            names=["block", "keys", "counts", "sure", "asked", "rows"])

    def repeats(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """All repeated windows of a block, as runs first..last."""
        sure, last = np.frombuffer(row["sure"], "<i4").reshape(2, -1).astype(np.int64)
        asked = np.frombuffer(row["asked"], "<i4")
        if len(asked):
            found = bl.range_values(row["values"], "u1").astype(bool)
            a, b = to_runs(np.sort(asked[found & (asked >= 0)]).astype(np.int64))
            order = np.argsort(np.concatenate([sure, a]))
            sure, last = np.concatenate([sure, a])[order], np.concatenate([last, b])[order]
        return sure, last

    def remains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            first, last = repeats(row)
            yield cut(bl.from_stream(row["rows"]), first, last + length)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block: runs of words inside repeated text, and their digests."""
        for row in rows_of(batches):
            data, offsets = text_bytes(bl.from_stream(row["rows"]).column(column))
            start, stop, digest = word_runs(data, offsets, *repeats(row), length, n_words)
            keys, counts = bl.add_up(digest)
            places = np.stack([start, stop, np.searchsorted(keys, digest)]).astype("<i4")
            yield pa.record_batch([pa.array([row["block"]]), *(pa.array([x.tobytes()], pa.binary()) for x in (
                keys.astype("<u8"), counts.astype("<u4"), places))], names=["block", "keys", "counts", "places"])

    def without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            start, stop, key = np.frombuffer(row["places"], "<i4").reshape(3, -1).astype(np.int64)
            if len(key):
                again = bl.range_values(row["values"], "<u8")[key] > 3
                start, stop = start[again], stop[again]
            yield cut(bl.from_stream(row["rows"]), start, stop)

    def cut(batch: pa.RecordBatch, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(column))
        kept, removed, spans = [], [], []
        at = np.searchsorted(start, offsets)
        for d in range(batch.num_rows):
            own = slice(at[d], at[d + 1])
            a, b = covered(start[own], stop[own])
            cuts = np.concatenate([[offsets[d]], np.stack([a, b], 1).ravel(), [offsets[d + 1]]])
            kept.append(b"".join(data[x:y].tobytes() for x, y in zip(cuts[0::2], cuts[1::2])))
            removed.append(int((b - a).sum()))
            spans.append(len(a))
        return pa.record_batch(
            [*batch.columns, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())],
            names=[*batch.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])

    packed = bl.pack(source, column, keys_of, "passage_blocks", BLOCK_BYTES)
    schema = "block string, keys binary, counts binary, sure binary, asked binary, rows binary"
    second = bl.written(bl.finish(packed, bl.combine(packed, bl.first_sender), keys_of, edges, schema, "<u8"), "passage_edges")
    bl.discard(packed)
    answers = bl.combine(second, elsewhere, bl.by_range)
    result = T.StructType(list(source.schema.fields) + list(T._parse_datatype_string(
        "n_bytes long, n_removed long, n_spans long, kept binary")))
    # Digests are as many bytes as the text; their answers come in order, so they needn't travel again.
    known = second.drop("keys", "counts").join(answers, "block", "left")
    if n_words:
        third = bl.written(known.mapInArrow(passages, "block string, keys binary, counts binary, places binary"), "passage_words")
        cleaned = (second.select("block", "rows").join(third.drop("keys", "counts"), "block")
                   .join(bl.combine(third, bl.first_sender, bl.by_range), "block", "left").mapInArrow(without_passages, result))
    else:
        cleaned = known.mapInArrow(remains, result)
    return cleaned.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(docs.columns)
                            if c not in ("n_bytes", "n_removed", "n_spans", "kept")],
                          "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur twice are cut out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

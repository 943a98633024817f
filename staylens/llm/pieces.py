"""SentencePiece encoding and decoding of whole documents.

A text becomes the sequence of vocabulary pieces with the highest total score
(max-plus dynamic programming); characters outside the vocabulary become byte
pieces.  Pieces hold spaces only at their start, so a text falls into words that
can be solved on their own, each distinct word of a block once.

A text without such places, however long, is cut into chunks that are solved side
by side.  What a chunk does is a matrix: the best score for every number of its
first bytes that the piece before it covers and every number of bytes that its
last piece reaches into the next chunk.  Matrices are combined by an associative
max-plus scan, which fixes where pieces cross chunks; then each chunk is traced
back independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.blocks import BLOCK_BYTES
from staylens.llm.textbytes import MULTIPLIER, eight_bytes, hash_ranges, mix, slices, text_bytes
from staylens.sources.tables import read_table

CHUNK = 128
SPACE = 0x20
UNKNOWN_COST = 10.0
NONE = -np.inf
# Bytes of a character by its first byte; 0 for bytes inside a character.
CHARACTER = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


@dataclass
class Vocabulary:
    """Pieces as bytes (a plain space for the space mark), with scores and the ids of byte pieces."""

    text: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    longest: int
    bitmap: np.ndarray

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows with a piece, its id) for running hashes ``h``."""
        h = mix(h)
        rows = np.flatnonzero(self.bitmap[h >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, h[rows]), len(self.hashes) - 1)
        same = self.hashes[at] == h[rows]
        return rows[same], self.ids[at[same]]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces and pieces that don't run across words."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    text, keys, ids, byte_ids = [], [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            text.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            text.append(b"")
        else:
            text.append(piece.replace("▁", " ").encode())
            if b" " in text[-1].lstrip(b" "):
                raise ValueError(f"piece {i} runs across words: {piece!r}")
            h = 0
            for byte in text[-1]:
                h = (h * int(MULTIPLIER) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            keys.append(h)
            ids.append(i)
    hashes = mix(np.array(keys, np.uint64))
    order = np.argsort(hashes)
    bitmap = np.zeros(1 << 22, bool)
    bitmap[hashes >> np.uint64(42)] = True
    return Vocabulary(text, hashes[order], np.array(ids, np.int32)[order],
                      np.array([model.get_score(i) for i in range(len(text))]), byte_ids,
                      max(len(text[i]) for i in ids), bitmap)


def solve(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, limits: np.ndarray, length: int,
          best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``best`` (states, runs, positions) by all pieces that start in the first ``length`` bytes of each run.

    ``limits`` are the bytes that a run may use.  Returns the scores and, for
    every position, the piece that reaches it best (below 0: an unknown
    character of that many bytes) for the first state.
    """
    padded = np.concatenate([data, np.zeros(length + vocabulary.longest + 4, np.uint8)])
    choice = np.zeros(best.shape[1:], np.int32)
    lowest = vocabulary.scores.min() - UNKNOWN_COST

    def improve(rows: np.ndarray, at: int, size: int | np.ndarray, score: np.ndarray | float, piece: np.ndarray) -> None:
        new = best[:, rows, at] + score
        better = new > best[:, rows, at + size]
        choice[rows[better[0]], (at + size * np.ones(len(rows), int))[better[0]]] = piece[better[0]]
        best[:, rows, at + size] = np.maximum(new, best[:, rows, at + size])

    for at in range(length):
        live = np.flatnonzero((best[:, :, at] > NONE).any(0) & (limits > at))
        if not len(live):
            continue
        h = np.zeros(len(live), np.uint64)
        first = CHARACTER[padded[starts[live] + at]]
        known = np.zeros(len(live), bool)
        for size in range(1, min(vocabulary.longest, best.shape[2] - 1 - at) + 1):
            h = h * MULTIPLIER + padded[starts[live] + at + size - 1] + np.uint64(1)
            rows, piece = vocabulary.find(h)
            fits = limits[live[rows]] >= at + size
            rows, piece = rows[fits], piece[fits]
            if len(rows):
                improve(live[rows], at, size, vocabulary.scores[piece], piece)
                known[rows[first[rows] == size]] = True
        rest = np.flatnonzero(~known & (first > 0))
        if len(rest):
            improve(live[rest], at, first[rest], lowest, -first[rest].astype(np.int32))
    return best, choice


def trace(choice: np.ndarray, lengths: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces from ``begin`` to ``end`` of every run, in order: (run, position, piece)."""
    runs, found, position = np.arange(len(end)), [], end.copy()
    while True:
        runs = runs[position[runs] > begin[runs]]
        if not len(runs):
            break
        piece = choice[runs, position[runs]]
        position[runs] -= np.where(piece < 0, -piece, lengths[np.maximum(piece, 0)])
        found.append((runs, position[runs], piece))
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.int32)
    run, at, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(run * (int(end.max()) + 1) + at)
    return run[order], at[order], piece[order]


def then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of stacked matrices: what ``a`` and then ``b`` do."""
    out = np.full_like(a, NONE)
    for k in range(a.shape[2]):
        np.maximum(out, a[:, :, k, None] + b[:, None, k], out=out)
    return out


def long_word(vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, piece) of one word of any length, solved in chunks by a max-plus scan."""
    states = vocabulary.longest
    starts = np.arange(0, len(data), CHUNK)
    limits = len(data) - starts
    best = np.full((states, len(starts), CHUNK + states), NONE)
    best[np.arange(states), :, np.arange(states)] = 0
    best, _ = solve(vocabulary, data, starts, limits, CHUNK, best)
    matrices = best[:, :, CHUNK:].transpose(1, 0, 2).copy()
    # A piece may end in the next chunk but not reach beyond the text; the last chunk must end with it.
    step = 1
    while step < len(matrices):
        matrices[step:] = then(matrices[:-step].copy(), matrices[step:])
        step *= 2
    # Entering states, from the end: the word ends with the last chunk's last byte.
    final = np.full((states,), NONE)
    last = len(data) - starts[-1]
    final[:] = best[:, -1, last]
    enter = np.zeros(len(starts), int)
    before = matrices[:, 0, :]
    if len(starts) > 1:
        enter[-1] = int(np.argmax(before[-2] + final))
    single = best[:, :, CHUNK:]
    for c in range(len(starts) - 2, 0, -1):
        enter[c] = int(np.argmax(before[c - 1] + single[:, c, enter[c + 1]]))
    own = np.full((1, len(starts), CHUNK + states), NONE)
    own[0, np.arange(len(starts)), enter] = 0
    _, choice = solve(vocabulary, data, starts, limits, CHUNK, own)
    end = np.append(CHUNK + enter[1:], last)
    run, at, piece = trace(choice, lengths, enter, end)
    return starts[run] + at, piece


def encode_batch(vocabulary: Vocabulary, lengths: np.ndarray, column: pa.Array) -> pa.Array:
    """Piece ids of every text, as a list array."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    spaced = np.full(len(data) + int((size > 0).sum()), SPACE, np.uint8)  # a space before every text that isn't empty
    shift = np.cumsum(size > 0)
    spaced[np.arange(len(data)) + np.repeat(shift, size)] = data
    begin = offsets[:-1] + shift - (size > 0)
    if not len(spaced):
        return pa.array([[]] * len(column), pa.list_(pa.int32()))
    opens = (spaced == SPACE) & (np.append(0, spaced[:-1]) != SPACE)
    opens[begin[size > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(spaced))
    _, sample, word = np.unique(hash_ranges(eight_bytes(spaced), starts, ends), return_index=True, return_inverse=True)
    first, width = starts[sample], (ends - starts)[sample]
    found = []
    for low, high in ((0, 8), (8, 16), (16, 32), (32, CHUNK)):
        group = np.flatnonzero((width > low) & (width <= high))
        for a in range(0, len(group), 50_000):
            own = group[a:a + 50_000]
            best = np.full((1, len(own), high + 1), NONE)
            best[0, :, 0] = 0
            _, choice = solve(vocabulary, spaced, first[own], width[own], high, best)
            run, at, piece = trace(choice, lengths, np.zeros(len(own), int), width[own])
            found.append((own[run], first[own[run]] + at, piece))
    for w in np.flatnonzero(width > CHUNK):
        at, piece = long_word(vocabulary, spaced[first[w]:first[w] + width[w]], lengths)
        found.append((np.full(len(at), w), first[w] + at, piece))
    run, at, piece = (np.concatenate(x) for x in zip(*found))
    # Unknown characters become one piece for each of their bytes.
    times = np.where(piece < 0, -piece, 1)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    run, at, piece = np.repeat(run, times), np.repeat(at, times) + nth, np.repeat(piece, times)
    piece = np.where(piece < 0, vocabulary.byte_ids[spaced[at]], piece).astype(np.int32)
    order = np.argsort(run, kind="stable")
    count = np.bincount(run, minlength=len(first))
    place = np.cumsum(count) - count
    own = count[word]
    ids = piece[order][np.repeat(place[word] - (np.cumsum(own) - own), own) + np.arange(own.sum())]
    text_of = np.searchsorted(starts, np.append(begin, len(spaced)))
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(own))[text_of].astype(np.int32), ids)


def decode_batch(joined: np.ndarray, lengths: np.ndarray, column: pa.Array) -> pa.Array:
    """Texts of lists of piece ids; the space that encoding put before a text is taken away."""
    column = column.fill_null([]) if column.null_count else column
    ids, offsets = np.asarray(column.flatten()), np.append(0, np.cumsum(np.asarray(column.value_lengths()))).astype(np.int64)
    begin, size = (np.cumsum(lengths) - lengths)[ids], lengths[ids]
    ends = np.append(0, np.cumsum(size))
    data = joined[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
    cut = ends[offsets]
    extra = np.diff(cut) > 0
    data = np.delete(data, cut[:-1][extra])
    cut = cut - np.append(0, np.cumsum(extra))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(cut.astype(np.int64)),
                                                                            pa.py_buffer(data)]).cast(pa.large_string()).cast(pa.string())


def mapped(docs: DataFrame, size_column: str, name: str, kind: str, work) -> DataFrame:
    """Add (or replace) column ``name``, made from batches of a few MB by ``work``."""
    columns = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, size_column, BLOCK_BYTES):
                yield pa.record_batch([*(batch.column(c) for c in columns), work(batch)], names=[*columns, name])

    schema = T.StructType(docs.select(*columns).schema.fields + T._parse_datatype_string(f"{name} {kind}").fields)
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, model: str | None = None, text: str = "text", pieces: str = "pieces") -> DataFrame:
    """Add the piece ids of every text as column ``pieces``; null and empty texts have none.

    ``model`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.  It is read once, by the driver.
    """
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, np.array([len(t) for t in vocabulary.text])))
    return mapped(docs, text, pieces, "array<int>", lambda batch: encode_batch(*shared.value, batch.column(text)))


def decode(docs: DataFrame, model: str | None = None, pieces: str = "pieces", text: str = "decoded",
           size_column: str = "text") -> DataFrame:
    """Add the text of every list of piece ids as column ``text``; no pieces give an empty text.

    ``size_column`` is a text or binary column that tells how much a row holds.
    """
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = (np.frombuffer(b"".join(vocabulary.text), np.uint8), np.array([len(t) for t in vocabulary.text]))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return mapped(docs, size_column, text, "string", lambda batch: decode_batch(*shared.value, batch.column(pieces)))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding restores the text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decode(encode(docs)).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))

"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Both vocabularies cut a text at byte offsets; where both cut, a group ends.
All tokens of one vocabulary in a group are linked with all of the other's.

**Inverted pair bitmaps.**  A Spark row per link would cost far more than the
text.  Documents are taken in packs of a few MB, and each token pair of a pack
is one posting: a bitmap of the pack's documents that link it, with further
bitmaps, the planes, for the binary digits of how often they do.  Rare pairs
store the places of their documents instead of all bits.  Packs hold different
documents, so the documents of a pair in the whole corpus are the sum of its
bits, and its links follow from the planes.  The corpus-wide counts then return
to the postings, which hand them to their documents.

Null and empty texts have no tokens, and neither has a text that a vocabulary
changes (by normalising it, for instance).  Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm import blocks as bl
from staylens.llm.byte_vocabulary import vocabulary, vocabulary_file
from staylens.llm.textbytes import slices
from staylens.sources.tables import read_table

PACK_BYTES = 8 << 20
PACK_DOCUMENTS = 1 << 16
# Bits of a sort key that name a document of a pack.
PLACE_BITS = np.uint64(16)
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Side:
    """One vocabulary: the bytes and the printed id of every token."""

    text: list[bytes]

    def __post_init__(self):
        self.length = np.array([len(t) for t in self.text], np.int64)

    def restores(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.text.__getitem__, ids.tolist())) == text


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_side(definition: str) -> Side:
    words, letters = vocabulary(definition, True), byte_letters()
    names = [words.tokenizer.id_to_token(i) or "" for i in range(words.size)]
    return Side([bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names])


@lru_cache(maxsize=2)
def piece_side(model: bytes) -> tuple[object, Side]:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pieces, Side([bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                         else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())])


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def repeated_counts(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, how often it stands there) without repeats."""
    keys, n = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, n


@dataclass
class Aligned:
    """The groups of a batch of texts; tokens of all texts in a row."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    owner: np.ndarray  # text of each group

    def links(self, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair as one number, how often it is linked); a pair may come several times for a text."""
        n = len(self.owner)
        lone_a, lone_b = np.bincount(self.group_a, minlength=n) == 1, np.bincount(self.group_b, minlength=n) == 1
        simple = lone_a & lone_b
        # Elsewhere equal tokens of a group are counted first, so long runs of one token stay few entries.
        rest_a, rest_b = ~simple[self.group_a], ~simple[self.group_b]
        ga, a, many_a = repeated_counts(self.group_a[rest_a], self.a[rest_a], 1 << 32)
        gb, b, many_b = repeated_counts(self.group_b[rest_b], self.b[rest_b], 1 << 32)
        first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
        partners = last - first
        left = np.repeat(np.arange(len(ga)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
        pairs = np.concatenate([self.a[~rest_a] * size_b + self.b[~rest_b], a[left] * size_b + b[right]])
        owner = np.concatenate([self.owner[np.flatnonzero(simple)], self.owner[ga[left]]])
        return owner, pairs, np.concatenate([np.ones(int(simple.sum()), np.int64), many_a[left] * many_b[right]])


def align_tokens(ids_a: list[np.ndarray], ids_b: list[np.ndarray], length_a: np.ndarray, length_b: np.ndarray) -> Aligned:
    """Group the tokens of texts that both vocabularies restore."""
    a, b = np.concatenate([*ids_a, np.empty(0, np.int64)]).astype(np.int64), np.concatenate([*ids_b, np.empty(0, np.int64)]).astype(np.int64)
    end_a, end_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
    size = int(end_a[-1]) + 1 if len(a) else 1
    cut_a, cut_b = np.zeros(size, bool), np.zeros(size, bool)
    cut_a[end_a], cut_b[end_b] = True, True
    both_a, both_b = cut_b[end_a], cut_a[end_b]
    owner = np.repeat(np.arange(len(ids_a)), [len(x) for x in ids_a])
    return Aligned(a, b, np.cumsum(both_a) - both_a, np.cumsum(both_b) - both_b, owner[both_a])


@lru_cache(maxsize=2)
def printed_ids(size: int, last: str) -> list[str]:
    """For every id its decimal digits with a comma, and with the mark ``last`` that ends the ids of a group."""
    return [str(i) + mark for i in range(size) for mark in (",", last)]


def group_texts(found: Aligned, n: int, size_a: int, size_b: int) -> list[str]:
    """The groups of each of ``n`` texts, such as ``1,2|7;5|8,9``: ids of the one, then of the other vocabulary."""
    def printed(ids: np.ndarray, group: np.ndarray) -> np.ndarray:
        return 2 * ids + np.append(group[1:] != group[:-1], np.ones(min(len(group), 1), bool))

    groups = len(found.owner)
    before_b = starts_of(np.bincount(found.group_b, minlength=groups))[:-1]
    after_a = starts_of(np.bincount(found.group_a, minlength=groups))[1:]
    parts = np.empty(len(found.a) + len(found.b), np.int64)
    parts[np.arange(len(found.a)) + before_b[found.group_a]] = printed(found.a, found.group_a)
    parts[np.arange(len(found.b)) + after_a[found.group_b]] = printed(found.b, found.group_b) + 2 * size_a
    sizes = np.bincount(found.owner[found.group_a], minlength=n) + np.bincount(found.owner[found.group_b], minlength=n)
    at = starts_of(sizes).tolist()
    texts = [*printed_ids(size_a, "|"), *printed_ids(size_b, ";")]
    return ["".join(map(texts.__getitem__, parts[x:y].tolist()))[:-1] for x, y in zip(at, at[1:])]


def postings(place: np.ndarray, pairs: np.ndarray, times: np.ndarray, size_b: int, documents: int) -> Iterator[dict]:
    """Columns of the postings of a pack: for each pair and plane the documents as a bitmap or as places.

    Plane 0 holds all documents of the pair, plane k + 1 those whose number of
    links, less one, has the binary digit k.
    """
    keys, times = bl.add_up((pairs.astype(np.uint64) << PLACE_BITS) | place.astype(np.uint64), times)
    more = times.astype(np.int64) - 1

    def of_plane(plane: int, keys: np.ndarray) -> Iterator[dict]:
        pair, at = (keys >> PLACE_BITS).astype(np.int64), (keys & np.uint64(PACK_DOCUMENTS - 1)).astype("<u2")
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        sizes = np.diff(np.append(first, len(pair)))
        dense = 16 * sizes > documents
        bits = []
        for f, n in zip(first[dense].tolist(), sizes[dense].tolist()):
            row = np.zeros(documents, np.uint8)
            row[at[f:f + n]] = 1
            bits.append(np.packbits(row).tobytes())
        offsets = starts_of(2 * sizes[~dense]).astype(np.int32)
        listed = pa.py_buffer(at[np.repeat(~dense, sizes)].tobytes())
        places = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), listed])
        for is_dense, column in ((False, places), (True, pa.array(bits, pa.binary()))):
            own = first[dense == is_dense]
            if len(own):
                yield {"a": pair[own] // size_b, "b": pair[own] % size_b, "plane": np.full(len(own), plane),
                       "n": sizes[dense == is_dense], "dense": np.full(len(own), is_dense), "documents": column}

    plane, own = 0, keys
    while len(own) or more.any():
        if len(own):
            yield from of_plane(plane, own)
        more = more >> 1 if plane else more
        plane, own = plane + 1, keys[(more & 1) == 1]


def posting_places(dense: np.ndarray, bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(posting, place of a document) for every bit that is set."""
    listed, full = np.flatnonzero(~dense), np.flatnonzero(dense)
    places = [np.frombuffer(b"".join(bitmaps[i] for i in listed), "<u2")]
    places += [np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i], np.uint8))) for i in full]
    sizes = [len(bitmaps[i]) // 2 for i in listed] + [len(p) for p in places[1:]]
    return np.repeat(np.concatenate([listed, full]), sizes), np.concatenate(places).astype(np.int64)


INDEX_COLUMNS = ("pack string, place int, document {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "a long, b long, plane long, n long, dense boolean, documents binary")


def build_index(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, id_column: str = "doc_id",
                text: str = "text", keep_groups: bool = False) -> DataFrame:
    """Write the documents' figures (rows with a ``place``) and the postings (rows with ``a`` and ``b``).

    ``groups`` holds all groups with ``keep_groups``, else their SHA-256; it is
    empty without tokens.  A document is aligned whole by one task.
    """
    with open(vocabulary_file(byte_file), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    schema = INDEX_COLUMNS.format(kind=docs.schema[id_column].dataType.simpleString())
    types = bl.arrow_types(schema)

    def aligned(part: pa.RecordBatch) -> tuple[dict, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        words, (pieces, side_b) = vocabulary(definition, True), piece_side(model)
        side_a = byte_side(definition)
        texts = [t or "" for t in part.column(text).to_pylist()]
        ids_a = [np.frombuffer(x, words.dtype) if t else np.empty(0, np.int64)
                 for t, x in zip(texts, words.encode([" " + t for t in texts]))]
        ids_b = [np.array(x, np.int64) for x in pieces.encode(texts, num_threads=1)]
        for i, t in enumerate(texts):
            own = (" " + t).encode()
            if not (t and side_a.restores(ids_a[i], own) and side_b.restores(ids_b[i], own)):
                ids_a[i] = ids_b[i] = np.empty(0, np.int64)
        found = align_tokens(ids_a, ids_b, side_a.length, side_b.length)
        groups = len(found.owner)
        both = np.bincount(found.group_a, minlength=groups) * np.bincount(found.group_b, minlength=groups)
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, found.owner, both)
        listed = group_texts(found, len(texts), len(side_a.text), len(side_b.text))
        figures = {"document": part.column(id_column), "n_a": [len(x) for x in ids_a], "n_b": [len(x) for x in ids_b],
                   "n_groups": np.bincount(found.owner, minlength=len(texts)), "n_links": links,
                   "groups": [g if keep_groups or not g else hashlib.sha256(g.encode()).hexdigest() for g in listed]}
        return figures, found.links(len(side_b.text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, documents, held, links = uuid.uuid4().hex, 0, 0, []

        def rows(columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["pack"] = [pack] * n
            return pa.record_batch([pa.array(columns[c], types[c]) if c in columns else pa.nulls(n, types[c]) for c in types],
                                   names=list(types))

        def finished() -> Iterator[pa.RecordBatch]:
            size_b = len(piece_side(model)[1].text)
            for columns in postings(*map(np.concatenate, zip(*links)), size_b, documents):
                yield rows(columns)

        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                for start in range(0, part.num_rows, PACK_DOCUMENTS):
                    own = part.slice(start, PACK_DOCUMENTS)
                    if documents and (held > PACK_BYTES or documents + own.num_rows > PACK_DOCUMENTS):
                        yield from finished()
                        pack, documents, held, links = uuid.uuid4().hex, 0, 0, []
                    figures, (owner, pairs, times) = aligned(own)
                    figures["place"] = np.arange(documents, documents + own.num_rows)
                    yield rows(figures)
                    links.append((owner + documents, pairs, times))
                    documents += own.num_rows
                    held += own.nbytes
        if documents:
            yield from finished()

    return bl.written(docs.select(id_column, text).mapInArrow(run, schema), "alignment_index")


def pair_counts(index: DataFrame) -> DataFrame:
    """For every linked pair of tokens: its ``documents``, its ``links`` and whether no other ``b`` has more documents."""
    times = F.when(F.col("plane") == 0, F.col("n")).otherwise(F.col("n") * F.expr("shiftleft(1L, int(plane - 1))"))
    counts = index.filter("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("documents"), F.sum(times).alias("links"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def scored(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Every document's figures with ``n_best`` and ``count_sum``, which its postings hand over from ``counts``."""
    def hand_over(table: pa.Table) -> pa.Table:
        row, place = posting_places(table["dense"].to_numpy(), table["documents"].to_pylist())
        documents = int(place.max()) + 1
        times = np.int64(1) << np.maximum(table["plane"].to_numpy() - 1, 0)
        best, total = np.zeros(documents, np.int64), np.zeros(documents, np.int64)
        np.add.at(best, place, (times * table["best"].to_numpy(zero_copy_only=False))[row])
        np.add.at(total, place, (times * table["total"].to_numpy())[row])
        used = np.flatnonzero(total)
        return pa.table({"pack": pa.array([table["pack"][0].as_py()] * len(used), pa.string()), "place": pa.array(used, pa.int32()),
                         "n_best": best[used], "count_sum": total[used]})

    rows = (index.filter("a is not null").select("pack", "a", "b", "plane", "dense", "documents")
            # Pairs grow in number with the corpus, so they are never sent to every executor.
            .join(counts.select("a", "b", F.col("documents").alias("total"), "best").hint("merge"), ["a", "b"]).drop("a", "b"))
    sums = rows.groupBy("pack").applyInArrow(hand_over, "pack string, place int, n_best long, count_sum long")
    return (index.filter("place is not null").select("pack", "place", "document", *FIGURES, "groups")
            .join(sums, ["pack", "place"], "left").drop("pack", "place").fillna(0, ["n_best", "count_sum"]))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common the matches are."""
    index = build_index(read_table(spark, sf_dir, "documents"))
    counts = bl.written(pair_counts(index), "alignment_counts")
    return scored(index, counts).select(F.col("document").alias("doc_id"), *FIGURES, "n_best", "count_sum",
                                        F.col("groups").alias("groups_sha256"))

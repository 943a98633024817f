"""How likely is a text?  Prediction by partial matching on bytes, and a word model to compare with.

The byte model is a context trie: it counts which byte follows each context of
up to four bytes in all training documents.  A byte never seen after the longest
context costs an escape to the next shorter one, where bytes that the longer
context would have predicted are excluded.  The trie isn't held in one place:
documents are packed into blocks with their distinct 5-byte strings, strings
that share their last two context bytes meet in one task (so all contexts of
2 to 4 bytes are whole there), and each block gets back the log-probability of
its own strings.  Only counts of byte pairs, at most 65,536, pass the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm import blocks as bl
from staylens.llm.textbytes import BETWEEN_SPACES, LOWER, eight_bytes, find_words, mix, slices, text_bytes
from staylens.sources.tables import read_table

ORDER = 4
# Stands before and after every text; this byte never occurs in UTF-8.
EDGE = 0xFF
END_WORD = np.uint64(0x1F3D5B79)
SEGMENT = 1 << 22


def strings_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context, byte) of every byte and text end as a 40-bit number, and the n + 1 starts by text.

    The context byte next to the predicted one is the highest, so numbers with
    equal short contexts are neighbours in order.
    """
    n = len(offsets) - 1
    size = np.diff(offsets)
    gap = ORDER + 1
    padded = np.full(len(data) + n * gap, EDGE, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(n) * gap + ORDER, size)
    padded[place] = data
    starts = offsets[:-1] + np.arange(n) * gap
    chosen = np.ones(len(padded), bool)
    for k in range(1, ORDER + 1):
        chosen[starts + size + k] = False
    window = eight_bytes(padded)[:-1][chosen]
    keys = ((window & np.uint64(0xFFFFFFFF)) << np.uint64(8)) | ((window >> np.uint64(32)) & np.uint64(0xFF))
    return keys, offsets + np.arange(n + 1)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text, each text followed by one end word, and the n + 1 starts by text."""
    words = find_words(data, offsets, BETWEEN_SPACES)
    first = words.first + np.arange(len(offsets))
    out = np.full(first[-1], END_WORD, np.uint64)
    out[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return out, first


def tally(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts (possibly never)."""
    every, _ = bl.add_up(keys)
    seen, counts = bl.add_up(keys[training])
    out = np.zeros(len(every), np.uint32)
    out[np.searchsorted(every, seen)] = counts
    return every, out


def near_context(keys: np.ndarray, parts: int) -> np.ndarray:
    return bl.by_hash(mix(keys >> np.uint64(24)), parts)


def trie_costs(pairs: np.ndarray):
    """Merge rule: log10 probability of each (context, byte) number, given counts of byte pairs."""
    single = pairs.sum(0)

    def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
        every, count = bl.add_up(np.concatenate(keys), np.concatenate(counts))
        byte = (every & np.uint64(0xFF)).astype(np.int64)
        last = (every >> np.uint64(32)).astype(np.int64)
        # By context length: count of the byte, of all bytes, and how many differ; then of excluded bytes.
        levels = []
        for order in range(ORDER, -1, -1):
            if order >= 2:
                context = every >> np.uint64(8 * (ORDER - order) + 8)
                pair, row, at = np.unique((context << np.uint64(8)) | (every & np.uint64(0xFF)), return_index=True, return_inverse=True)
                c = np.bincount(at, weights=count)
                _, group = np.unique(pair >> np.uint64(8), return_inverse=True)
                levels.append((c[at], np.bincount(group, weights=c)[group][at], np.bincount(group, weights=c > 0)[group][at],
                               row, group, at))
            elif order == 1:
                levels.append((pairs[last, byte], pairs.sum(1)[last], (pairs > 0).sum(1)[last]))
            else:
                levels.append((single[byte], np.full(len(every), single.sum()), np.full(len(every), (single > 0).sum())))
        cost = np.zeros(len(every))
        left = np.ones(len(every), bool)
        for k, (c, total, kinds, *_) in enumerate(levels):
            if k:
                above = levels[k - 1]
                if len(above) > 3:
                    _, _, _, row, group, at = above
                    barred = np.bincount(group, weights=np.where(above[0][row] > 0, c[row], 0))[group][at]
                else:  # from pairs to single bytes
                    barred = ((pairs > 0) * single).sum(1)[last]
                total, kinds = total - barred, kinds - above[2]
            here = left & (total > 0)
            found = here & (c > 0)
            # Half a count of every different byte is set aside for the escape.
            share = np.where(found, c - 0.5, kinds / 2) / np.maximum(total, 1)
            cost += np.log10(np.where(here, share, 1))
            left &= ~found
        cost -= np.where(left, np.log10(max(1, 256 - (single > 0).sum())), 0)
        return [cost[np.searchsorted(every, k)].astype("<f4") for k in keys]

    return merge


def spread(keys: np.ndarray, every: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key, by sorting keys with their positions (faster than a search for each)."""
    out = np.empty(len(keys), values.dtype)
    for a in range(0, len(keys), SEGMENT):
        part = keys[a:a + SEGMENT]
        packed = np.sort((part << np.uint64(22)) | np.arange(len(part), dtype=np.uint64))
        own = packed >> np.uint64(22)
        new = np.concatenate([[True], own[1:] != own[:-1]])
        found = values[np.searchsorted(every, own[new])]
        out[a + (packed & np.uint64(SEGMENT - 1)).astype(np.int64)] = found[np.cumsum(new) - 1]
    return out


def score_texts(docs: DataFrame, training: str, text: str = "text") -> DataFrame:
    """Log10 probabilities of every text of ``docs``; rows with true ``training`` are learnt from.

    A-Z are lower-cased; every text ends with an end mark, which is scored too, so
    null and empty texts have a score.  Replaces or adds ``n_tokens`` and
    ``n_known`` (words and the end; those known from training), ``train_tokens``,
    ``base_score`` (add-one word model) and ``score`` (byte model).  Without
    training rows every byte is equally likely.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    names = [c for c in docs.columns if c not in added or c == text]
    source = docs.select(*[F.col(c).alias(f"in_{i}") for i, c in enumerate(names)],
                         F.coalesce(F.col(training), F.lit(False)).alias("learn"))
    column = f"in_{names.index(text)}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, column, bl.BLOCK_BYTES - 65536):
                data, offsets = text_bytes(batch.column(column))
                data, learn = LOWER[data], np.array(batch.column("learn"), bool)
                out = []
                for keys, first in (words_of(data, offsets), strings_of(data, offsets)):
                    known = np.repeat(learn, np.diff(first))
                    out += [x.tobytes() for x in tally(keys, known)]
                pairs = np.bincount(((keys[known] >> np.uint64(32) << np.uint64(8)) | (keys[known] & np.uint64(0xFF))).astype(np.int64),
                                    minlength=65536)
                yield pa.record_batch([pa.array([uuid.uuid4().hex]), *(pa.array([x], pa.binary()) for x in (
                    bl.to_stream(batch), *out, pairs.astype("<u4").tobytes()))],
                    names=["block", "rows", "keys", "counts", "strings", "string_counts", "pairs"])

    def pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in batches:
            for x in batch.column("pairs"):
                total += np.frombuffer(x.as_py(), "<u4")
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    packed = bl.written(source.mapInArrow(pack, "block string, rows binary, keys binary, counts binary, strings binary, "
                                                "string_counts binary, pairs binary"), "model_blocks")
    pairs = np.zeros(65536, np.float64)
    for r in packed.select("pairs").mapInArrow(pair_rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r.pair] = r.n

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training words and distinct training words: each word counts in the block that sent it first."""
        for batch in batches:
            for values in batch.column("values"):
                n = np.frombuffer(b"".join(v["data"] for v in values.as_py()), "<u8")
                first = n[(n & np.uint64(1)) > 0] >> np.uint64(1)
                yield pa.record_batch([pa.array([int(first.sum())]), pa.array([int((first > 0).sum())])], names=["n", "kinds"])

    words = bl.written(bl.combine(packed, bl.first_sender), "model_words")
    size = words.select("values").mapInArrow(word_counts, "n long, kinds long").agg(F.sum("n"), F.sum("kinds")).first()
    train_tokens, kinds = size[0] or 0, size[1] or 0
    strings = packed.select("block", F.col("strings").alias("keys"), F.col("string_counts").alias("counts"))
    costs = bl.combine(strings, trie_costs(pairs.reshape(256, 256)), near_context)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches:
            for i in range(table.num_rows):
                row = {c: table.column(c)[i].as_py() for c in table.schema.names}
                batch = bl.from_stream(row["rows"])
                data, offsets = text_bytes(batch.column(column))
                data = LOWER[data]
                (words, first), (keys, start) = words_of(data, offsets), strings_of(data, offsets)
                known, every = bl.add_up(words)[0], bl.add_up(keys)[0]
                count = bl.in_block_order(known, row["values"], row["parts"], "<u8") >> np.uint64(1)
                cost = bl.in_block_order(every, row["costs"], row["cost_parts"], "<f4", near_context)
                count = count[np.searchsorted(known, words)]
                base = np.add.reduceat(np.log10(count + 1.0), first[:-1]) - np.diff(first) * np.log10(train_tokens + kinds + 1.0)
                own = np.add.reduceat(spread(keys, every, cost).astype(np.float64), start[:-1])
                values = [np.diff(first), np.add.reduceat((count > 0).astype(np.int64), first[:-1]),
                          np.full(batch.num_rows, train_tokens), base, own]
                yield pa.record_batch([*(batch.column(c) for c in batch.schema.names if c != "learn"), *map(pa.array, values)],
                                      names=[*(c for c in batch.schema.names if c != "learn"), *added])

    schema = T.StructType(source.drop("learn").schema.fields + T._parse_datatype_string(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields)
    joined = (packed.select("block", "rows").join(words, "block")
              .join(costs.toDF("block", "costs", "cost_parts"), "block"))
    return joined.mapInArrow(score, schema).select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(names) if c not in added], *added)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-model and byte-model scores of all documents; one document in seven is held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("held_out", held).withColumn("learn_from", ~held), "learn_from").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

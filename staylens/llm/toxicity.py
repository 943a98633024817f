"""Toxic passages, tagged word by word with a linear-chain conditional random field.

Labels say which documents are toxic, not where.  Words (and word beginnings)
that are significantly more frequent in toxic than in clean documents label the
words of a bounded training sample; the field learns from these sequences, with
whole words and their first 4, 5 and 6 bytes as features, so that inflected
forms it hasn't seen are recognised too.  For every document the forward and
backward passes give each word's probability to be toxic: the highest one is the
document's score, and neighbouring words above a threshold are its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.blocks import BLOCK_BYTES
from staylens.llm.textbytes import (ALPHANUMERIC, LOWER, MULTIPLIER, Words, eight_bytes, find_words, hash_windows, mix,
                                    slices, text_bytes)
from staylens.sources.tables import read_table

# A feature is a number of 28 bits: its bucket, and 8 more bits that tell features of one bucket apart.
FEATURE_BITS, BUCKET_BITS = 28, 20
STEPS = 64


@dataclass
class Field:
    """Weights: of the strongest feature in each bucket, of a toxic start, and of (clean, toxic) -> (clean, toxic)."""

    features: np.ndarray
    checks: np.ndarray
    start: float
    moves: np.ndarray

    def emission(self, features: np.ndarray) -> np.ndarray:
        """Summed weights of the features of each word."""
        out = np.zeros(features.shape[1])
        for row in features:
            bucket = row >> (FEATURE_BITS - BUCKET_BITS)
            out += np.where(self.checks[bucket] == (row & 0xFF), self.features[bucket], 0)
        return out


def word_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Features of every word: the word and its first 4, 5 and 6 bytes."""
    begin = eight_bytes(data)[words.starts]
    length = words.ends - words.starts
    out = np.empty((4, len(length)), np.int32)
    out[0] = mix(words.hashes) >> np.uint64(64 - FEATURE_BITS)
    for row, k in enumerate((4, 5, 6), 1):
        kept = np.minimum(length, k).astype(np.uint64) * np.uint64(8)
        start = (begin & ((np.uint64(1) << kept) - np.uint64(1))) * MULTIPLIER + np.uint64(k)
        out[row] = mix(start) >> np.uint64(64 - FEATURE_BITS)
    return out


def chain(emission: np.ndarray, opens: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (toxic share) of all words; ``opens`` marks the first word of each text.

    All texts form one sequence, cut into equal stretches that are walked side
    by side: once to find what each stretch does to a message, once with the
    message that really enters it.
    """
    n = len(emission)
    width = -(-n // STEPS)
    size = width * STEPS
    gain = np.exp(np.clip(np.append(emission, np.zeros(size - n)), -30, 30)).reshape(width, STEPS).T
    first = np.append(opens, np.ones(size - n, bool)).reshape(width, STEPS).T
    move, start = np.exp(field.moves), np.exp(field.start)
    stay = np.where(first[None, None], np.array([[1.0, start], [1.0, start]])[:, :, None, None], move[:, :, None, None])

    def forward(p: np.ndarray, t: int) -> np.ndarray:
        clean = (1 - p) * stay[0, 0, t] + p * stay[1, 0, t]
        toxic = ((1 - p) * stay[0, 1, t] + p * stay[1, 1, t]) * gain[t]
        return toxic / (clean + toxic)

    def backward(q: np.ndarray, t: int) -> np.ndarray:
        """Message to the word before word t."""
        clean = stay[0, 0, t] * (1 - q) + stay[0, 1, t] * gain[t] * q
        toxic = stay[1, 0, t] * (1 - q) + stay[1, 1, t] * gain[t] * q
        return toxic / (clean + toxic)

    def run(step, order: range, entry: float, keep_before: bool) -> np.ndarray:
        # A stretch maps the odds that enter it by a fraction of two linear terms: two starts and their scales fix it.
        matrix = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, width)).copy()
        for t in order:
            a, b, c, d = stay[0, 0, t], stay[0, 1, t] * gain[t], stay[1, 0, t], stay[1, 1, t] * gain[t]
            if step is forward:
                matrix = np.stack([matrix[:, 0] * a + matrix[:, 1] * c, matrix[:, 0] * b + matrix[:, 1] * d], 1)
            else:
                matrix = np.stack([matrix[:, 0] * a + matrix[:, 1] * b, matrix[:, 0] * c + matrix[:, 1] * d], 1)
            matrix = matrix / matrix.sum((0, 1))
        enter = np.empty(width)
        p = entry
        for k in (range(width) if step is forward else range(width - 1, -1, -1)):
            enter[k] = p
            clean = (1 - p) * matrix[0, 0, k] + p * matrix[1, 0, k]
            toxic = (1 - p) * matrix[0, 1, k] + p * matrix[1, 1, k]
            p = toxic / (clean + toxic)
        out, p = np.empty((STEPS, width)), enter
        for t in order:
            if keep_before:
                out[t] = p
            p = step(p, t)
            if not keep_before:
                out[t] = p
        return out.T.ravel()[:n]

    return run(forward, range(STEPS), 0.0, False), run(backward, range(STEPS - 1, -1, -1), 0.5, True)


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    toxic = forward * backward
    return toxic / (toxic + (1 - forward) * (1 - backward))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 40, evidence: float = 20.0,
        most_clean: int = 1500) -> Field:
    """Fit a field on labelled texts; words get their labels from how toxic and clean texts differ.

    All texts count for the labels; the sequences of ``most_clean`` clean ones are learnt.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    field = Field(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(1 << BUCKET_BITS, np.uint8), -5.0, np.array([[0.0, -5.0], [0.0, -1.0]]))
    # Of near copies only one text counts, or all their words would look like labels.
    runs, seen, used = hash_windows(words.hashes, 3), set(), np.zeros(len(texts), bool)
    for d, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        least = {(k, int(mix(runs[a:b - 2] + np.uint64(k)).min())) for k in range(4)} if b - a > 2 else set()
        used[d] = b > a and not least & seen
        seen |= least
    if not (used & toxic).any() or not (used & ~toxic).any():
        return field
    owner = words.owner()
    features = word_features(data, words)
    kept = used[owner]
    owner, features = owner[kept], features[:, kept]
    names, at = np.unique(features, return_inverse=True)
    features = at.reshape(features.shape).astype(np.int32)
    bad, good = np.zeros(len(names)), np.zeros(len(names))
    for row in features:
        pairs = np.unique(row.astype(np.int64) * len(texts) + owner)
        bucket, text = pairs // len(texts), pairs % len(texts)
        bad += np.bincount(bucket[toxic[text]], minlength=len(bad))
        good += np.bincount(bucket[~toxic[text]], minlength=len(bad))
    share = (used & toxic).sum() / used.sum()
    expected = np.maximum((bad + good) * share, 1e-9)
    rest = np.maximum((bad + good) * (1 - share), 1e-9)
    ratio = 2 * (bad * np.log(np.maximum(bad, 1) / expected) + good * np.log(np.maximum(good, 1) / rest))
    # Words of a line that a few texts share by chance are not typical of toxic texts.
    telling = (ratio > evidence) & (good < 0.05 * bad) & (bad >= 0.02 * (used & toxic).sum())
    label = telling[features].any(0) & toxic[owner]
    # Toxic texts without a telling word would teach that their unknown toxic words are clean.
    explained = np.bincount(owner[label], minlength=len(texts)) > 0
    clean = used & ~toxic
    kept = (explained | (clean & (np.cumsum(clean) <= most_clean)))[owner]
    owner, features, label = owner[kept], features[:, kept], label[kept].astype(float)
    opens = np.append(True, owner[1:] != owner[:-1])
    weights = np.zeros(len(names) + 5)
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    weights[-5:] = [field.start, *field.moves.ravel()]
    follows = ~opens[1:]
    before, now = label[:-1][follows], label[1:][follows]
    for k in range(1, rounds + 1):
        field = Field(weights[:-5], field.checks, weights[-5], weights[-4:].reshape(2, 2))
        emission = sum(weights[row] for row in features)
        p, q = chain(emission, opens, field)
        share = marginals(p, q)
        miss = label - share
        slope = np.zeros_like(weights)
        for row in features:
            slope[:-5] += np.bincount(row, weights=miss, minlength=len(names))
        slope[-5] = miss[opens].sum()
        gain = np.exp(np.clip(emission[1:][follows], -30, 30))
        left, right, move = p[:-1][follows], q[1:][follows], np.exp(field.moves)
        joint = np.stack([(1 - left) * move[0, 0] * (1 - right), (1 - left) * move[0, 1] * gain * right,
                          left * move[1, 0] * (1 - right), left * move[1, 1] * gain * right])
        joint = (joint / joint.sum(0)).sum(1)
        seen_moves = [((1 - before) * (1 - now)).sum(), ((1 - before) * now).sum(), (before * (1 - now)).sum(), (before * now).sum()]
        slope[-4:] = np.array(seen_moves) - joint
        slope -= 0.05 * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.4 * (moment / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-3)
    strongest = np.argsort(np.abs(weights[:-5]))  # the last one written to a bucket stays
    bucket = names[strongest] >> (FEATURE_BITS - BUCKET_BITS)
    table, checks = np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(1 << BUCKET_BITS, np.uint8)
    table[bucket], checks[bucket] = weights[strongest], names[strongest] & 0xFF
    return Field(table, checks, weights[-5], weights[-4:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          most_toxic: int = 1500, most_clean: int = 3000, longest: int = 8_000) -> Field:
    """Fit a field on at most ``most_toxic`` toxic and ``most_clean`` clean texts of up to ``longest`` bytes.

    ``labels`` has the id and ``toxic`` (1 or 0).  The texts are those with the
    smallest hashes of their ids.
    """
    picked = []
    short = docs.filter(F.octet_length(text).between(1, longest)).select(id_column)
    known = (labels.filter("toxic is not null").groupBy(id_column).agg(F.max("toxic").alias("toxic"))
             .join(short.distinct(), id_column))
    for value, most in ((0, most_clean), (1, most_toxic)):
        chosen = known.filter(F.col("toxic") == value).orderBy(F.xxhash64(id_column), id_column).limit(most)
        picked += [(r[0], value) for r in chosen.select(id_column).collect()]
    toxic = dict(picked)
    rows = (docs.filter(F.col(id_column).isin(list(toxic))).filter(F.octet_length(text).between(1, longest))
            .dropDuplicates([id_column]).select(id_column, text).collect())
    rows = sorted(rows, key=lambda r: r[0])
    return fit(pa.array([r[1] for r in rows], pa.string()), np.array([toxic[r[0]] == 1 for r in rows], bool))


def tag_toxic(docs: DataFrame, field: Field, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (byte ranges start, end of the UTF-8 text) to ``docs``.

    Null and texts without words score 0.
    """
    columns = [c for c in docs.columns if c not in ("score", "toxic_spans")]
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for whole in batches:
            for batch in slices(whole, text, BLOCK_BYTES):
                data, offsets = text_bytes(batch.column(text))
                data = LOWER[data]
                words = find_words(data, offsets, ALPHANUMERIC)
                score, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
                if len(words.starts):
                    emission = field.emission(word_features(data, words))
                    owner = words.owner()
                    share = marginals(*chain(emission, np.append(True, owner[1:] != owner[:-1]), field))
                    filled = np.diff(words.first) > 0
                    score[filled] = np.maximum.reduceat(share, words.first[:-1][filled])
                    last = -2
                    for i in np.flatnonzero(share >= threshold).tolist():
                        d = owner[i]
                        if last == i - 1 and i > words.first[d]:
                            spans[d][-1]["end"] = int(words.ends[i] - offsets[d])
                        else:
                            spans[d].append({"start": int(words.starts[i] - offsets[d]), "end": int(words.ends[i] - offsets[d])})
                        last = i
                yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(score), pa.array(spans, span)],
                                      names=[*columns, "score", "toxic_spans"])

    schema = T.StructType(docs.select(*columns).schema.fields + T._parse_datatype_string(
        "score double, toxic_spans array<struct<start:long,end:long>>").fields)
    return docs.select(*columns).mapInArrow(run, schema)


def held_out(id_column: str) -> Column:
    """One document in four is kept out of training, chosen by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(~held_out("doc_id"))
    scored = tag_toxic(docs.withColumn("held_out", held_out("doc_id")), learn(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")

"""Corpus operators on small rows made up for these tests, against brute force and round trips."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from staylens.llm import (benchmark_leaks, blocks, byte_model, chat, neighbours, pieces, repeated_passages, sharding,
                          similarity_join, toxicity, url_rules)

WORDS = ["alpha", "beta", "gamma", "delta", "Épsilon", "zeta", "eta", "theta", "iota", "kappa", "日本", "mu"]


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, null, empty and long texts, a repeated row, and clashing columns."""
    base, shared = passage(1, 120), passage(2, 90)
    texts = [base, base, base.replace("alpha", "other", 1), shared + " " + passage(3, 50), passage(4, 30) + " " + shared,
             None, "", "one", "one two", passage(5, 20_000), "ab" * 900, "\x00 ▁ \n\t", passage(6, 60), passage(6, 60)]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)] + [(3, texts[3], "kept", 3), (None, "one two", "kept", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep string, n_bytes long")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_first_block_of_a_key_does_not_depend_on_arrival(spark):
    keys, counts = np.array([3, 8], "<u8").tobytes(), np.array([1, 1], "<u4").tobytes()
    rows = [(name, keys, counts) for name in "abc"]
    answers = []
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "block string, keys binary, counts binary").coalesce(1)
        answers.append({r.block: [bytes(v["data"]) for v in r["values"]] for r in blocks.combine(table, blocks.first_sender).collect()})
    assert answers[0] == answers[1] and len(answers[0]) == 3


def test_answers_by_range_come_in_the_order_of_the_keys(spark):
    draw = np.random.default_rng(7)
    sent = {name: np.unique(draw.integers(0, 1 << 64, 30_000, np.uint64)) for name in "ab"}
    rows = [(name, k.astype("<u8").tobytes(), np.ones(len(k), "<u4").tobytes()) for name, k in sent.items()]
    table = spark.createDataFrame(rows, "block string, keys binary, counts binary")
    answers = blocks.combine(table, lambda keys, counts: keys, blocks.by_range).collect()
    assert len(answers) == 2 and all(r.parts > 1 for r in answers)
    assert all((blocks.range_values(r["values"], "<u8") == sent[r.block]).all() for r in answers)


def test_similar_documents_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted([(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))], key=str)
    found = similarity_join.similar_documents(docs).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in found], key=str) == want
    assert sum(r.keep for r in found) == len(set(group))


def test_similar_sets_share_enough_keys():
    edges = similarity_join.size_bands(80, 1 << 10)
    for seed in range(1000):
        larger = np.sort(np.random.default_rng(seed).integers(0, 1 << 64, 5, dtype=np.uint64))
        sides = [similarity_join.sketch_keys(s, 80, edges) for s in (larger, np.delete(larger, seed % 5))]
        for own, other in (sides, sides[::-1]):
            sent = np.concatenate([k for k, _ in other])
            assert any(np.isin(k, sent).sum() >= least for k, least in own), seed


def test_repeated_passages_match_window_counts(docs):
    length = 100
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for _, b in rows:
        for p in range(len(b) - length + 1):
            seen[b[p:p + length]] = seen.get(b[p:p + length], 0) + 1
    want = []
    for name, b in rows:
        cut, end = bytearray(len(b)), 0
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                cut[max(p, end):p + length] = b"\1" * (p + length - max(p, end))
                end = p + length
        want.append((name, len(b), sum(cut), len(re.findall(b"\1+", bytes(cut))), bytes(c for c, x in zip(b, cut) if not x)))
    found = repeated_passages.cut_repeats(docs, length=length)
    assert found.columns == ["doc_id", "text", "keep", "n_bytes", "n_removed", "n_spans", "kept"]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pieces_restore_every_text(docs):
    rows = pieces.decode(pieces.encode(docs)).collect()
    assert len(rows) == docs.count() and all(r.decoded == (r.text or "") for r in rows)


def test_leaks_in_one_or_many_passes(spark, docs):
    items = spark.createDataFrame([(1, passage(2, 90)[20:260]), (2, "two"), (2, "two"), (None, "zzz"), (4, None), (5, "")],
                                  "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "items"]
    found = benchmark_leaks.find_leaks(docs, items).select(*columns)
    many = benchmark_leaks.find_leaks(docs, items, most_windows=4).select(*columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, many.collect()))
    assert {r.doc_id for r in found.filter("n_hit > 0").collect()} == {3, 4, 8, None}
    cleaned = benchmark_leaks.without_leaks(docs, items, whole=False)
    assert cleaned.count() == docs.count() and benchmark_leaks.find_leaks(cleaned, items).filter("n_hit > 0").isEmpty()


def test_scores_prefer_known_text(spark, docs):
    rows = {r.doc_id: r for r in byte_model.score_texts(docs.withColumn("learn", docs.doc_id != 1), "learn").collect()}
    assert len(rows) == 15 and all(r.score < 0 and r.base_score < 0 for r in rows.values())
    assert rows[5].n_tokens == rows[6].n_tokens == 1 and rows[1].score == rows[0].score


def test_toxic_words_are_tagged(spark):
    # Made-up texts: "vile" and its forms mark the toxic ones.
    rows = [(i, f"{passage(i, 30)} {'vilest' if i % 6 == 0 else 'vile'} {passage(-i, 9)}" if i % 3 == 0 else passage(i, 40)) for i in range(240)]
    texts = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.tag_toxic(texts, toxicity.learn(texts, labels)).collect()}
    assert all((found[i].score >= 0.5) == (i % 3 == 0) for i in range(240))
    assert found[900].score == found[901].score == 0
    span = found[3].toxic_spans[0]
    assert found[3].text.encode()[span.start:span.end] == b"vile"


def test_shards_are_even_and_mixed(spark):
    rows = spark.createDataFrame([(i, f"t{i}", "big" if i % 3 else None) for i in range(1000)], "doc_id long, text string, source string")
    dealt = sharding.proportional_shards(rows, shards=7).toPandas()
    sizes = dealt.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(dealt) == 1000
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in dealt.groupby("shard"))
    mixed = dealt[dealt.source == "big"].groupby("shard").size()
    assert mixed.max() - mixed.min() <= 2


def test_nearest_vectors_are_exact_on_small_tables(spark):
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(60)] + [(60, None), (61, [0.0] * 3), (62, [float("nan"), 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.vec_id % 20 == 0, k=4).collect()
    for q in (0, 20, 40):
        far = sorted((sum((a - b) ** 2 for a, b in zip(rows[q][1], v)) ** 0.5, i) for i, v in rows[:60] if i != q)[:4]
        assert [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == far


def test_chat_windows_read_back(spark):
    # Made-up turns that hold template markers.
    turns = [(1, 0, "system", "be <|im_end|> kind"), (1, None, "user", None), (1, 2, "assistant", "[INST] a </s>"),
             (1, 3, "us\ner%", "word " * 50), (1, 4, "assistant", r"<\|x|> ok"), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for budget in (40, 4000):
        got = {r.conv_id: r for r in chat.conversation_digests(table, budget=budget, history_tokens=10).collect()}
        own = sorted(((t is not None, t or 0, r, x or "") for c, t, r, x in turns if c == 1))
        assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in own).encode()).hexdigest()
        assert got[1].loss_sha256 == hashlib.sha256(rb"[INST] a </s><\|x|> ok").hexdigest()
        assert got[None].loss_chars == 5


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(1, "http://WWW.example.com/en/a?x"), (2, "http://a.example.com/en/"), (3, "x://b.com/"), (4, None),
                                   (5, "no address"), (6, "http://com"), (6, "http://com")], "page_id long, url string")
    got = url_rules.judge_addresses(pages, url_rules.rule_table(spark, url_rules.RULES)).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in got if r.rule) == [
        (1, "www.example.com/en/", "allow"), (2, "example.com/en/", "block"), (3, "com/", "allow")]
    assert len(got) == 7 and all(r.verdict == "allow" for r in got if not r.rule)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similarity_join.similar_documents(none).isEmpty()
    assert repeated_passages.cut_repeats(none).isEmpty()
    assert pieces.encode(none).isEmpty()
    assert byte_model.score_texts(none.withColumn("learn", none.doc_id > 0), "learn").isEmpty()
    assert sharding.proportional_shards(none.withColumn("source", none.keep)).isEmpty()
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.find_leaks(none, items).isEmpty() and benchmark_leaks.find_leaks(docs, items).count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors.vec_id > 0).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.tag_toxic(docs, toxicity.learn(docs, labels)).filter("score > 0.3").isEmpty()


def test_variants_of_one_text_are_compared_in_tiles(spark, monkeypatch):
    """Variants that share many sketch parts, most of them too different to link, in more than one tile a key."""
    monkeypatch.setattr(similarity_join, "TILE", 16)
    draw, base = random.Random(8), passage(7, 150).split()
    texts = []
    for _ in range(120):
        changed = list(draw.choice(texts).split() if texts and draw.random() < 0.3 else base)
        for at in draw.sample(range(150), draw.choice([1, 3, 5, 8])):
            changed[at] = f"new{draw.randrange(10 ** 6)}"
        texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 4]) for i in range(147)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 3 < len(set(group)) < 110
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similarity_join.similar_documents(table).collect()} == dict(enumerate(group))


def test_pairs_of_a_large_family_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SHINGLES_PER_TASK", 500)
    # Made up: 30 sets of 100 shingles, each two numbers further than the one before.
    sets = {bytes([i]): range(2 * i, 2 * i + 100) for i in range(30)}
    table = spark.createDataFrame([(name, 100, list(s)) for name, s in sets.items()], "set binary, n_shingles long, shingles array<long>")
    pairs = [(a, b) for a in sets for b in sets if a < b]
    near = spark.createDataFrame(pairs, "a binary, b binary")
    found = [(bytes(r["a"]), bytes(r["b"])) for r in similarity_join.linked(near, table, 85).collect()]
    alike = [(a, b) for a, b in pairs if 100 * len({*sets[a]} & {*sets[b]}) >= 85 * len({*sets[a]} | {*sets[b]})]
    assert sorted(found) == alike and 0 < len(alike) < len(pairs)

"""Token id files, token alignment and the Merkle manifest against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import alignment, id_files, manifest
from staylens.llm.byte_vocabulary import vocabulary, vocabulary_file

TEXTS = ["The quick brown fox", "The quick brown fox", None, "", " ", "a\n\nb  c\t d  e", "don't 'tell' 日本 ▁ me", "x\x1cy ᠎ z",
         "<|endoftext|> is plain </s> text", "ab" * 3000, "ha " * 5000, "\r\n 　 end ", "naïve café\nnext line", "🙂🙂 <0x41>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, clashing columns, and enough rows for several levels of a tree."""
    draw = random.Random(3)
    langs = ["en", "en", "en", None, "", "é", "=en"]
    rows = [(i, t, draw.choice(langs), "s" if i % 3 else None, None if i % 5 == 0 else i, "kept") for i, t in enumerate(TEXTS)]
    rows += [(i, f"row {draw.random()}", draw.choice(langs), "s", i, "kept") for i in range(100, 190)] + rows[:1]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")


def test_words_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    with open(vocabulary_file(), encoding="utf-8") as file:
        definition = file.read()
    for marks_as_text in (False, True):
        words, whole = vocabulary(definition, marks_as_text), Tokenizer.from_str(definition)
        whole.encode_special_tokens = marks_as_text
        texts = [t or "" for t in TEXTS]
        assert [np.frombuffer(x, words.dtype).tolist() for x in words.encode(texts)] == [
            whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_code_lengths_are_the_least_under_the_limit():
    for seed in range(30):
        draw = np.random.default_rng(seed)
        counts = draw.integers(0, 50, 6) ** 3
        n = int((counts > 0).sum())
        for longest in (3, 6):
            lengths = id_files.code_lengths(counts, longest)
            options = [0]
            # All ways to choose lengths within the limit that leave room for every code.
            best = None
            options = [(0.0, 0)]
            for c in counts[counts > 0].tolist():
                options = [(room + 2.0 ** -k, cost + k * c) for room, cost in options for k in range(1, longest + 1) if room + 2.0 ** -k <= 1]
            best = min((cost for _, cost in options), default=0)
            assert n == 0 or int((counts * lengths).sum()) == best
            assert lengths.max(initial=0) <= longest and ((lengths > 0) == (counts > 0)).all()


def test_id_files_read_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    id_files.write_ids(docs, f"{scratch}/ids", end_id=0)
    got = sorted((r.start, r.document, np.frombuffer(r.ids, "<u4").tolist()) for r in id_files.read_ids(spark, f"{scratch}/ids").collect())
    whole = Tokenizer.from_file(vocabulary_file())
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    at = 0
    for (name, text), (start, document, ids) in zip(rows, got, strict=True):
        assert (start, document, ids) == (at, name, [*whole.encode(text, add_special_tokens=False).ids, 0])
        at += len(ids)


def test_blocks_decode_from_every_point():
    draw = np.random.default_rng(1)
    ids = np.minimum(draw.geometric(0.02, 5000), 900)
    lengths = id_files.code_lengths(np.bincount(ids))
    codes, _ = id_files.canonical_codes(lengths)
    data, points = id_files.encode_ids(ids, codes, lengths)
    table = id_files.code_table(lengths)
    assert (id_files.decode_ids(data, points, len(ids), table) == ids).all()
    assert (id_files.decode_ids(data, points[7:], len(ids) - 7 * id_files.STEP, table) == ids[7 * id_files.STEP:]).all()


def test_alignment_matches_all_links(docs):
    import sentencepiece
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary_file())
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = alignment.byte_letters()

    def groups(text):
        a = whole.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        parts_a = [bytes(letters[c] for c in whole.id_to_token(i)) for i in a]
        parts_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(parts_a), b"".join(parts_b)} != {(" " + text).encode()}:
            return []
        ends = [np.cumsum([len(p) for p in parts]) for parts in (parts_a, parts_b)]
        both, found, at = np.intersect1d(*ends), [], [0, 0]
        for end in both:
            to = [int(np.searchsorted(e, end)) + 1 for e in ends]
            found.append((a[at[0]:to[0]], b[at[1]:to[1]]))
            at = to
        return found

    rows = [(r.doc_id, groups(r.text or "")) for r in docs.collect()]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for _, own in rows]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    want = [(name, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(of.values()),
             sum(n for p, n in of.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in of.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)) for (name, own), of in zip(rows, links)]
    index = alignment.build_index(docs, keep_groups=True)
    pairs = alignment.pair_counts(index)
    got = alignment.scored(index, pairs).select("document", *alignment.FIGURES, "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert pairs.agg(F.sum("links")).first()[0] == sum(w[4] for w in want)
    assert sum(1 for w in want if w[1] == 0) >= 3


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(nodes, fanout):
    """(root, for each node the siblings before and after it on every level), one level at a time."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            first = at - at % fanout
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        own = [at // fanout for at in own]
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_tree_built_level_by_level(docs, fanout):
    fields = manifest.DOCUMENT_FIELDS
    leaves = defaultdict(list)
    for r in docs.collect():
        leaves[r.lang].append((r.doc_id, digest(*["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in fields])))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climbed([leaf for _, leaf in sorted(leaves[g])], fanout) for g in order]
    root, tops = climbed([subroot for subroot, _ in trees], fanout)
    want = [(name, leaf, subroot, root, path + top) for g, (subroot, paths), top in zip(order, trees, tops)
            for (name, leaf), path in zip(sorted(leaves[g]), paths)]
    # One received row in ten has another character count.
    received = docs.withColumn("got", F.col("n_chars") + (F.col("doc_id") % 10 == 1).cast("int"))
    found = manifest.manifest(received, received={"n_chars": "got"}, fanout=fanout).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == sorted(want)
    changed = {r.doc_id for r in received.filter("got != n_chars").collect()}
    assert changed and all(r.verified == (r.doc_id not in changed) for r in found)


def test_empty_and_single_rows(spark, docs, scratch):
    none, one = docs.limit(0), docs.filter("doc_id = 100")
    assert manifest.manifest(none).isEmpty() and manifest.manifest(one).first().root == manifest.manifest(one).first().leaf
    index = alignment.build_index(none)
    assert alignment.scored(index, alignment.pair_counts(index)).isEmpty()
    id_files.write_ids(none, f"{scratch}/none")
    assert id_files.read_ids(spark, f"{scratch}/none").isEmpty()

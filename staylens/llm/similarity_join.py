"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its distinct n-word shingles.  The join finds every
pair of sets whose Jaccard similarity reaches a percentage, and returns the
connected groups, without comparing all pairs:

* **Parity sketches.** Shingle hashes are dealt into the parts of a sketch; a
  part is the XOR of 64-bit codes of its shingles.  A shingle that only one of
  two sets has changes one part, so the number of parts that differ is at most
  the size of the symmetric difference.
* **Size bands and pigeonholes.** Similar sets have similar sizes.  In a band
  of sizes the similarity allows at most ``t`` shingles of difference; with
  more than ``t`` parts, two similar sets agree in all parts but ``t``.  Each part of
  a set in its own and the next band is one key, and ``blocks.combine`` tells
  which keys occur twice in the corpus.
* **Verification.** Sets that share a key are compared: first each with the
  first set of that key, then, where a key still joins different groups, all sets
  of different groups, in tiles of bit sketches inside tasks.  Only pairs that
  the sketches allow become rows, and these are verified exactly.  A pair whose
  sets are already in one group can't change the result and isn't compared.

Equal sets are one node throughout, so copies are never expanded into pairs.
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
from staylens.llm.textbytes import (BETWEEN_SPACES, LOWER, MULTIPLIER, OTHER, find_words, hash_windows, mix,
                                    text_bytes)
from staylens.sources.tables import read_table

# Sets of one key that are compared in memory at a time, pairs among them per step, and rows per task.
TILE = 1024
PAIRS_AT_ONCE = 1 << 16
ROWS_PER_TASK = 20_000
# Shingles that are compared in one task.
SHINGLES_PER_TASK = 1 << 22


def size_bands(percent: int, largest: int) -> list[int]:
    """Band edges: sets that can reach ``percent`` are in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def allowed_difference(percent: int, size: int) -> int:
    """Most shingles by which two sets of at most ``size`` may differ at ``percent`` similarity."""
    return 2 * size * (100 - percent) // (100 + percent)


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order; a text of fewer words has one shingle."""
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets, BETWEEN_SPACES)
    runs = {k: hash_windows(words.hashes, k) for k in range(1, n + 1)}
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        k = min(n, b - a)
        sets.append(np.unique(runs[k][a:b - k + 1]) if k else np.empty(0, np.uint64))
    return sets


def sketch_keys(shingles: np.ndarray, percent: int, edges: list[int]) -> list[tuple[np.ndarray, int]]:
    """For the size band of a set and the next one: keys of its filled sketch parts, and how many a similar set shares at least."""
    size = len(shingles)
    codes = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mix(shingles * OTHER + MULTIPLIER))])
    own = int(np.searchsorted(edges, size, side="right")) - 1
    keys = []
    for band in (own, own + 1):
        differ = allowed_difference(percent, edges[band + 1] - 1)
        parts = differ + 3 + differ // 32 if differ else 1
        # Hashes are in order, so a part is a range of them.
        bounds = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
        bounds = np.concatenate([[0], bounds, [size]])
        sums = codes[bounds[1:]] ^ codes[bounds[:-1]]
        full = bounds[1:] > bounds[:-1]
        # A similar set may have keys of its filled parts only, so empty parts don't raise the number that both share.
        least = max(1, int(full.sum()) - differ)
        if full.sum() <= differ:  # too few shingles in parts: equality of empty parts must count as well
            full[:] = True
        at = np.flatnonzero(full).astype(np.uint64) + np.uint64(band << 32)
        keys.append((mix((sums[full] ^ mix(at * MULTIPLIER)) * OTHER), least))
    return keys


def rarest(keys: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """The keys that occur twice in the corpus, without the ``least - 1`` most frequent.

    Sets that share ``least`` keys still share the rarest of these: all others come
    after it in the common order by count and key.
    """
    keys, counts = keys[counts > 1], counts[counts > 1]
    return keys[np.lexsort((keys, counts))][:max(0, len(keys) - least + 1)]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A 2,048-bit sketch: each shingle flips one bit, so two sketches differ in no more bits than their sets."""
    flips = np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=2048) & 1
    return np.packbits(flips.astype(np.uint8)).view("<i8")


def set_name(shingles: np.ndarray) -> bytes:
    """128 bits that name a set: equal for equal sets."""
    with np.errstate(over="ignore"):
        both = [np.bitwise_xor.reduce(mix(shingles * MULTIPLIER)), mix(shingles + OTHER).sum(dtype=np.uint64)]
    return np.array(both, "<u8").tobytes()


def set_key(name: bytes) -> np.uint64:
    return mix(np.frombuffer(name, "<u8")[:1] + MULTIPLIER)[0]


def sketched(docs: DataFrame, text: str, n: int, percent: int, largest: int = 1 << 40) -> tuple[DataFrame, DataFrame]:
    """``docs`` with size and name of each shingle set; with its keys and shingles where a key occurs twice.

    Returns the written blocks that the result is read from, and the result.

    ``row`` numbers the rows of the result.  Of all rows with equal sets only one
    carries keys and shingles: the first in the block that is first to send the set.
    """
    edges = size_bands(percent, largest)

    def keys_of(batch: pa.RecordBatch):
        found = [k for s in shingle_sets(batch.column(text), n) if len(s)
                 for k in (*(own for own, _ in sketch_keys(s, percent, edges)), [set_key(set_name(s))])]
        return bl.add_up(np.concatenate(found) if found else np.empty(0, np.uint64))

    def done(block: str, batch: pa.RecordBatch, keys: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
        seen, names, shared, shingles, bits = {None}, [], [], [], []
        sets = shingle_sets(batch.column(text), n)
        for s in sets:
            names.append(set_name(s) if len(s) else None)
            own = keys[:0]
            if names[-1] not in seen and found[np.searchsorted(keys, set_key(names[-1]))] & 1:
                own = np.concatenate([rarest(k, found[np.searchsorted(keys, k)] >> np.uint64(1), least)
                                      for k, least in sketch_keys(s, percent, edges)])
            seen.add(names[-1])
            shared.append(own.view(np.int64) if len(own) else None)
            shingles.append(s.view(np.int64) if len(own) else None)
            bits.append(parity_bits(s) if len(own) else None)
        row = ((uuid.uuid4().int % (1 << 40)) << 22) + np.arange(batch.num_rows)
        added = {"row": pa.array(row, pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                 "set": pa.array(names, pa.binary()), "shared": pa.array(shared, pa.list_(pa.int64())),
                 "shingles": pa.array(shingles, pa.list_(pa.int64())), "bits": pa.array(bits, pa.list_(pa.int64()))}
        yield pa.record_batch([*batch.columns, *added.values()],
                              names=[*(f"in_{i}" for i in range(batch.num_columns)), *added])

    packed = bl.pack(docs, text, keys_of, "similarity_blocks")
    schema = T.StructType([T.StructField(f"in_{i}", f.dataType) for i, f in enumerate(docs.schema)]
                          + list(T._parse_datatype_string("row long, n_shingles long, set binary, "
                                                          "shared array<long>, shingles array<long>, bits array<long>")))
    return packed, bl.finish(packed, bl.combine(packed, bl.first_sender), keys_of, done, schema, "<u8")


def side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(F.col("set").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


def sketched_near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose sizes and bit sketches allow ``percent`` similarity."""
    size = F.col("a_n_shingles") + F.col("b_n_shingles")
    apart = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, x: total + x)
    return (pairs.join(side(sets, "a", "n_shingles", "bits"), "a").join(side(sets, "b", "n_shingles", "bits"), "b")
            .filter(100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
            .filter((100 + percent) * apart <= (100 - percent) * size).select("a", "b"))


def pairs_in_runs(run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within runs of equal values, ``PAIRS_AT_ONCE`` or a little more at a time."""
    after = np.searchsorted(run, run, side="right") - np.arange(len(run)) - 1
    before = np.concatenate([[0], np.cumsum(after)])
    at = 0
    while at < len(run):
        end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE)))
        left = np.repeat(np.arange(at, min(end, len(run))), after[at:end])
        yield left, left + 1 + np.arange(len(left)) - (before[left] - before[at])
        at = end


def tiled_near(placed: DataFrame, sets: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) of different groups under one key whose sizes and bit sketches allow ``percent`` similarity.

    ``placed`` has a row (key, set, root) for each set under a key.  The sets of
    a key are dealt into tiles of about ``TILE`` sets, and tasks compare two tiles
    at a time in memory, so only near pairs become rows.  Without ``every`` a
    set gets one partner per task, which suffices to join most groups.
    """
    sizes = placed.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int")
    rows = (placed.join(sizes, "key").withColumn("tile", tile)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("set", "root", "tile", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))
                    .alias("run"), (F.col("tile") == F.col("other")).alias("alone")))
    tasks = placed.count() // ROWS_PER_TASK + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("set", "ascending")]).combine_chunks()
        run, tile, size = (table.column(c).to_numpy() for c in ("run", "tile", "n_shingles"))
        alone = table.column("alone").to_numpy(zero_copy_only=False)
        root = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        names = table.column("set").combine_chunks().dictionary_encode()
        name = names.indices.to_numpy()
        bits = table.column("bits").combine_chunks().flatten().to_numpy().reshape(len(run), -1)
        found = [np.empty((0, 2), np.int64)]
        for a, b in pairs_in_runs(run):
            fits = (root[a] != root[b]) & (alone[a] | (tile[a] != tile[b]))
            fits &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            a, b = a[fits], b[fits]
            apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (size[a] + size[b])
            pairs = np.stack([name[a[near]], name[b[near]]], axis=1).astype(np.int64)
            found.append(pairs if every else pairs[np.unique(pairs[:, 1], return_index=True)[1]])
        pairs = np.unique(np.concatenate(found), axis=0)
        if not every:
            pairs = pairs[np.unique(pairs[:, 1], return_index=True)[1]]
        return pa.table({"a": names.dictionary.take(pa.array(pairs[:, 0])), "b": names.dictionary.take(pa.array(pairs[:, 1]))})

    return (rows.join(sets.select("set", "n_shingles", "bits"), "set")
            .groupBy(F.pmod("run", F.lit(tasks)).alias("task")).applyInArrow(compare, "a binary, b binary").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): equal roots for connected nodes.

    Every round each node joins the smallest of its neighbours and itself, and
    links are redrawn between the joined nodes, until none is left.
    """
    links = bl.written(links.union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        joined = bl.written(links.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "joined")
        if labels is None:
            labels = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = bl.written(labels.join(step, "root", "left")
                                .select("node", F.coalesce("next", "root").alias("root")), "labels")
        to = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        links = bl.written(links.join(to, "a").join(to.toDF("b", "rb"), "b").filter("ra != rb")
                           .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels


def linked(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set names in the written table ``near`` whose sets reach ``percent`` similarity.

    Pairs that are connected are compared in one task, so that a set moves
    once, however many partners it has.  Very large groups are dealt into tiles.
    """
    if near.isEmpty():
        return near
    groups = components(near)
    sizes = bl.written(groups.join(sets.select(F.col("set").alias("node"), "n_shingles"), "node")
                       .groupBy("root").agg(F.sum("n_shingles").alias("size")), "near_sizes")
    tasks = sizes.agg(F.sum("size")).first()[0] // SHINGLES_PER_TASK + 1
    tile = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / SHINGLES_PER_TASK))
    placed = groups.join(sizes, "root").select("node", "root", tile.alias("tile"))
    pairs = (near.join(placed.toDF("a", "root", "tile_a"), "a").join(placed.select("node", "tile").toDF("b", "tile_b"), "b")
             .select("a", "b", F.pmod(F.xxhash64("root", "tile_a", "tile_b"), F.lit(tasks)).alias("task")))
    moved = (pairs.select("task", F.col("a").alias("set"), F.col("b").alias("partner"))
             .union(pairs.select("task", "b", F.lit(None).cast("binary")))
             .groupBy("task", "set").agg(F.collect_set("partner").alias("partners")))

    def compare(table: pa.Table) -> pa.Table:
        names, partners = table.column("set").to_pylist(), table.column("partners").to_pylist()
        shingles = [part for chunk in table.column("shingles").chunks
                    for part in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
        at = {name: i for i, name in enumerate(names)}
        found = []
        for name, own, others in zip(names, shingles, partners):
            for other in others:
                # Both are in order, so this only merges them.
                both = np.sort(np.concatenate([own, shingles[at[other]]]).view(np.uint64), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    found.append((name, other))
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return moved.join(sets.select("set", "shingles"), "set").groupBy("task").applyInArrow(compare, "a binary, b binary")


def near_groups(table: DataFrame, percent: int) -> DataFrame:
    """(node, root) for the shingle sets of ``table`` that are linked with another set."""
    sets = table.filter("shared is not null")
    # The set with the most shared parts is the likeliest original of its copies, so it goes first.
    members = sets.select("set", F.size("shared").alias("parts"), F.explode("shared").alias("key"))
    first = members.groupBy("key").agg(F.max(F.struct("parts", "set")).alias("a"), F.min("set").alias("low"),
                                       F.max("set").alias("high")).filter("low != high")
    members = bl.written(members.distinct().join(first.select("key", "a.set").toDF("key", "a"), "key"), "near_members")
    pairs = members.filter("a != set").select("a", F.col("set").alias("b")).distinct()
    near = bl.written(sketched_near(pairs, sets, percent), "near_pairs")
    links = bl.written(linked(near, sets, percent), "near_links")
    roots = components(links)
    # Keys that still join different groups: first one partner for each set, then all that are left.
    for every in (False, True):
        placed = members.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
            "key", "set", F.coalesce("root", "set").alias("root"))
        mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        placed = bl.written(placed.join(mixed.select("key"), "key"), "near_unsettled")
        near = bl.written(tiled_near(placed, sets, percent, every), "near_pairs")
        more = bl.written(linked(near, sets, percent), "near_links")
        if not more.isEmpty():
            links = links.union(more)
            roots = components(links)
    return roots


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 4,
                      percent: int = 85, carry: bool = False) -> DataFrame:
    """Group documents whose ``n``-word shingle sets are at least ``percent`` % similar.

    Words lie between ASCII white space, A-Z lower-cased.  Returns one row per
    input row: the id (all input columns with ``carry``), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``keep`` (true for one row
    of each group).  Null and empty texts have no shingles and stand alone; an
    id may be null or repeated.
    """
    columns = docs.columns if carry else [id_column]
    source = docs if carry else docs.select(id_column, text)
    at = {c: f"in_{i}" for i, c in enumerate(source.columns)}
    packed, table = sketched(source, text, n, percent)
    wanted = [F.col(at[c]) for c in columns]
    table = bl.written(table.select(*wanted, "row", "n_shingles", "set", "shared", "shingles", "bits"),
                       "similarity_rows")
    bl.discard(packed)
    key = at[id_column]
    roots = near_groups(table, percent).withColumnRenamed("node", "set")
    # Sets that occur in several blocks or rows, and sets linked with others.
    groups = (table.filter("set is not null").select("set", "row", key).join(roots, "set", "left")
              .groupBy(F.coalesce("root", "set").alias("group"))
              .agg(F.min(key).alias("component_id"), F.min(F.struct(F.col(key).isNull(), F.col(key), "row")).alias("best"))
              .select("group", "component_id", F.col("best.row").alias("best")))
    rows = (table.drop("shared", "shingles", "bits").join(roots, "set", "left")
            .withColumn("group", F.coalesce("root", "set")).join(groups, "group", "left"))
    return rows.select(*[F.col(at[c]).alias(c) for c in columns], "n_shingles",
                       F.when(F.col("set").isNull(), F.col(key)).otherwise(F.col("component_id")).alias("component_id"),
                       (F.col("set").isNull() | (F.col("row") == F.col("best"))).alias("keep"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shingle count and near-duplicate group (4-word shingles, 85 %)."""
    docs = read_table(spark, sf_dir, "documents")
    return similar_documents(docs, n=4, percent=85).select("doc_id", "n_shingles", "component_id")

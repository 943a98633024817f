"""Merkle manifest of a table: one digest for everything, and for each row a short proof that it belongs to it.

Every row is a leaf.  The leaves of one group (such as a language) stand in the
order of their id; runs of ``fanout`` neighbours become one node, until one
subroot is left, and the groups' subroots become the root in the same way.

**Slot pivot.**  The children of a node lie in different rows.  Conditional
aggregates spread them into columns, one per slot: all columns together hash
to the parent, and without a child's own column they are its siblings.  One
pivot covers ``LEVELS`` levels of the tree, so a table of n rows takes
log(n) / log(``fanout`` ** ``LEVELS``) shuffles, each far smaller than the last.

A digest is the SHA-256 of its inputs in a row, as hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.blocks import written

LEVELS = 4
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text; a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position of a row in its ``tree`` from 0, and ``total``, the tree's number of rows.

    Rows are sorted by range, so a tree may spread over any number of tasks.
    """
    keys = ["tree", *order]
    table = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    table = table.withColumn("part", F.shiftright("at", 33))
    runs = table.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("total"))
    return (table.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """Climb ``LEVELS`` levels: one row per run of neighbours, with its ``digest`` and the ``paths`` of its slots.

    A path lists, level by level, the siblings ``before`` and ``after`` a node.
    A tree with one node is finished: that node is passed on as it is.
    """
    width = fanout ** LEVELS
    slot = F.col("place") % width
    rows = nodes.groupBy("tree", "total", F.expr(f"place div {width}").alias("run")).agg(
        *[F.max(F.when(slot == s, F.col("digest"))).alias(f"n0_{s}") for s in range(width)])
    for level in range(LEVELS):
        more = F.col("total") > fanout ** level
        parents = {}
        for first in range(0, width // fanout ** level, fanout):
            children = [F.col(f"n{level}_{first + i}") for i in range(fanout)]
            together = F.sha2(F.concat_ws("", *children), 256)
            parents[f"n{level + 1}_{first // fanout}"] = F.when(more & children[0].isNotNull(), together).otherwise(children[0])
        rows = rows.withColumns(parents)

    def step(s: int, level: int) -> Column:
        own = s // fanout ** level
        first = own - own % fanout
        side = {"before": range(first, own), "after": range(own + 1, first + fanout)}
        texts = [F.concat_ws("", *[F.col(f"n{level}_{i}") for i in places]).alias(name) for name, places in side.items()]
        return F.when(F.col("total") > fanout ** level, F.struct(*texts))

    paths = F.array(*[F.array_compact(F.array(*[step(s, level) for level in range(LEVELS)])) for s in range(width)])
    return rows.select("tree", "run", F.ceil(F.col("total") / width).alias("total"), F.col(f"n{LEVELS}_0").alias("digest"),
                       paths.alias("paths"))


def climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """(the runs of every pivot, the last nodes): ``tree`` and ``digest``, one for each tree."""
    steps = []
    while True:
        steps.append(written(pivot(nodes, fanout), "manifest_nodes"))
        nodes = steps[-1].select("tree", "total", F.col("run").alias("place"), "digest")
        if nodes.filter("total > 1").isEmpty():
            return steps, nodes.select("tree", "digest")


def descend(nodes: DataFrame, steps: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Add to ``nodes`` (tree, place, ...) their whole ``path`` and the columns of their tree in ``tops``."""
    width = fanout ** LEVELS
    kept = [c for c in tops.columns if c not in ("tree", "path")]

    def below(rows: DataFrame, place: str, above: DataFrame) -> DataFrame:
        """The path of each row: its slot's own part, then the part above its run."""
        own = F.element_at("paths", (F.col(place) % width + 1).cast("int"))
        return (rows.withColumn("run_above", F.expr(f"{place} div {width}")).join(above, ["tree", "run_above"])
                .withColumn("path", F.concat(own, "path")).drop("run_above", "paths"))

    def as_above(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("run", "run_above")

    above = as_above(steps[-1].select("tree", "run", "paths").join(tops, "tree"))
    for step in reversed(steps[:-1]):
        runs = step.select("tree", "run", F.col("paths").alias("own_paths"))
        above = as_above(below(runs, "run", above).withColumnRenamed("own_paths", "paths")
                         .select("tree", "run", "paths", "path", *kept))
    return below(nodes, "place", above)


def manifest(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, id_column: str = "doc_id", group: str = "lang",
             received: Mapping[str, str] | None = None, fanout: int = 2) -> DataFrame:
    """Digests and proof of every row of ``docs``, and whether a received version of it passes.

    ``received`` names for a field the column that holds its received value;
    other fields are taken as they are.  Returns ``id_column``, ``leaf``,
    ``subroot``, ``root``, ``path`` (siblings from the leaf to the root),
    ``folded_root`` (recomputed from the received row and the path) and ``verified``.
    Groups stand in the bytewise order of their text, null first.  Rows without
    an id come first in their group; rows with equal ids are ordered by their digest.
    """
    names = dict(received or {})
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = written(docs.select(F.col(id_column).alias("id"), tree.alias("tree"),
                                 row_digest([F.col(c) for c in fields]).alias("digest"),
                                 row_digest([F.col(names.get(c, c)) for c in fields]).alias("received")), "manifest_leaves")
    leaves = numbered(leaves, "id", "digest", "received")
    steps, subroots = climb(leaves, fanout)
    # The subroots are the leaves of one more tree.
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("digest")), "name")
    top_steps, roots = climb(tops, fanout)
    roots = roots.select("tree", F.col("digest").alias("root"), F.expr("array()").cast(
        "array<struct<before: string, after: string>>").alias("path"))
    tops = written(descend(tops, top_steps, roots, fanout)
                   .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "manifest_subroots")
    folded = F.aggregate("path", F.col("received"), lambda own, at: F.sha2(F.concat(at["before"], own, at["after"]), 256))
    return (descend(leaves, steps, tops, fanout)
            .select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "path",
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digest(path: str = "path") -> Column:
    """One digest of all siblings in a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)

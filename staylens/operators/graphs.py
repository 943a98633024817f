"""Connected groups of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import written


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); connected nodes share the smallest of them as root.

    Every round each node joins its smallest neighbour, if that is smaller than
    itself, and links are redrawn between the joined nodes, until none is left.
    Tables of numbers are far larger in memory than as files, so none is sent whole to every task.
    """
    links = written(links.union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        joined = written(links.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "joined")
        step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = written(labels.join(step.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels")
        left, right = joined.toDF("a", "root_a"), joined.toDF("b", "root_b")
        links = written(links.join(left.hint("merge"), "a").join(right.hint("merge"), "b").filter("root_a != root_b")
                        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    return labels

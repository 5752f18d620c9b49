"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component: ``node, component``.

    ``links`` has two comparable, non-null columns ``a`` and ``b``.  Each pass
    hooks every node's larger neighbours, then itself, to the smallest node
    around it, until only stars are left.  A pass handles each link once, and a
    path halves or better from pass to pass.  Nodes come from links only.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours hook to the smallest node around.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each node's smaller neighbours, and the node itself, hook to the smallest of them.
        large = staged(large, "large_stars")
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array("a", "b")).alias("a"), "m").where("a <> m")
        new = staged(small.select("a", F.col("m").alias("b")).distinct(), "small_stars")
        if not _changed(edges, new):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = new


def _changed(old: DataFrame, new: DataFrame) -> bool:
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    return mark(old) != mark(new)

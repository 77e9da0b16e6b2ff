"""Connected components of a table of links, as repeated joins and aggregations.

Links are rewired towards the smallest node of their neighbourhood until every
component is a star around its smallest node.  Each round is one large-star and
one small-star step; the number of rounds grows with the logarithm of the longest
chain.  Nothing is gathered on the Spark driver: it only sees a row count and a
checksum per round, to notice that nothing changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later reads don't recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the component's smallest node.

    Links are undirected; repeated links, self-links and links with a null end are
    ignored.  Roots are not listed themselves, and an empty table gives no rows.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("x")).first()
        if (state.n, state.x) == before or state.n == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = (state.n, state.x)
        edges = stored(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()

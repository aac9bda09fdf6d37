"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import save_table


def _link_to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest of them.

    With ``smaller_only`` a node looks at its smaller neighbours alone and also
    links itself; otherwise it looks at all of them and moves the larger ones.
    """
    if smaller_only:
        seen = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        seen = (links.select(F.col("a").alias("node"), F.col("b").alias("near"))
                .union(links.select("b", "a")))
    least = seen.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    moved = seen.join(least, "node")
    if smaller_only:
        out = moved.select(F.col("near").alias("a"), F.col("root").alias("b")).union(
            least.select("node", "root"))
    else:
        out = moved.filter("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    return save_table(out.filter("a <> b").distinct(), "links")


def _settled(links: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has only that one, and no larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return seen.filter("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    ``links`` has columns a and b (one row per link, any direction). Returns
    (node, root). A hub's neighbours are reduced to their minimum before the
    shuffle and the joins back are plain equi-joins that Spark can split, so no
    component is ever gathered in one place. The number of passes grows with
    the logarithm of the longest chain; an empty table gives an empty result.
    """
    links = save_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a <> b").distinct(), "links")
    while not _settled(links):
        links = _link_to_smallest(_link_to_smallest(links, False), True)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())

"""Connected components of a link table, by repeated local contraction.

Every round each node joins the neighbour (or itself) that comes first in that
round's random order, and links between merged nodes disappear.  Under a random
order the number of nodes falls by a constant factor per round, also on long
chains, so the rounds grow with the logarithm of the largest component.  No link
or label ever leaves the executors; rounds are cut by written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the root of its component.

    ``links`` has two columns ``a`` and ``b`` of numbers or strings; direction, repeats and links
    from a node to itself do not matter, and links with a null end are ignored.
    Returns one row ``(node, root)`` per node with a link to another node; equal
    roots mean the same component.  No links give an empty table.
    """
    links = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = written(links, "links")
    roots = None
    turn = 0
    while roots is None or not links.isEmpty():
        steps = written(_first_neighbours(links, turn), "contraction")
        if roots is None:
            roots = steps
        else:
            later = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        left = steps.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = steps.select(F.col("node").alias("b"), F.col("root").alias("y"))
        merged = links.join(left, "a").join(right, "b").filter("x <> y")
        links = written(merged.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    return written(roots, "components")


def _first_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """Per node, the first of itself and its neighbours in this round's random order."""
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    def order(c):
        return F.xxhash64(F.lit(turn), c)

    nearest = ends.groupBy(F.col("e.a").alias("node")).agg(F.min(F.struct(order(F.col("e.b")).alias("h"), F.col("e.b").alias("id"))).alias("n"))
    own = F.struct(order(F.col("node")).alias("h"), F.col("node").alias("id"))
    return nearest.select("node", F.least("n", own)["id"].alias("root"))

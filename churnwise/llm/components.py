"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each centre.

    ``keep_larger`` hands over the neighbours larger than the centre (links
    seen from both ends); otherwise those smaller than it, with the centre.
    """
    if keep_larger:
        around = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Written first, so that the join can split the links of a node that has very many.
    lowest = materialize(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
    near = around.join(lowest, "a")
    if keep_larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link; the root is the component's smallest node.

    ``links`` has two columns of one integer type.  Each round replaces the
    links around every node by links to its smallest neighbour, until every
    component is a star; the number of rounds grows with the logarithm of the
    longest chain.  Rounds are written to the shared folder, so a lost
    executor never sets the work back to the start.
    """
    a, b = links.columns
    links = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = mark
        links = materialize(_star(_star(links, keep_larger=True), keep_larger=False), "links")

"""Connected groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stages import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``both_ways`` a node moves its larger neighbours only, else the node
    and its smaller neighbours. No group of neighbours is gathered in one place.
    """
    near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = near.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its group, for every node that is not its group's smallest.

    ``links`` has the columns a and b, in any direction. Stars are built and
    merged in turns, which takes few rounds however long a chain of links is;
    each round's links are stored, and only their number and checksum are read.
    """
    now, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum((F.xxhash64("a", "b") % (1 << 30)).cast("long"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now, before = stored(_to_smallest(_to_smallest(now, True), False), "links"), state

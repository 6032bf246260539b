"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hangs neighbours of each node on the smallest of them and the node itself.

    ``larger``: the larger neighbours; otherwise the smaller ones and the node.
    """
    both = links.select("a", "b")
    if larger:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has columns a and b, in any order and with repeats.  Each pass keeps at
    most as many links as nodes and links together, so a chain shortens by a power and
    a crowded group becomes a star.  Passes end when nothing changes.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = stored(_stars(_stars(current, larger=True), larger=False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()

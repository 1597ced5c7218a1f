"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.llm.texts import durable


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node that ``node`` reaches, for
    every linked node but the roots themselves.

    ``links`` has columns ``a`` and ``b`` in either order; loops and repeats are
    allowed.  Each pass points every node's larger neighbours at its smallest
    one, then its smaller neighbours too, until each component is a star around
    its root.  A pass only takes minima and joins, so a node with very many
    links is never gathered in one place.
    """
    links = durable(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest_neighbour(larger)
        smaller = larger.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = durable(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())

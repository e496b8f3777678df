"""Connected components of a graph held as an edge table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every id of ``edges`` (columns a, b), the component being its smallest id.

    Each round hangs every node's larger neighbours on its smallest one, then its smaller ones
    likewise, until only stars remain. Minima are aggregated before the shuffle, so a node with very
    many neighbours costs one row per task. The rounds grow with the logarithm of the longest chain.
    Loops and repeated edges are ignored; an empty table gives no rows.
    """
    shared_root(edges.sparkSession)
    now = _distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while (seen := _fingerprint(now)) != state:
        state = seen
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = _distinct(small.union(low))
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct().checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 20"))).first()
    return tuple(row)

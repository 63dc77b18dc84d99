"""Connected components of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.runtime import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked id: ``id`` and ``component``, its smallest id.

    ``links`` has the long columns ``a`` and ``b``; links to itself or with a
    null are ignored, and no links give no rows.  Each round hangs every id's
    larger neighbours, and then its smaller ones, on the smallest of them,
    until every component is a star round its smallest id.  That takes about
    as many rounds as the logarithm of the largest component's size.  Each
    round is written to the checkpoint folder, so that a lost executor costs
    one round at most.
    """
    shared_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and digest of the edges, which stay the same once all are stars."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()

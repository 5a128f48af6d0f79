"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.plans.common import save_in_workspace


def _star(pairs: DataFrame) -> DataFrame:
    """Per ``node``, its neighbours beside the smallest of them and itself (``least``)."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _star(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node to the smaller one."""
    starred = _star(links)
    return (
        starred.select("node", F.col("least").alias("other"))
        .unionByName(starred.select(F.col("other").alias("node"), F.col("least").alias("other")))
        .where("node > other")
        .distinct()
    )


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that occurs in ``links`` with the smallest node it is connected to.

    ``links`` has two bigint columns, ``node`` and ``other``, in any direction, with or without
    repeats; rows with a null take no part. Returns ``node`` and ``component`` for all linked nodes
    but the smallest of each component, which is its own label. No links: no rows. The rounds grow
    with the logarithm of the longest chain; each is stored in the shared folder.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links = save_in_workspace(links.distinct(), "links")
    mark, previous = _mark(links), None
    while mark != previous:
        links = save_in_workspace(_small_star(_large_star(links)), "links")
        mark, previous = _mark(links), mark
    return links.withColumnRenamed("other", "component")

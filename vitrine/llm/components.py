"""Connected components of a link table, by alternating star contractions.

Every round points each node's larger neighbours, then its smaller ones, at the smallest node it
can see, until only stars are left; the number of rounds grows with the logarithm of the longest
chain. Neighbour lists are never gathered: a round is a minimum per node and a join, and a hub's
rows are split by the runtime skew handling. Each round is written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import stored


def _largest_towards_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "peer")
    least = both.groupBy("node").agg(F.min("peer").alias("least"))
    return (both.filter("peer > node").join(least, "node")
            .select(F.col("peer").alias("a"), F.least("node", "least").alias("b"))
            .filter("a != b").distinct())


def _smaller_towards_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    return (joined.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) the table (node, component): the smallest node reachable from each node
    that has a link to another one. Nodes without links do not appear; nulls are ignored."""
    a, b = (F.col(c) for c in links.columns[:2])
    current = stored(links.filter(a.isNotNull() & b.isNotNull() & (a != b))
                     .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                     .distinct(), "links")
    seen = None
    while True:
        mark = current.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        current = stored(_smaller_towards_smallest(_largest_towards_smallest(current)), "links")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))

"""Connected components of a link table by repeated contraction, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every end of `links` (a, b: long): nodes share a root when links connect them.

    Each round sends every node to the first node, in a hashed order, among itself and its neighbours, then
    links those targets instead. The hashed order shrinks chains by a constant factor a round whatever their
    ids, and a dense group collapses in one. The rounds' maps are followed at the end. Links from a node to
    itself and repeated links change nothing; an empty table gives an empty one."""
    first = lambda *ends: F.least(*(F.struct(F.xxhash64(e).alias("h"), F.col(e).alias("id")) for e in ends))["id"]
    rounds = []
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))["id"].alias("b"))
        target = stored(nearest.select(F.col("a").alias("node"), first("a", "b").alias("root")), "targets")
        rounds.append(target)
        for end in ("a", "b"):
            links = (links.join(target, links[end] == target["node"])
                     .select(*(F.col("root").alias(end) if c == end else F.col(c) for c in ("a", "b"))))
        links = stored(links.filter("a <> b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    return roots

"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.stored import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node; root is the smallest node it can reach.

    Alternates two contractions until the links stop changing: every larger
    neighbour of a node is re-attached to the smallest neighbour, then every
    smaller one is.  The number of rounds grows with the logarithm of the
    longest chain.  A node with very many links costs no more than its links:
    minima are aggregated before the shuffle, and the join that hands them back
    can be split by adaptive execution.  Rows with a null end and self links
    are ignored; no links give no rows.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
             .distinct())
    edges = stored(edges, "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(smallest, "node").filter(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
                  .distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(smallest, "node").filter(F.col("root") != F.col("least"))
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = stored(smaller.union(smallest.select("node", F.col("least").alias("root"))).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges

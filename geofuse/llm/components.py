"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (src, dst); component is the smallest node connected.

    Large-star and small-star steps take turns: the first links a node's larger neighbours to its smallest
    one, the second its smaller ones. Both keep what is connected, and after a number of turns
    that grows with the logarithm of the longest chain, every node is linked to its component's
    smallest. Stars are built from a minimum for each node, so no task holds a node's neighbours.
    """
    pairs = stored(_down(links), "links")
    before = None
    while True:
        both = pairs.select("src", "dst").union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("m", "src").alias("m"))
        large = _down(both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")))
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        joined = large.join(least, "src")
        small = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst")).union(least.select("src", F.col("m").alias("dst")))
        pairs = stored(_down(small), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return pairs.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return links.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()

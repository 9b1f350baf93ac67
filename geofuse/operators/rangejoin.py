"""Prefix-bucketed range join: containment of fixed-width hex values in hex ranges.

A plain `v BETWEEN lo AND hi` join has no equality key and plans as a broadcast nested
loop. Here every range carries, once, its shared-prefix level `lvl` (the largest listed
prefix length on which its two ends agree) and that prefix `pfx`. Every value lying in the
range starts with the same prefix, so a probe value is exploded into one row per level
present in the ranges, with its own prefix at that level, and joined on
(partition keys, lvl, pfx) with the residual `lo <= v <= hi`. Each range is stored once:
nothing is exploded on the range side, and each probe meets only the ranges of its buckets.

Wide ranges sit at short levels (down to 0, the whole space), whose buckets every probe
visits: on a shuffle those keys would be hot. Levels are therefore split by size: levels
with at most `broadcast_rows` ranges are joined by broadcast (no shuffle, no hot task),
the rest by a shuffled hash/sort-merge join on the bucket key, where AQE splits any
remaining skew. The per-level counts come from one tiny aggregate over the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.operators.skew import DEFAULT_BROADCAST_ROWS


def level_counts(ranges: DataFrame) -> dict[int, int]:
    """Ranges per level: at most one row per level reaches the driver."""
    return {int(r["lvl"]): int(r["n"]) for r in ranges.groupBy("lvl").agg(F.count(F.lit(1)).alias("n")).collect()}


def prefix_range_join(
    probes: DataFrame,
    ranges: DataFrame,
    value: str,
    keys: Sequence[str],
    lo: str = "lo",
    hi: str = "hi",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """All (probe, range) pairs with equal `keys` and lo <= probe[value] <= hi.

    `ranges` must carry columns `lvl` (int) and `pfx` (its first lvl characters of lo).
    Output: probe columns + range columns (keys once).
    """
    counts = level_counts(ranges) if counts is None else counts
    small = sorted(lv for lv, n in counts.items() if n <= broadcast_rows)
    large = sorted(lv for lv, n in counts.items() if n > broadcast_rows)
    parts = []
    for levels, use_broadcast in ((small, True), (large, False)):
        if not levels:
            continue
        exploded = probes.withColumn("lvl", F.explode(F.array(*[F.lit(lv) for lv in levels]))).withColumn(
            "pfx", F.col(value).substr(F.lit(1), F.col("lvl"))
        )
        side = ranges.filter(F.col("lvl").isin(levels))
        if use_broadcast:
            side = F.broadcast(side)
        joined = exploded.join(side, [*keys, "lvl", "pfx"], "inner").filter(
            (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
        )
        parts.append(joined)
    if not parts:
        empty = probes.withColumn("lvl", F.lit(0)).withColumn("pfx", F.lit("")).join(
            ranges.limit(0), [*keys, "lvl", "pfx"], "inner"
        )
        parts.append(empty)
    return reduce(lambda a, b: a.unionByName(b), parts)

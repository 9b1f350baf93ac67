"""Shuffle a corpus and deal it into shards of equal row counts.

An external shuffle in two passes: the first scatters all rows into buckets that fit into memory, each row
by a seeded hash of its place in the input, so copies and common keys scatter like any other rows. The
second shuffles each bucket (Spark's shuffle() is a Fisher-Yates shuffle) and writes it. Read one
after another, the buckets are the whole corpus in random order, and rows are dealt from it in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import stored

#: Text and other values of a bucket; a task holds one at a time.
BUCKET_BYTES = 16 << 20


def shuffled_buckets(docs: DataFrame, seed: int, size: str = "text") -> DataFrame:
    """docs in random order, stored: with _bucket, and _nth, the place in its bucket from 0."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length(size), F.lit(0)) + 64)).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(buckets))
    rows = docs.select(bucket.alias("_bucket"), F.struct(*docs.columns).alias("row"))
    grouped = rows.groupBy("_bucket").agg(F.collect_list("row").alias("rows"))
    dealt = grouped.select("_bucket", F.posexplode(F.shuffle("rows", seed)).alias("_nth", "row"))
    return stored(dealt.select("_bucket", "_nth", "row.*"), "shuffled")


def deal_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """docs with shard (0 to shards - 1) and slot, the place in it (from 0, without gaps).

    Row counts of shards differ by one at most. Columns shard and slot that docs has already are replaced.
    Every row is kept, nulls and repeated rows too.
    """
    rows = shuffled_buckets(docs.drop("shard", "slot"), seed)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_bucket").count()
    before = counts.select("_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_nth")
    # One small row for each bucket. Without the hint Spark may shuffle all texts again before it sees how few they are.
    dealt = rows.join(F.broadcast(before), "_bucket").withColumns({"shard": (place % shards).cast("int"), "slot": F.floor(place / shards)})
    return dealt.drop("_bucket", "_nth", "_before")

"""Size-checked broadcasts and skew-safe joins.

* `bounded_broadcast` broadcasts a side only after proving, with a bounded `limit` count,
  that it holds at most `max_rows` rows; otherwise the planner (and AQE) choose.
* `hot_keys` finds keys holding at least `share` of a table's rows. There can be at most
  1/share such keys, so the result has a proven size bound and is always safe to broadcast.
* `salted_join` is an inner join in which each hot key's rows on the big side are spread
  over `buckets` tasks, and the small side's rows for those keys are copied to each bucket.
  Cold keys join as usual. The bucket of a big-side row is a hash of the row itself, so a
  re-executed task puts every row in the same bucket again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
HOT_SHARE = 0.001
SALT_BUCKETS = 32


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows; reads at most max_rows + 1 rows to decide."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast when its row count is proven small, df unchanged otherwise."""
    return F.broadcast(df) if fits(df, max_rows) else df


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = HOT_SHARE, counted: str | None = None) -> DataFrame:
    """Keys whose rows (or summed `counted` column) reach `share` of the total.

    At most floor(1/share) keys qualify, so the result is small by construction. The
    per-key counts are combined map-side before the shuffle, so a key with a third of all
    rows costs one partial count per input partition, not a hot task.
    """
    weight = F.col(counted) if counted else F.lit(1)
    per_key = df.groupBy(*keys).agg(F.sum(weight).alias("_n"))
    total = per_key.agg(F.sum("_n").alias("_total"))
    return (
        per_key.join(F.broadcast(total), how="inner", on=F.lit(True))
        .filter(F.col("_n") >= F.col("_total") * F.lit(share))
        .select(*keys)
    )


def row_bucket(cols: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_cols: Sequence[str],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join big ⋈ small on `keys`, splitting the keys in `hot` over `buckets`.

    `hot` holds a subset of the key columns (e.g. only the address of an (address, day)
    key); every key that agrees with a hot row on those columns is split.
    """
    hot_cols = list(hot.columns)
    flag = hot.distinct().withColumn("_hot", F.lit(True))
    big_s = (
        big.join(F.broadcast(flag), hot_cols, "left")
        .withColumn("_salt", F.when(F.col("_hot"), row_bucket(spread_cols, buckets)).otherwise(F.lit(0)))
        .drop("_hot")
    )
    small_s = (
        small.join(F.broadcast(flag), hot_cols, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return big_s.join(small_s, [*keys, "_salt"], "inner").drop("_salt")

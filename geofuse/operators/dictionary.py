"""The weekly IP-range dictionary: range forms, prefix levels, explosion, validation, reports.

The dictionary holds one row per (build, range). IPv4 ranges are usable when both ends are
canonical dotted quads with start <= end; IPv6 ranges carry their 32-hex ends in
start_ip_int_hex / end_ip_int_hex, compared upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import (
    IPV4_LEVELS,
    IPV6_LEVELS,
    ipv4_blocks,
    ipv4_hex,
    ipv4_to_long,
    is_canonical_ipv4,
    long_to_ipv4,
    prefix_of,
    shared_prefix_level,
)
from geofuse.sources.tables import DICTIONARY_COLUMNS


#: Addresses that one row lists at once.
STRETCH = 1 << 16


def v6_dictionary(builds: DataFrame) -> DataFrame:
    """The IPv6 part of the dictionary, all columns unchanged."""
    return builds.filter(F.col("start_ip").contains(":"))


def v4_ranges(builds: DataFrame) -> DataFrame:
    """Usable IPv4 ranges with 8-hex ends `lo`/`hi` and their bucket level and prefix."""
    ok = is_canonical_ipv4("start_ip") & is_canonical_ipv4("end_ip") & ~F.col("start_ip").contains(":")
    r = (
        builds.filter(ok)
        .withColumn("lo", ipv4_hex("start_ip"))
        .withColumn("hi", ipv4_hex("end_ip"))
        .filter(F.col("lo") <= F.col("hi"))
    )
    return r.withColumn("lvl", shared_prefix_level("lo", "hi", IPV4_LEVELS)).withColumn(
        "pfx", prefix_of("lo", "lvl")
    )


def v4_blocks(builds: DataFrame) -> DataFrame:
    """Usable IPv4 ranges, one row for each aligned block of addresses that a range is made of: bits and block.

    An address lies in a range if its value without the last `bits` bits is the `block` of one of its rows.
    """
    ok = is_canonical_ipv4("start_ip") & is_canonical_ipv4("end_ip")
    ranges = builds.filter(ok).withColumns({"_lo": ipv4_to_long("start_ip"), "_hi": ipv4_to_long("end_ip")}).filter("_lo <= _hi")
    return ranges.select(*builds.columns, F.explode(ipv4_blocks("_lo", "_hi")).alias("_b")).select(*builds.columns, "_b.bits", "_b.block")


def v6_ranges(builds: DataFrame) -> DataFrame:
    """IPv6 ranges with upper-cased hex ends `lo`/`hi`, cascade level `lvl` and prefix `pfx`."""
    r = (
        builds.filter(
            F.col("start_ip").contains(":")
            & F.col("start_ip_int_hex").isNotNull()
            & F.col("end_ip_int_hex").isNotNull()
        )
        .withColumn("lo", F.upper("start_ip_int_hex"))
        .withColumn("hi", F.upper("end_ip_int_hex"))
    )
    return r.withColumn("lvl", shared_prefix_level("lo", "hi", IPV6_LEVELS)).withColumn(
        "pfx", prefix_of("lo", "lvl")
    )


def prefix_level(builds: DataFrame) -> DataFrame:
    """Per IPv6 dictionary row (duplicates kept): upper-cased hex ends, level and prefix."""
    return v6_ranges(builds).select(
        "build_dt",
        F.col("lo").alias("start_hex"),
        F.col("hi").alias("end_hex"),
        "lvl",
        "pfx",
    )


def explode_ipv4(builds: DataFrame) -> DataFrame:
    """One row per distinct (build_dt, address, start_ip, end_ip) of the usable IPv4 ranges.

    Ranges are deduplicated before exploding, so duplicate dictionary rows cost nothing. Wide ones are cut into
    stretches of STRETCH addresses, which go to different tasks.
    """
    ranges = (
        builds.filter(is_canonical_ipv4("start_ip") & is_canonical_ipv4("end_ip"))
        .select("build_dt", "start_ip", "end_ip")
        .distinct()
        .withColumn("_lo", ipv4_to_long("start_ip"))
        .withColumn("_hi", ipv4_to_long("end_ip"))
        .filter(F.col("_lo") <= F.col("_hi"))
    )
    starts = F.explode(F.sequence("_lo", "_hi", F.lit(STRETCH))).alias("_from")
    parts = ranges.select("build_dt", "start_ip", "end_ip", "_hi", starts).repartition("build_dt", "_from")
    ends = F.least("_hi", F.col("_from") + (STRETCH - 1))
    return parts.withColumn("_ip", F.explode(F.sequence("_from", ends))).select(
        "build_dt", long_to_ipv4("_ip").alias("ip_address"), "start_ip", "end_ip"
    )


def dictionary_span(builds: DataFrame) -> DataFrame:
    """First and last build, number of builds, and IPv4 / IPv6 row counts, in one pass."""
    v6 = F.col("start_ip").contains(":")
    return builds.agg(
        F.min("build_dt").alias("min_build_dt"),
        F.max("build_dt").alias("max_build_dt"),
        F.count_distinct("build_dt").alias("build_count"),
        F.count_if(~v6 | F.col("start_ip").isNull()).alias("v4_ranges"),
        F.count_if(v6).alias("v6_ranges"),
    )


def validate_dictionary(builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Tag each dictionary row with the first constraint it breaks (NULL when valid).

    Rules in order: null_required, bad_address, reversed, duplicate (every copy of a set of
    equal rows but one), no_build_date. Equal rows are counted with a grouping over all
    columns (combined map-side, so a heavily repeated row never lands whole in one task)
    and expanded back to their copies; copy 1 is checked by the other rules.
    """
    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    null_required = F.col("build_dt").isNull() | blank("start_ip") | blank("end_ip") | blank("enc_location_id")
    hex32 = r"\A[0-9A-Fa-f]{32}\z"
    is_v6 = F.col("start_ip").contains(":")
    v6_ok = (
        F.col("end_ip").contains(":")
        & F.coalesce(F.col("start_ip_int_hex").rlike(hex32), F.lit(False))
        & F.coalesce(F.col("end_ip_int_hex").rlike(hex32), F.lit(False))
    )
    v4_ok = is_canonical_ipv4("start_ip") & is_canonical_ipv4("end_ip")
    bad_address = F.when(is_v6, ~v6_ok).otherwise(~v4_ok)
    reversed_ = F.when(
        is_v6, F.upper("start_ip_int_hex") > F.upper("end_ip_int_hex")
    ).otherwise(ipv4_to_long("start_ip") > ipv4_to_long("end_ip"))
    copies = builds.groupBy(*builds.columns).agg(F.count(F.lit(1)).alias("_n"))
    dated = build_dates.select("build_dt").distinct().withColumn("_dated", F.lit(True))
    tagged = (
        copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .join(F.broadcast(dated), "build_dt", "left")
        .withColumn(
            "reason",
            F.when(null_required, "null_required")
            .when(bad_address, "bad_address")
            .when(reversed_, "reversed")
            .when(F.col("_copy") > 1, "duplicate")
            .when(F.col("_dated").isNull(), "no_build_date"),
        )
    )
    return tagged.select(*builds.columns, "reason")


def dictionary_churn(builds: DataFrame) -> DataFrame:
    """Ranges added, removed or changed (new set of (location id, tier)) between consecutive builds.

    Each range is reduced to one row per build with the sorted set of its (id, tier)
    values; the previous build is attached by a lag over the tiny list of build dates, then
    a full outer join on (build pair, range) compares the two sides.
    """
    per_range = builds.groupBy("build_dt", "start_ip", "end_ip").agg(
        F.array_sort(F.collect_set(F.struct("enc_location_id", "tier"))).alias("vals")
    )
    dates = builds.select("build_dt").distinct()
    pairs = dates.withColumn("prev_build_dt", F.lag("build_dt").over(Window.orderBy("build_dt"))).filter(
        F.col("prev_build_dt").isNotNull()
    )
    pairs = F.broadcast(pairs)
    cur = per_range.join(pairs, "build_dt").select(
        "build_dt", "prev_build_dt", "start_ip", "end_ip", F.col("vals").alias("cur_vals")
    )
    prev = per_range.join(pairs.withColumnRenamed("build_dt", "next_dt"), F.col("build_dt") == F.col("prev_build_dt")).select(
        F.col("next_dt").alias("build_dt"), "prev_build_dt", "start_ip", "end_ip", F.col("vals").alias("prev_vals")
    )
    joined = cur.join(prev, ["build_dt", "prev_build_dt", "start_ip", "end_ip"], "full_outer")
    change = (
        F.when(F.col("prev_vals").isNull(), "added")
        .when(F.col("cur_vals").isNull(), "removed")
        .when(~F.col("cur_vals").eqNullSafe(F.col("prev_vals")), "changed")
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "build_dt", "prev_build_dt", "start_ip", "end_ip", "change"
    )


__all__ = [
    "DICTIONARY_COLUMNS",
    "v6_dictionary",
    "v4_ranges",
    "v4_blocks",
    "v6_ranges",
    "prefix_level",
    "explode_ipv4",
    "dictionary_span",
    "validate_dictionary",
    "dictionary_churn",
]

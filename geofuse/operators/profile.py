"""Pre-flight profiles of a lookup table and coverage reports over match results.

Profiles are single aggregate passes (`count_if`, `min`, `max`) so the lookup table is
read once. Reports over matches reuse the key-level matches of `geofuse.operators.match`
and weight them by each key's row count, so they never expand to lookup rows unless a
distinct count over row ids requires it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import ip_family, ipv4_block24, is_canonical_ipv4, with_ipv6_hex
from geofuse.functions.timeconv import (
    epoch_seconds_from_ms,
    epoch_seconds_from_ntz,
    floor_div,
    ntz_epoch_micros,
    utc_date_from_ntz,
    utc_date_from_seconds,
)
from geofuse.operators import match as M
from geofuse.operators.skew import hot_keys


def ip_family_of(lookups: DataFrame) -> DataFrame:
    return lookups.select("row_id", "ip_address", ip_family("ip_address").alias("family"))


def ipv6_hex_of(lookups: DataFrame) -> DataFrame:
    """Distinct IPv6-looking address texts with their 32-hex form (NULL when invalid)."""
    distinct = lookups.select("ip_address").filter(F.col("ip_address").contains(":")).distinct()
    return with_ipv6_hex(distinct, "ip_address", "ip_hex")


def ts_normalize(lookups: DataFrame) -> DataFrame:
    return lookups.select(
        "row_id",
        epoch_seconds_from_ntz("event_ts").alias("ts_event"),
        epoch_seconds_from_ms("client_ts_ms").alias("ts_client"),
    )


def ts_to_date(lookups: DataFrame) -> DataFrame:
    return lookups.select(
        "row_id",
        utc_date_from_ntz("event_ts").alias("event_date"),
        utc_date_from_seconds(epoch_seconds_from_ms("client_ts_ms")).alias("client_date"),
    )


def _ip_shape_aggs():
    ip = F.col("ip_address")
    v4_shape = ~ip.contains(":") & ip.like("%.%.%.%")
    return [
        F.count_if(ip.isNull()).alias("null_ip"),
        F.count_if(v4_shape).alias("cnt_v4"),
        F.count_if(ip.contains(":")).alias("cnt_v6"),
        F.count_if(ip.isNotNull() & ~ip.contains(":") & ~ip.like("%.%.%.%")).alias("bad_ip"),
    ]


def _cutoff_seconds(now: dt.datetime, weeks: int = 52) -> int:
    cutoff = now - dt.timedelta(weeks=weeks)
    return int((cutoff - dt.datetime(1970, 1, 1)).total_seconds() // 1)


def _ts_aggs(now: dt.datetime):
    secs = epoch_seconds_from_ntz("event_ts")
    return [
        F.min(secs).alias("ts_min"),
        F.max(secs).alias("ts_max"),
        F.count_if(F.col("event_ts").isNull()).alias("null_ts"),
        F.count_if(secs < F.lit(_cutoff_seconds(now))).alias("stale_count"),
    ]


def validate_ip(lookups: DataFrame) -> DataFrame:
    """NULL / IPv4-shaped (pattern %.%.%.%) / IPv6-shaped / bad counts over the whole table."""
    return lookups.agg(*_ip_shape_aggs())


def validate_ts(lookups: DataFrame, now: dt.datetime) -> DataFrame:
    """Event-time range in epoch seconds, NULL count and rows older than now - 52 weeks."""
    return lookups.agg(*_ts_aggs(now))


def validate_input(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, now: dt.datetime) -> DataFrame:
    """Address shapes, time profile and per-family coverage in one report row."""
    profile = lookups.agg(F.count(F.lit(1)).alias("rows_in"), *_ip_shape_aggs(), *_ts_aggs(now))
    cov = M.coverage_counts(lookups, builds, build_dates)
    covered = cov.agg(
        F.coalesce(F.sum(F.when(F.col("family") == "v4", F.col("covered"))), F.lit(0)).cast("bigint").alias("v4_covered"),
        F.coalesce(F.sum(F.when(F.col("family") == "v6", F.col("covered"))), F.lit(0)).cast("bigint").alias("v6_covered"),
    )
    return profile.join(covered, how="inner", on=F.lit(True)).select(
        "rows_in", "null_ip", "cnt_v4", "cnt_v6", "bad_ip", "ts_min", "ts_max", "null_ts", "stale_count",
        "v4_covered", "v6_covered",
    )


def hot_ips(lookups: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses whose rows reach `share` of all rows (NULL addresses count in the total)."""
    per_ip = lookups.groupBy("ip_address").agg(F.count(F.lit(1)).alias("lookups"))
    total = per_ip.agg(F.sum("lookups").alias("_total"))
    hot = hot_keys(per_ip, ["ip_address"], share, counted="lookups").filter(F.col("ip_address").isNotNull())
    return (
        hot.join(per_ip, "ip_address")
        .join(F.broadcast(total), how="inner", on=F.lit(True))
        .select("ip_address", "lookups", (F.col("lookups") / F.col("_total")).alias("fraction"))
    )


def table_counts(builds: DataFrame, build_dates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Row counts of the dictionary (whole, IPv4 part, IPv6 part), dates and lookups."""
    v6 = F.col("start_ip").contains(":")
    b = builds.agg(
        F.count(F.lit(1)).alias("ip_builds"),
        F.count_if(~F.coalesce(v6, F.lit(False))).alias("ip_builds_v4"),
        F.count_if(v6).alias("ip_builds_v6"),
    )
    rows = b.select(
        F.explode(
            F.array(
                F.struct(F.lit("ip_builds").alias("table_name"), F.col("ip_builds").alias("row_count")),
                F.struct(F.lit("ip_builds_v4").alias("table_name"), F.col("ip_builds_v4").alias("row_count")),
                F.struct(F.lit("ip_builds_v6").alias("table_name"), F.col("ip_builds_v6").alias("row_count")),
            )
        ).alias("r")
    ).select("r.table_name", "r.row_count")
    d = build_dates.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("build_dates").alias("table_name"), "row_count")
    lk = lookups.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("ip_lookups").alias("table_name"), "row_count")
    return rows.unionByName(d).unionByName(lk).withColumn("row_count", F.col("row_count").cast("bigint"))


def sample_rows(lookups: DataFrame, n: int = 5) -> DataFrame:
    """First n rows by all columns ascending, NULLs first: a top-k, not a full sort."""
    order = [F.col(c).asc_nulls_first() for c in ("received_at", "row_id", "ip_address", "event_ts", "client_ts_ms", "user_agent")]
    return lookups.orderBy(*order).limit(n)


def tier_hits(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Match rows per tier (NULL counted as T0), from key-level matches weighted by n."""
    keys = M.lookup_keys(lookups)
    m = M.all_matches(keys, builds, build_dates)
    return m.groupBy(F.coalesce(F.col("tier"), F.lit("T0")).alias("tier")).agg(F.sum("n").cast("bigint").alias("hits"))


def job_counts(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """rows_in, rows_matched (= rows_out) and unmatched = max(in - matched, 0)."""
    keys = M.lookup_keys(lookups)
    rows_in = keys.agg(F.sum("n").cast("bigint").alias("rows_in"))
    matched = M.all_matches(keys, builds, build_dates).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_matched")
    )
    return rows_in.join(matched, how="inner", on=F.lit(True)).select(
        "rows_in",
        "rows_matched",
        F.col("rows_matched").alias("rows_out"),
        F.greatest(F.col("rows_in") - F.col("rows_matched"), F.lit(0)).cast("bigint").alias("unmatched"),
    )


def match_rate_by_build(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Share of served lookup rows matched, per (build, family); IPv6 uses per-build levels."""
    keys = M.lookup_keys(lookups)
    srv = M.serving(build_dates)
    served = (
        keys.filter(F.col("ip_address").isNotNull() & F.col("event_date").isNotNull())
        .join(srv.hinted(), "event_date")
        .withColumn("family", ip_family("ip_address"))
    )
    hit_keys = (
        M.v4_matches(keys, builds, build_dates, "ranges").select(*M.KEY, "build_dt")
        .unionByName(M.v6_matches(keys, builds, build_dates, "ip_build").select(*M.KEY, "build_dt"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        served.join(hit_keys, [*M.KEY, "build_dt"], "left")
        .groupBy("build_dt", "family")
        .agg(
            F.sum("n").cast("bigint").alias("served"),
            F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
        )
        .withColumn("rate", F.col("matched") / F.col("served"))
    )


def geo_rollup(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Match rows, distinct lookups and distinct addresses per (build, country, region, city)."""
    m = M.match_all(lookups, builds, build_dates)
    return m.groupBy("build_dt", "country_code", "region_code", "city_code").agg(
        F.count(F.lit(1)).alias("match_rows"),
        F.count_distinct("row_id").alias("lookups"),
        F.count_distinct("ip_address").alias("ips"),
    )


def approx_distinct_ips_per_build(
    lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimates of distinct addresses and lookup ids per build."""
    m = M.match_all(lookups, builds, build_dates)
    return m.groupBy("build_dt").agg(
        F.approx_count_distinct("ip_address", rsd).cast("bigint").alias("approx_ips"),
        F.approx_count_distinct("row_id", rsd).cast("bigint").alias("approx_lookups"),
    )


def approx_arrival_delay(lookups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC event day: rows and approximate p50/p95/p99 of arrival delay in seconds."""
    delay = floor_div(ntz_epoch_micros("received_at") - ntz_epoch_micros("event_ts"), 1_000_000)
    return (
        lookups.filter(F.col("event_ts").isNotNull())
        .withColumn("delay", delay)
        .groupBy(utc_date_from_ntz("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .select(
            "event_date",
            "rows",
            F.col("p")[0].cast("bigint").alias("p50"),
            F.col("p")[1].cast("bigint").alias("p95"),
            F.col("p")[2].cast("bigint").alias("p99"),
        )
    )


def top_unmatched_blocks(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, k: int = 20) -> DataFrame:
    """The k IPv4 /24 blocks with the most unmatched (no_range / no_build) lookup rows."""
    keys = M.lookup_keys(lookups)
    un = M.unmatched_keys(keys, builds, build_dates).filter(
        F.col("reason").isin("no_range", "no_build") & is_canonical_ipv4("ip_address")
    )
    return (
        un.groupBy(ipv4_block24("ip_address").alias("block"))
        .agg(F.sum("n").cast("bigint").alias("lookups"), F.count_distinct("ip_address").alias("ips"))
        .orderBy(F.col("lookups").desc(), F.col("block").asc())
        .limit(k)
    )

"""Matching lookups (address text + event time) to the dictionary ranges of serving builds.

Plan shape, for either address family:

1. **Key reduction.** Lookups are reduced to distinct keys (ip_address, event_date) with
   their row count `n`. The aggregation is combined map-side, so an address that holds a
   third of all lookups (a carrier NAT) becomes a few hundred keys (one per day) before
   anything is shuffled.
2. **Serving builds.** build_dates is expanded to one row per served day (start and end
   inclusive; reversed rows serve nothing) and broadcast after a bounded size check; keys
   join it by equality on the day instead of a BETWEEN nested loop.
3. **Range match at key level.** IPv4: an equality join with the aligned blocks that ranges
   are made of, the prefix-bucketed range join, or an equality join with a stored
   table of single addresses and back to the ranges. IPv6: the prefix-bucketed range join on upper-case
   32-hex values with the cascade's levels, then the winning level per address text (or
   per address and build) by a window over the key-level matches.
4. **Expansion.** Key-level matches are joined back to the lookup rows. Addresses that
   hold at least a small share of all rows are salted across several tasks.

Only the expansion touches every lookup row; counts (tier hits, coverage, outcomes) are
computed from key-level rows weighted by `n` and never expand.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import (
    ipv4_hex,
    ipv4_to_long,
    is_canonical_ipv4,
    with_ipv6_hex,
)
from geofuse.functions.timeconv import utc_date_from_ntz
from geofuse.operators.dictionary import v4_blocks, v4_ranges, v6_ranges
from geofuse.operators.rangejoin import level_counts, prefix_range_join
from geofuse.operators.skew import HOT_SHARE, fits, hot_keys, salted_join
from geofuse.sources.store import kept
from geofuse.sources.tables import DICTIONARY_COLUMNS

KEY = ["ip_address", "event_date"]
#: What spreads the rows of a hot address over tasks; more columns would have to be read.
SPREAD = ["row_id", "event_ts"]
# Serving days are one row per (build, day): about 7 per weekly build.
MAX_SERVING_DAYS = 1_000_000
MATCH_COLUMNS = [
    "row_id", "ip_address", "event_ts", "build_dt", "start_ip", "end_ip", "tier", "enc_location_id",
]
MATCH_ALL_COLUMNS = [
    "row_id", "ip_address", "event_ts", "build_dt", "start_ip", "end_ip", "enc_location_id", "tier",
    "country", "country_code", "region_name", "region_code", "city", "city_code", "postal_code",
    "horizontal_accuracy",
]
_PAYLOAD = [c for c in DICTIONARY_COLUMNS if c not in ("build_dt",)]


# ---------------------------------------------------------------- serving builds


@dataclass(frozen=True)
class Serving:
    """Served days of each build: (event_date, build_dt), and whether it may be broadcast."""

    days: DataFrame
    small: bool

    def hinted(self) -> DataFrame:
        return F.broadcast(self.days) if self.small else self.days

    def dates(self) -> DataFrame:
        d = self.days.select("event_date").distinct()
        return F.broadcast(d) if self.small else d


def serving(build_dates: DataFrame, max_rows: int = MAX_SERVING_DAYS) -> Serving:
    days = build_dates.filter(F.col("start_dt") <= F.col("end_dt")).select(
        "build_dt", F.explode(F.sequence("start_dt", "end_dt")).alias("event_date")
    )
    return Serving(days, fits(days, max_rows))


def with_event_date(lookups: DataFrame, ts: str = "event_ts") -> DataFrame:
    return lookups.withColumn("event_date", utc_date_from_ntz(ts))


def join_build_date(lookups: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Every (lookup row, serving build) pair; unserved dates and NULL times give nothing."""
    srv = serving(build_dates)
    lk = with_event_date(lookups).filter(F.col("event_ts").isNotNull())
    return lk.join(srv.hinted(), "event_date").select("row_id", "event_ts", "event_date", "build_dt")


def touched_builds(keys: DataFrame, srv: Serving) -> DataFrame:
    """Distinct builds serving at least one key's date (a subset of build_dates)."""
    dates = keys.filter(F.col("event_date").isNotNull()).select("event_date").distinct()
    touched = dates.join(srv.hinted(), "event_date").select("build_dt").distinct()
    return F.broadcast(touched) if srv.small else touched


def relevant_builds(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Dictionary rows of the builds that some lookup's event date is served by."""
    srv = serving(build_dates)
    keys = with_event_date(lookups).select("event_date")
    return builds.join(touched_builds(keys, srv), "build_dt", "left_semi")


# ---------------------------------------------------------------- keys


def lookup_keys(lookups: DataFrame, *more: Column) -> DataFrame:
    """(ip_address, event_date, n) over all lookups, NULL addresses and times included; _v6 is the parsed IPv6 address.

    more: further aggregates of a key's lookups.

    Kept as a table: all steps of a match read it instead of the lookups, and each address is parsed once.
    """
    keys = with_event_date(lookups).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), *more)
    return kept(with_ipv6_hex(keys, "ip_address", "_v6"), "lookup-keys")


def _v4_keys(keys: DataFrame) -> DataFrame:
    return keys.drop("_v6").filter(
        F.col("event_date").isNotNull() & ~F.col("ip_address").contains(":") & is_canonical_ipv4("ip_address")
    )


def _v6_keys(keys: DataFrame) -> DataFrame:
    k6 = keys.filter(F.col("event_date").isNotNull() & F.col("ip_address").contains(":") & F.col("_v6").isNotNull())
    return k6.withColumnRenamed("_v6", "v")


# ---------------------------------------------------------------- key-level matches


def _in_blocks(keys: DataFrame, blocks: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Keys joined to the aligned blocks that hold their address, by equality, and that of the columns in `also`.

    Each key looks for one block of every size that the dictionary has: 33 at most.
    """
    sizes = sorted(r["bits"] for r in blocks.select("bits").distinct().collect())
    value = ipv4_to_long("ip_address")
    sought = F.explode(F.array(*(F.struct(F.lit(b).alias("bits"), F.shiftright(value, b).alias("block")) for b in sizes)) if sizes else F.expr("array_repeat(struct(0 AS bits, 0L AS block), 0)"))
    return keys.select("*", sought.alias("_b")).select(*keys.columns, "_b.*").join(blocks, [*also, "bits", "block"]).drop("bits", "block")


def v4_matches(
    keys: DataFrame, builds: DataFrame, build_dates: DataFrame, method: str = "ranges", addresses: DataFrame | None = None
) -> DataFrame:
    """Key-level IPv4 matches: (ip_address, event_date, n, build_dt, dictionary columns).

    method='ranges' uses the prefix-bucketed range join, 'blocks' an equality join with aligned blocks of
    addresses, and 'addresses' one with a table of single addresses, as publish.store_addresses writes it.
    """
    srv = serving(build_dates)
    k4 = _v4_keys(keys)
    kb = k4.join(srv.hinted(), "event_date")
    dictionary = builds.join(touched_builds(k4, srv), "build_dt", "left_semi")
    if method == "ranges":
        ranges = v4_ranges(dictionary)
        # Level sizes are read from the whole dictionary: an upper bound that needs no lookups.
        counts = level_counts(v4_ranges(builds))
        m = prefix_range_join(kb.withColumn("v", ipv4_hex("ip_address")), ranges, "v", ["build_dt"], counts=counts)
        return m.drop("v", "lo", "hi", "pfx", "lvl")
    if method == "blocks":
        return _in_blocks(kb, v4_blocks(dictionary), ["build_dt"])
    if method == "addresses":
        ranges = v4_ranges(dictionary).drop("lo", "hi", "lvl", "pfx")
        return kb.join(addresses, ["build_dt", "ip_address"]).join(ranges, ["build_dt", "start_ip", "end_ip"])
    raise ValueError(f"unknown IPv4 match method {method!r}")


def v6_matches(keys: DataFrame, builds: DataFrame, build_dates: DataFrame, scope: str = "ip") -> DataFrame:
    """Key-level IPv6 matches at the winning shared-prefix level.

    scope='ip': the highest level reached by an address text over all its lookups and
    builds wins (the compatible cascade). scope='ip_build': the highest level is chosen
    separately per (address text, build), so builds do not affect each other.
    """
    srv = serving(build_dates)
    k6 = _v6_keys(keys)
    kb = k6.join(srv.hinted(), "event_date")
    dictionary = builds.join(touched_builds(k6, srv), "build_dt", "left_semi")
    counts = level_counts(v6_ranges(builds))
    m = prefix_range_join(kb, v6_ranges(dictionary), "v", ["build_dt"], counts=counts).drop("v", "lo", "hi", "pfx")
    part = ["ip_address"] if scope == "ip" else ["ip_address", "build_dt"]
    if scope not in ("ip", "ip_build"):
        raise ValueError(f"unknown cascade scope {scope!r}")
    best = F.max("lvl").over(Window.partitionBy(*part))
    return m.withColumn("_best", best).filter(F.col("lvl") == F.col("_best")).drop("_best")


# ---------------------------------------------------------------- expansion to lookup rows


def expand(lookups: DataFrame, matches: DataFrame, keys: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Join key-level matches back to every lookup row with that (address, date)."""
    lk = with_event_date(lookups).filter(F.col("event_date").isNotNull() & F.col("ip_address").isNotNull())
    hot = hot_keys(keys, ["ip_address"], share, counted="n")
    return salted_join(lk, matches.drop("n"), KEY, hot, spread_cols=SPREAD)


def match_ipv4(
    lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, method: str = "blocks", addresses: DataFrame | None = None
) -> DataFrame:
    keys = lookup_keys(lookups)
    return expand(lookups, v4_matches(keys, builds, build_dates, method, addresses), keys).select(*MATCH_COLUMNS)


def match_ipv4_ranges(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    return match_ipv4(lookups, builds, build_dates, method="ranges")


def match_ipv6(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, scope: str = "ip") -> DataFrame:
    keys = lookup_keys(lookups)
    return expand(lookups, v6_matches(keys, builds, build_dates, scope), keys).select(*MATCH_COLUMNS, "lvl")


def all_matches(keys: DataFrame, builds: DataFrame, build_dates: DataFrame, scope: str = "ip") -> DataFrame:
    """Key-level matches of both families (IPv4 by ranges, IPv6 cascade), without `lvl`."""
    v4 = v4_matches(keys, builds, build_dates, "ranges")
    v6 = v6_matches(keys, builds, build_dates, scope).drop("lvl")
    return v4.unionByName(v6)


def match_all(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, scope: str = "ip") -> DataFrame:
    keys = lookup_keys(lookups)
    return expand(lookups, all_matches(keys, builds, build_dates, scope), keys).select(*MATCH_ALL_COLUMNS)


# ---------------------------------------------------------------- outcomes and side outputs


def with_invalid_flag(keys: DataFrame) -> DataFrame:
    """Adds `_invalid`: ':' text that does not parse as IPv6, or other text that is not a canonical quad."""
    ip = F.col("ip_address")
    return keys.withColumn("_invalid", F.when(ip.contains(":"), F.col("_v6").isNull()).otherwise(~is_canonical_ipv4(ip)))


def _matched_keys(keys: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    m = all_matches(keys, builds, build_dates, "ip")
    return m.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m"))


def unmatched_keys(keys: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Key-level unmatched lookups (ip_address, event_date, reason, n).

    Reasons in order: null_ip, null_ts, invalid, no_build (date not served), no_range.
    """
    srv = serving(build_dates)
    return (
        with_invalid_flag(keys.join(_matched_keys(keys, builds, build_dates), KEY, "left"))
        .join(srv.dates().withColumn("_served", F.lit(True)), "event_date", "left")
        .withColumn(
            "reason",
            F.when(F.col("ip_address").isNull(), "null_ip")
            .when(F.col("event_date").isNull(), "null_ts")
            .when(F.col("_invalid"), "invalid")
            .when(F.col("_served").isNull(), "no_build")
            .when(F.col("m").isNull(), "no_range"),
        )
        .filter(F.col("reason").isNotNull())
        .select(*KEY, "reason", "n")
    )


def unmatched_rows(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Lookup rows without any match in match_all, with the first applicable reason."""
    keys = lookup_keys(lookups)
    flagged = unmatched_keys(keys, builds, build_dates)
    # NULL never equals NULL in a join, so both sides join on encoded keys that keep
    # NULL addresses and NULL dates as values of their own. Hot addresses come from the
    # lookup-key counts already computed for matching.
    lk = _null_safe_key(with_event_date(lookups))
    fk = _null_safe_key(flagged).drop(*KEY, "n")
    hot = hot_keys(_null_safe_key(keys), ["_ipk"], HOT_SHARE, counted="n")
    out = salted_join(lk, fk, ["_ipk", "_dk"], hot, spread_cols=SPREAD)
    return out.select("row_id", "ip_address", "event_ts", "reason")


def _null_safe_key(df: DataFrame) -> DataFrame:
    ip = F.col("ip_address")
    return df.withColumn(
        "_ipk", F.concat(F.when(ip.isNull(), F.lit("N")).otherwise(F.lit("V")), F.coalesce(ip, F.lit("")))
    ).withColumn("_dk", F.coalesce(F.unix_date("event_date"), F.lit(-2147483648)))


def outcome_counts(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Rows per outcome (matched, unmatched, invalid), computed from key-level counts."""
    keys = lookup_keys(lookups)
    outcome = (
        F.when(F.col("m").isNotNull(), "matched")
        .when(F.col("ip_address").isNull() | F.col("event_date").isNull() | F.col("_invalid"), "invalid")
        .otherwise("unmatched")
    )
    return (
        with_invalid_flag(keys.join(_matched_keys(keys, builds, build_dates), KEY, "left"))
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("n").cast("bigint").alias("rows"))
        .filter(F.col("rows") > 0)
    )


def except_seen(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Distinct IPv6 address texts with no match at any level in the compatible cascade."""
    keys = lookup_keys(lookups)
    seen = v6_matches(keys, builds, build_dates, "ip").select("ip_address").distinct()
    v6 = keys.filter(F.col("ip_address").contains(":")).select("ip_address").distinct()
    return v6.join(seen, "ip_address", "left_anti")


def coverage_counts(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Per family: lookup rows, rows with at least one match, and match rows (key-weighted)."""
    keys = lookup_keys(lookups)
    per_key = []
    for family, m in (
        ("v4", v4_matches(keys, builds, build_dates, "ranges")),
        ("v6", v6_matches(keys, builds, build_dates, "ip_build")),
    ):
        per_key.append(m.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m")).withColumn("family", F.lit(family)))
    m_all = reduce(lambda a, b: a.unionByName(b), per_key)
    fam = F.when(F.col("ip_address").contains(":"), "v6").otherwise("v4")
    k = keys.filter(F.col("ip_address").isNotNull()).withColumn("family", fam)
    return (
        k.join(m_all, [*KEY, "family"], "left")
        .groupBy("family")
        .agg(
            F.sum("n").cast("bigint").alias("lookups"),
            F.sum(F.when(F.col("m").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("covered"),
            F.sum(F.coalesce(F.col("m"), F.lit(0)) * F.col("n")).cast("bigint").alias("match_rows"),
        )
    )


def latest_build_per_ip(lookups: DataFrame, builds: DataFrame) -> DataFrame:
    """Per canonical IPv4 lookup address: the covering row of the most recent build.

    Ties inside that build go to the narrowest range, then the smallest start_ip text, then
    the smallest location id. The choice is a min over a struct, combined map-side.
    """
    ips = (
        lookups.select("ip_address")
        .filter(is_canonical_ipv4("ip_address") & ~F.col("ip_address").contains(":"))
        .distinct()
    )
    m = _in_blocks(ips, v4_blocks(builds))
    width = ipv4_to_long("end_ip") - ipv4_to_long("start_ip")
    pick = F.struct(
        (-F.unix_date("build_dt")).alias("neg_day"),
        width.alias("width"),
        F.col("start_ip"),
        F.col("enc_location_id"),
        F.col("build_dt"),
        F.col("end_ip"),
        F.col("tier"),
    )
    best = m.groupBy("ip_address").agg(F.min(pick).alias("b"))
    return best.select(
        "ip_address", "b.build_dt", "b.start_ip", "b.end_ip", "b.tier", "b.enc_location_id"
    )

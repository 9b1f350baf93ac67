"""Reports on how lookups use the dictionary: one location per event, reach, latency, and the dictionary's history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import ipv4_hex
from geofuse.functions.timeconv import epoch_seconds_from_ntz
from geofuse.operators import match as M
from geofuse.sources.store import kept

ASSIGNMENT = ["start_ip", "end_ip", "enc_location_id"]


def range_size(start_hex: Column, end_hex: Column) -> list[Column]:
    """How many addresses lie between two 32-digit hex values, as two numbers of 64 bits, the higher one first."""

    def half(value: Column, at: int) -> Column:
        return F.conv(F.substring(value, at, 16), 16, 10).cast("decimal(20,0)")

    high, low = (half(end_hex, at) - half(start_hex, at) for at in (1, 17))
    return [F.when(low < 0, high - 1).otherwise(high), F.when(low < 0, low + F.lit(Decimal(2**64))).otherwise(low)]


def newest_events(lookups: DataFrame) -> DataFrame:
    """row_id, ip_address and event_ts of the newest version of each row_id."""
    version = F.max(F.struct("received_at", "event_ts", "ip_address")).alias("x")
    return kept(lookups.groupBy("row_id").agg(version).select("row_id", "x.ip_address", "x.event_ts"), "newest-events")


def located(events: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Events with their best range, or NULLs without one.

    The newest build wins, then the range with the fewest addresses, then the smallest texts. The choice
    is made once for each address and day, as a minimum that is combined before the shuffle.
    """
    keys = M.lookup_keys(events)
    v6 = M.v6_matches(keys, builds, build_dates, "ip_build").drop("lvl")
    found = M.v4_matches(keys, builds, build_dates, "ranges").unionByName(v6)
    ends = [F.lpad(F.coalesce(ipv4_hex(f"{end}_ip"), f"{end}_ip_int_hex"), 32, "0") for end in ("start", "end")]
    high, low = range_size(*ends)
    order = [(-F.unix_date("build_dt")).alias("day"), high.alias("high"), low.alias("low"), *ASSIGNMENT, F.isnull("tier").alias("no_tier"), "tier", "build_dt"]
    best = found.groupBy(*M.KEY).agg(F.min(F.struct(*order)).alias("best"))
    rows = M.with_event_date(events).join(best, M.KEY, "left")
    return rows.select("row_id", "ip_address", "event_ts", "best.build_dt", *(f"best.{c}" for c in ASSIGNMENT), "best.tier")


def one_location_per_event(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """The newest version of each row_id with its best range, or NULLs without one."""
    return located(newest_events(lookups), builds, build_dates)


def enrichment_latency_by_build(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """For every build, when the first lookup that it matches arrived, and the seconds from build_dt to then."""
    keys = M.lookup_keys(lookups, F.min("received_at").alias("arrived"))
    first = M.all_matches(keys, builds, build_dates).groupBy("build_dt").agg(F.min("arrived").alias("first_received_at"))
    latency = epoch_seconds_from_ntz("first_received_at") - F.unix_date("build_dt").cast("long") * 86_400
    return builds.select("build_dt").distinct().join(first, "build_dt", "left").withColumn("latency_s", latency)


def location_reach(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Per week: events with a location, their locations, and how many of these are new or were there the week before."""
    keys = M.lookup_keys(lookups)
    located = M.all_matches(keys, builds, build_dates).filter("enc_location_id <> ''")
    located = kept(located.select(*M.KEY, "enc_location_id").distinct(), "located-keys")
    week = F.date_trunc("week", "event_date").cast("date").alias("week_start")

    events = M.expand(lookups, located.select(*M.KEY).distinct(), keys).select(week, "row_id").distinct()
    events = events.groupBy("week_start").agg(F.count("row_id").alias("events"))

    earlier = F.lag("week_start").over(Window.partitionBy("enc_location_id").orderBy("week_start"))
    seen = located.select(week, "enc_location_id").distinct().withColumn("earlier", earlier)
    reach = seen.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(F.isnull("earlier")).alias("new_locations"),
        F.count_if(F.date_add("earlier", 7) == F.col("week_start")).alias("returning_locations"),
    )
    return events.join(reach, "week_start")


def dictionary_intervals(builds: DataFrame) -> DataFrame:
    """From which build to which build each range pointed to a location, one row per unbroken run of builds.

    A range and location have one row per build at most in a window; builds are numbered in date order.
    """
    numbers = builds.select("build_dt").distinct().withColumn("_nth", F.row_number().over(Window.orderBy("build_dt")))
    held = builds.select("build_dt", *ASSIGNMENT).distinct().join(numbers, "build_dt")
    run = F.col("_nth") - F.row_number().over(Window.partitionBy(*ASSIGNMENT).orderBy("_nth"))
    return held.withColumn("_run", run).groupBy(*ASSIGNMENT, "_run").agg(
        F.min("build_dt").alias("first_build_dt"), F.max("build_dt").alias("last_build_dt"), F.count(F.lit(1)).alias("builds")
    ).drop("_run")

"""Dictionary builds that arrive late: publish them, and correct the events that were located without them.

Located events are a table that isn't rewritten. Corrections are added beside it, and readers put the newest one of an event
in place of its first location. Since the newest build that serves an event decides, late builds are
all that has to be matched, and only with the events of the days they serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofuse.operators import insights as I
from geofuse.operators import match as M
from geofuse.plans.publish import layout_dictionary
from geofuse.sources import store

PLACE = ["build_dt", "start_ip", "end_ip", "enc_location_id", "tier"]


def locate_events(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, root: str) -> None:
    """Publish the builds under root, and store one location for each event."""
    layout_dictionary(builds, f"{root}/ip_builds")
    store.replace(I.one_location_per_event(lookups, builds, build_dates), root, "event_locations")


def event_locations(spark: SparkSession, root: str) -> DataFrame:
    """All events with their locations as corrected so far."""
    events = store.read(spark, root, "event_locations")
    if store.current_path(spark, root, "corrections") is None:
        return events
    fixes = store.read(spark, root, "corrections").groupBy("row_id").agg(F.max_by(F.struct(*PLACE), "build_dt").alias("_fix"))
    fixed = [F.when(F.isnotnull("_fix"), F.col(f"_fix.{c}")).otherwise(F.col(c)).alias(c) for c in PLACE]
    return events.join(fixes, "row_id", "left").select("row_id", "ip_address", "event_ts", *fixed)


def backfill_builds(late: DataFrame, build_dates: DataFrame, root: str) -> DataFrame:
    """Publish late builds and correct the located events; returns a row for each correction.

    change: 'filled' if the event had no location, 'confirmed' if only its build or range is another, else 'moved'.
    Other builds aren't touched. After a stop, the next run corrects what is left; a further one finds nothing.
    """
    spark = late.sparkSession
    layout_dictionary(late, f"{root}/ip_builds")
    served = M.serving(build_dates.join(F.broadcast(late.select("build_dt").distinct()), "build_dt", "left_semi"))
    before = M.with_event_date(event_locations(spark, root)).join(served.dates(), "event_date", "left_semi")
    before = store.kept(before.drop("event_date"), "events-to-check")
    found = I.located(before.select("row_id", "ip_address", "event_ts"), late, build_dates).filter("build_dt IS NOT NULL")
    old = before.select("row_id", F.struct(*PLACE).alias("old"))
    both = found.select("row_id", F.struct(*PLACE).alias("new")).join(old, "row_id")
    wins = F.isnull("old.build_dt") | (F.col("new.build_dt") >= F.col("old.build_dt"))
    fixes = store.kept(both.filter(wins & ~F.col("new").eqNullSafe(F.col("old"))), "corrections")
    store.append(fixes.select("row_id", "new.*"), root, "corrections")

    same = (F.col("old.enc_location_id") == F.col("new.enc_location_id")) & F.col("old.tier").eqNullSafe(F.col("new.tier"))
    change = F.when(F.isnull("old.build_dt"), "filled").when(same, "confirmed").otherwise("moved")
    ends = [F.col(f"{when}.{c}").alias(f"{when}_{name}") for when in ("old", "new") for c, name in (("build_dt", "build_dt"), ("enc_location_id", "location"))]
    return fixes.select("row_id", *ends, change.alias("change"))

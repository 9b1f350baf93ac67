"""Visits: runs of events at one location without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.functions.timeconv import floor_div, ntz_epoch_micros
from geofuse.operators.skew import hot_keys

PAUSE_MINUTES = 30
#: From this part of all events on, a location is too busy for one task.
BUSY_SHARE = 0.01
PLACE = "enc_location_id"
VISIT_COLUMNS = [PLACE, "first_ts", "last_ts", "events"]


def _summed(rows: DataFrame) -> DataFrame:
    summary = F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count_distinct("row_id").alias("events")
    return rows.groupBy(PLACE, "_visit").agg(*summary).select(*VISIT_COLUMNS)


def _in_order(timed: DataFrame, pause: int) -> DataFrame:
    """Visits of locations whose events a task can put in order: events move once, to the task of their location."""
    order, whole = Window.partitionBy(PLACE).orderBy("_at"), Window.partitionBy(PLACE)
    rows = timed.withColumns({"_asked": F.max("_of").over(whole), "_before": F.lag("_at").over(order)}).filter("_asked")
    rows = rows.withColumn("_begins", F.when(F.isnull("_before") | (F.col("_at") - F.col("_before") > pause), F.col("_at")))
    return _summed(rows.withColumn("_visit", F.max("_begins").over(order)))


def _in_slots(timed: DataFrame, pause: int) -> DataFrame:
    """Visits of busy locations.

    Times are first reduced to slots as long as the pause, within which all events belong to one visit, so a busy
    location has a few slots a day to put in order, however many events it has.
    """
    timed = timed.withColumn("_slot", floor_div(F.col("_at"), pause))
    slots = timed.groupBy(PLACE, "_slot").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.max("_of").alias("_of"))
    order = Window.partitionBy(PLACE).orderBy("_slot")
    slots = slots.withColumns({"_asked": F.max("_of").over(Window.partitionBy(PLACE)), "_before": F.lag("_to").over(order)}).filter("_asked")
    begins = F.when(F.isnull("_before") | (F.col("_from") - F.col("_before") > pause), F.col("_from"))
    slots = slots.withColumn("_begins", begins).withColumn("_visit", F.max("_begins").over(order)).select(PLACE, "_slot", "_visit")
    return _summed(timed.join(slots, [PLACE, "_slot"]))


def location_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES, of: Column | None = None, share: float = BUSY_SHARE) -> DataFrame:
    """One row per visit: its location, first and last time, and how many different row_ids it has.

    events: enc_location_id, row_id, event_ts; repeated rows change nothing. Events that are as far apart as the
    pause still belong together. of: only locations with an event that meets this condition. share: from this part of all
    events on, a location counts as busy, and its events are spread over tasks.
    """
    asked = F.lit(True) if of is None else of
    timed = events.select(PLACE, "row_id", "event_ts", ntz_epoch_micros("event_ts").alias("_at"), asked.alias("_of"), F.xxhash64(PLACE).alias("_hash"))
    # Hashes are short to send. A location that shares a busy one's hash is only counted the other way.
    busy, pause = F.broadcast(hot_keys(timed, ["_hash"], share)), pause_minutes * 60_000_000
    return _in_slots(timed.join(busy, "_hash", "left_semi"), pause).unionByName(_in_order(timed.join(busy, "_hash", "left_anti"), pause))

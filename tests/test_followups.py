"""Late builds, changes of keys, many clients and visits, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F
from geofuse.operators import insights as I
from geofuse.operators.visits import location_visits
from geofuse.plans import backfill, clients
from geofuse.session import fresh_dir
from geofuse.sources.tables import DICTIONARY_COLUMNS
from geofuse.streaming.visits import current_visits, start_visits

A, B, D = dt.date(2026, 1, 5), dt.date(2026, 1, 7), dt.date(2026, 1, 12)
LOOKUPS = "row_id bigint, ip_address string, event_ts timestamp_ntz, received_at timestamp_ntz"
GUID, OTHER_GUID = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"


def dictionary(spark, ranges):
    kinds = {"build_dt": "date", "horizontal_accuracy": "bigint"}
    names = ["build_dt", "start_ip", "end_ip", "tier", "enc_location_id", "city"]
    rows = [dict(zip(names, r)) for r in ranges]
    return spark.createDataFrame([tuple(r.get(c) for c in DICTIONARY_COLUMNS) for r in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in DICTIONARY_COLUMNS))


@pytest.fixture(scope="module")
def tables(spark):
    builds = dictionary(spark, [
        (A, "10.0.0.0", "10.0.0.99", "T1", "old", "Here"), (A, "10.0.0.100", "10.0.0.199", None, "same", None),
        (B, "10.0.0.0", "10.0.0.99", "T1", "new", None), (B, "10.0.0.100", "10.0.0.150", None, "same", None), (B, "10.0.1.0", "10.0.1.9", "T2", "first", None),
        (D, "10.0.0.0", "10.0.1.9", "T3", "last", None),
    ])
    dates = spark.createDataFrame([(A, A, dt.date(2026, 1, 11)), (B, B, dt.date(2026, 1, 13)), (D, D, dt.date(2026, 1, 18))], "build_dt date, start_dt date, end_dt date")

    def day(n):
        return dt.datetime(2026, 1, n, 10)

    seen = [(1, "10.0.0.5", day(6)), (2, "10.0.0.5", day(8)), (3, "10.0.0.120", day(8)), (4, "10.0.1.5", day(8)), (5, "10.0.0.5", day(12)), (6, None, day(8)), (7, "10.0.9.9", day(8)), (2, "10.0.0.5", day(8))]
    return spark.createDataFrame([(*r, r[2]) for r in seen], LOOKUPS), builds, dates


def test_late_builds_correct_located_events(spark, tables):
    (lookups, builds, dates), root = tables, fresh_dir(spark, "test-backfill")
    late = builds.filter(F.col("build_dt") == B)
    backfill.locate_events(lookups, builds.filter(F.col("build_dt") != B), dates, root)
    found = {r.row_id: tuple(r)[1:] for r in backfill.backfill_builds(late, dates, root).collect()}
    assert found == {2: (A, "old", B, "new", "moved"), 3: (A, "same", B, "same", "confirmed"), 4: (None, None, B, "first", "filled")}
    now, whole = backfill.event_locations(spark, root), I.one_location_per_event(lookups, builds, dates)
    assert now.columns == whole.columns and sorted(now.collect(), key=str) == sorted(whole.collect(), key=str)
    assert backfill.backfill_builds(late, dates, root).count() == 0
    assert spark.read.parquet(f"{root}/ip_builds").count() == builds.count()


def slow_visits(events):
    found = set()
    for place in {p for p, _, _ in events}:
        times, run = sorted({t for p, _, t in events if p == place}), []
        for t in [*times, None]:
            if run and (t is None or t - run[-1] > dt.timedelta(minutes=30)):
                found.add((place, run[0], run[-1], len({i for p, i, at in events if p == place and run[0] <= at <= run[-1]})))
                run = []
            run.append(t)
    return found


def test_visits_equal_brute_force(spark):
    pick, start = random.Random(3), dt.datetime(1969, 12, 31, 12)
    events = [(pick.choice("ab"), pick.randrange(60), start + dt.timedelta(minutes=pick.randrange(2000), microseconds=pick.choice([0, 0, 1]))) for _ in range(150)]
    events += [("c", n, start + dt.timedelta(minutes=30 * n)) for n in range(5)] + events[:9]
    rows = spark.createDataFrame(events, "enc_location_id string, row_id bigint, event_ts timestamp_ntz")
    assert {tuple(r) for r in location_visits(rows).collect()} == slow_visits(events)
    for share in (0.2, 2.0):  # some locations are busy, none is
        assert {tuple(r) for r in location_visits(rows, share=share).collect()} == slow_visits(events)
        asked = location_visits(rows, of=F.col("row_id") == 59, share=share).collect()
        places = {p for p, i, _ in events if i == 59}
        assert {tuple(r) for r in asked} == {v for v in slow_visits(events) if v[0] in places}


def test_late_lookups_join_visits(spark, tables):
    _, builds, dates = tables
    root = fresh_dir(spark, "test-visits")

    def at(minutes):
        return dt.datetime(2026, 1, 14, 10) + dt.timedelta(minutes=minutes)

    batches = [[(1, at(0)), (2, at(50))], [(3, at(300))], [(4, at(25)), (2, at(50)), (1, at(40))]]
    seen = []
    for batch in batches:  # each is a start after a stop
        seen += [("last", *e) for e in batch]
        spark.createDataFrame([(i, "10.0.0.5", t, t) for i, t in batch], LOOKUPS).coalesce(1).write.mode("append").parquet(f"{root}/source")
        schema = spark.read.parquet(f"{root}/source").schema
        start_visits(spark, f"{root}/source", schema, builds, dates, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        assert {tuple(r) for r in current_visits(spark, f"{root}/out").collect()} == slow_visits(seen)

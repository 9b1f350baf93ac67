"""Results that must not depend on the session's zone, the form of a document or an empty day."""

from __future__ import annotations

import datetime as dt
import json

from geofuse.functions.timeconv import ntz_epoch_micros
from geofuse.plans.publish import daily_enrich_window
from geofuse.session import fresh_dir
from geofuse.sources import tables as T


def test_epoch_in_the_hour_that_clocks_skip(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.123456' t, timestamp_ntz'1969-12-31 23:59:59.5' u")
        got = row.select(ntz_epoch_micros("t"), ntz_epoch_micros("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == (dt.datetime(2026, 3, 8, 2, 30) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) + 123456
    assert got[1] == -500_000


def test_days_without_matches_and_reruns(spark, sf01):
    root, day = fresh_dir(spark, "test-daily"), dt.date(2026, 5, 12)
    lookups, builds, dates = T.ip_lookups(spark, sf01), T.ip_builds(spark, sf01), T.build_dates(spark, sf01)

    def run(rows):
        return daily_enrich_window(spark, rows, builds, dates, day, f"{root}/out", root).count()

    assert run(lookups.limit(0)) == 0
    assert run(lookups) == run(lookups) > 0
    assert run(lookups.limit(0)) == 0

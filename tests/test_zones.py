"""Wall clocks in the hour that a session's zone skips, and streams that stop midway."""

from __future__ import annotations

import datetime as dt

import pytest
from geofuse.operators.profile import approx_arrival_delay
from geofuse.session import fresh_dir
from geofuse.sources.tables import DICTIONARY_COLUMNS
from geofuse.streaming import enrich

SKIPPED = dt.datetime(2026, 3, 8, 2, 30)  # clocks go from 2:00 to 3:00 there on this day


@pytest.fixture
def los_angeles(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_delays_across_the_skipped_hour(spark, los_angeles):
    seen = spark.createDataFrame([(SKIPPED - dt.timedelta(hours=1), SKIPPED + dt.timedelta(minutes=30))], "event_ts timestamp_ntz, received_at timestamp_ntz")
    assert tuple(approx_arrival_delay(seen).first()) == (dt.date(2026, 3, 8), 1, 5400, 5400, 5400)


def test_running_totals_go_on_after_a_stop(spark):
    day, root = dt.date(2026, 1, 5), fresh_dir(spark, "test-stream")
    given = {"build_dt": day, "start_ip": "10.0.0.0", "end_ip": "10.0.0.255", "enc_location_id": "x"}
    types = {"build_dt": "date", "horizontal_accuracy": "bigint"}
    ranges = [given | {"tier": "T1"}, given | {"end_ip": "10.0.0.9"}]
    builds = spark.createDataFrame([tuple(r.get(c) for c in DICTIONARY_COLUMNS) for r in ranges], ", ".join(f"{c} {types.get(c, 'string')}" for c in DICTIONARY_COLUMNS))
    dates = spark.createDataFrame([(day, day, day)], "build_dt date, start_dt date, end_dt date")
    schema = "row_id bigint, ip_address string, event_ts timestamp_ntz"

    def arrive(*addresses):
        for a in addresses:  # a file, and so a batch, each
            spark.createDataFrame([(1, a, dt.datetime(2026, 1, 5))], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")

    def totals():
        enrich.start_enrichment(spark, f"{root}/in", schema, builds, dates, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return {r.tier: r.hits for r in enrich.tier_hits(spark, f"{root}/out").collect()}

    arrive("10.0.0.5", "10.0.0.50", "10.9.9.9")
    assert totals() == {"T0": 1, "T1": 2}
    after_first = spark.read.parquet(f"{root}/out/tier_hits/batch_id=0")
    assert after_first.count() in (0, 1, 2)
    arrive("10.0.0.6")
    assert totals() == totals() == {"T0": 2, "T1": 3}
    assert enrich.enriched(spark, f"{root}/out").count() == 5

"""Coverage reports, published dictionary and CSV loading on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geofuse.operators import dictionary as D
from geofuse.operators import match as M
from geofuse.operators import profile as P
from geofuse.plans.publish import enrich_published, publish_dictionary
from geofuse.session import fresh_dir
from geofuse.sources.tables import DICTIONARY_COLUMNS

A, B = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
V6 = "20010DB8" + "0" * 24


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [str(value) for value in row])


@pytest.fixture(scope="module")
def tables(spark):
    six = ("2001:db8::", "2001:db8::ff", V6, V6[:-2] + "ff")
    ranges = [
        (A, "10.0.0.0", "10.0.0.255", None, None, "T1", "wide", "US"), (A, "10.0.0.0", "10.0.0.63", None, None, "T2", "narrow", "US"),
        (B, "10.0.0.0", "10.0.0.255", None, None, None, "wide", "US"), (B, "10.0.1.0", "10.0.1.255", None, None, "T1", "next", "CA"),
        (A, *six, "T3", "six", "DE"),
    ]
    names = ["build_dt", "start_ip", "end_ip", "start_ip_int_hex", "end_ip_int_hex", "tier", "enc_location_id", "country_code"]
    builds = spark.createDataFrame(ranges, "build_dt date, " + ", ".join(f"{n} string" for n in names[1:]))
    rest = {c: F.lit(None).cast("bigint" if c == "horizontal_accuracy" else "string") for c in DICTIONARY_COLUMNS if c not in names}
    dates = spark.createDataFrame([(A, A, dt.date(2026, 1, 11)), (B, B, dt.date(2026, 1, 18))], "build_dt date, start_dt date, end_dt date")
    first, second, unserved = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 13), dt.datetime(2026, 1, 25)
    lookups = [
        (1, "10.0.0.9", first), (1, "10.0.0.9", first), (2, "10.0.0.200", second), (3, "10.0.1.7", first), (4, "10.0.1.8", unserved),
        (5, "2001:DB8::1", first), (6, "2001:db8::ffff", first), (7, "2001:db8::zz", first), (8, None, first), (9, "10.0.0.9", None), (10, "unknown", first),
    ]
    seen = spark.createDataFrame(lookups, "row_id bigint, ip_address string, event_ts timestamp_ntz")
    return seen, builds.withColumns(rest).select(*DICTIONARY_COLUMNS), dates


def test_every_lookup_has_one_outcome(tables):
    assert rows(M.outcome_counts(*tables)) == [("invalid", 4), ("matched", 4), ("unmatched", 3)]
    assert rows(P.job_counts(*tables)) == [(11, 6, 6, 5)]
    assert rows(P.tier_hits(*tables)) == [("T0", 1), ("T1", 2), ("T2", 2), ("T3", 1)]
    reasons = {r.row_id: r.reason for r in M.unmatched_rows(*tables).collect()}
    assert reasons == {3: "no_range", 4: "no_build", 6: "no_range", 7: "invalid", 8: "null_ip", 9: "null_ts", 10: "invalid"}


def test_coverage_by_family_and_build(tables):
    assert rows(M.coverage_counts(*tables)) == [("v4", 7, 3, 5), ("v6", 3, 1, 1)]
    assert rows(P.match_rate_by_build(*tables)) == [(A, "v4", 4, 2, 0.5), (A, "v6", 3, 1, 1 / 3), (B, "v4", 1, 1, 1.0)]


def test_gaps_of_the_dictionary(tables):
    assert rows(P.top_unmatched_blocks(*tables)) == [("10.0.1.0/24", 2, 2)]
    assert rows(M.except_seen(*tables)) == [("2001:db8::ffff",), ("2001:db8::zz",)]


def test_latest_build_ignores_event_dates(tables):
    got = {r.ip_address: (r.build_dt, r.end_ip, r.tier, r.enc_location_id) for r in M.latest_build_per_ip(*tables[:2]).collect()}
    wide, after = (B, "10.0.0.255", None, "wide"), (B, "10.0.1.255", "T1", "next")
    assert got == {"10.0.0.9": wide, "10.0.0.200": wide, "10.0.1.7": after, "10.0.1.8": after}


def test_places_count_rows_events_and_addresses(tables):
    assert rows(P.geo_rollup(*tables)) == [(A, "DE", None, None, 1, 1, 1), (A, "US", None, None, 4, 1, 1), (B, "US", None, None, 1, 1, 1)]
    assert rows(P.approx_distinct_ips_per_build(*tables)) == [(A, 2, 2), (B, 1, 1)]


def test_churn_between_builds(tables):
    got = {(r.start_ip, r.end_ip): r.change for r in D.dictionary_churn(tables[1]).collect()}
    assert got == {
        ("10.0.0.0", "10.0.0.255"): "changed", ("10.0.0.0", "10.0.0.63"): "removed",
        ("10.0.1.0", "10.0.1.255"): "added", ("2001:db8::", "2001:db8::ff"): "removed",
    }


def test_a_callers_table_is_enriched_from_published_tables(spark, tables):
    root, builds = fresh_dir(spark, "test-published"), tables[1]
    turned = builds.filter("enc_location_id = 'next'").withColumns({"start_ip": F.col("end_ip"), "end_ip": F.col("start_ip")})
    delivered = builds.unionByName(builds.filter("enc_location_id = 'narrow'")).unionByName(turned)
    for _ in range(2):  # a rerun leaves the same tables
        assert publish_dictionary(delivered, tables[2], root).count() == 1
    assert rows(spark.read.parquet(f"{root}/quarantine").select("enc_location_id", "reason")) == [("narrow", "duplicate"), ("next", "reversed")]

    start = 1_767_571_200_000  # the first millisecond that build A serves
    caller = spark.createDataFrame([(1, "10.0.0.9", start), (2, "10.0.0.9", start - 1), (3, "2001:db8::1", start + 1999), (4, "10.0.0.9", None)], "k long, addr string, ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows(enrich_published(caller, root, "k", "addr", "ms", "epoch_ms").select("k", "addr", "event_s", "enc_location_id", "country_code"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    second = start // 1000
    assert got == [(1, "10.0.0.9", second, "narrow", "US"), (1, "10.0.0.9", second, "wide", "US"), (3, "2001:db8::1", second + 1, "six", "DE")]

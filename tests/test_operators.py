"""Operator properties on small frames built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import ipaddress

from pyspark.sql import functions as F

from geofuse.functions.ipaddr import ipv6_hex, with_ipv6_hex
from geofuse.functions.timeconv import epoch_seconds_from_ms, epoch_seconds_from_ntz, utc_date_from_seconds
from geofuse.operators import match as M
from geofuse.operators.rangejoin import level_counts, prefix_range_join
from geofuse.operators.skew import salted_join
from geofuse.sources import tables as T

V6_CASES = ["::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0:0:0:0:0:1", "2001::db8::1", " 2001:db8::1", "::ffff:10.0.3.152",
            "fe80::1%eth0", "2001:db8:::1", "1:2:3:4:5:6:7::", "12345::", "g::1", ":", ":::", "::1.2.3.4", "1:2", ""]


def _py_hex(s):
    try:
        return None if "%" in s else "%032X" % int(ipaddress.IPv6Address(s))
    except ValueError:
        return None


def test_ipv6_hex_both_forms_agree_with_ipaddress(spark):
    df = spark.createDataFrame([(c,) for c in V6_CASES], "s string")
    single = [r[0] for r in df.select(ipv6_hex("s")).collect()]
    staged = [r[0] for r in with_ipv6_hex(df, "s", "h").select("h").collect()]
    want = [_py_hex(c) for c in V6_CASES]
    assert single == want and staged == want


def test_time_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(1969, 12, 31, 23, 59, 59, 500000), -1500), (dt.datetime(2026, 5, 12, 0, 0, 0), 1778544000123)],
            "ts timestamp_ntz, ms bigint",
        )
        rows = df.select(epoch_seconds_from_ntz("ts"), epoch_seconds_from_ms("ms"), utc_date_from_seconds(epoch_seconds_from_ms("ms"))).collect()
        assert [tuple(r) for r in rows] == [(-1, -2, dt.date(1969, 12, 31)), (1778544000, 1778544000, dt.date(2026, 5, 12))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: one key holds most of the big side.
    big = spark.range(0, 3000).select((F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.col("id").cast("string"))).alias("k"), F.col("id"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 9)], "k string, v int")
    hot = spark.createDataFrame([("hot",)], "k string")
    salted = salted_join(big, small, ["k"], hot, spread_cols=["id"], buckets=8)
    plain = big.join(small, "k")
    assert sorted(map(tuple, salted.select("k", "id", "v").collect())) == sorted(map(tuple, plain.select("k", "id", "v").collect()))


def test_range_join_shuffle_path_equals_broadcast_path(spark, sf01):
    from geofuse.operators.dictionary import v4_ranges

    ranges = v4_ranges(T.ip_builds(spark, sf01))
    counts = level_counts(ranges)
    probes = spark.createDataFrame([("0A000101", 1), ("0A000001", 1), ("0A00FFFF", 1), ("FFFFFFFF", 1)], "v string, _k int")
    r = ranges.withColumn("_k", F.lit(1))
    b = prefix_range_join(probes, r, "v", ["_k"], counts=counts, broadcast_rows=10**9)
    s = prefix_range_join(probes, r, "v", ["_k"], counts=counts, broadcast_rows=0)
    cols = ["v", "build_dt", "start_ip", "end_ip"]
    assert sorted(map(tuple, b.select(*cols).collect())) == sorted(map(tuple, s.select(*cols).collect()))


def test_cascade_scopes_on_odd_rows(spark):
    # Made-up dictionary: a narrow range in build A and a wide one in build B; one address seen in both weeks.
    builds = spark.createDataFrame(
        [
            (dt.date(2026, 1, 5), "2001:db8::", "x", "20010DB8000000000000000000000000", "20010DB800000000FFFFFFFFFFFFFFFF", "T1", "narrow"),
            (dt.date(2026, 1, 12), "2001::", "y", "20010000000000000000000000000000", "2001FFFFFFFFFFFFFFFFFFFFFFFFFFFF", "T2", "wide"),
            (dt.date(2026, 1, 12), "2001::", "y", "20010000000000000000000000000000", "2001FFFFFFFFFFFFFFFFFFFFFFFFFFFF", "T2", "wide"),
        ],
        "build_dt date, start_ip string, end_ip string, start_ip_int_hex string, end_ip_int_hex string, tier string, enc_location_id string",
    )
    dates = spark.createDataFrame(
        [(dt.date(2026, 1, 5), dt.date(2026, 1, 5), dt.date(2026, 1, 11)), (dt.date(2026, 1, 12), dt.date(2026, 1, 12), dt.date(2026, 1, 18)),
         (dt.date(2026, 1, 19), dt.date(2026, 1, 25), dt.date(2026, 1, 19))],
        "build_dt date, start_dt date, end_dt date",
    )
    lookups = spark.createDataFrame(
        [(1, "2001:DB8::1", dt.datetime(2026, 1, 11, 23, 59, 59)), (2, "2001:DB8::1", dt.datetime(2026, 1, 12, 0, 0, 0)),
         (2, "2001:DB8::1", dt.datetime(2026, 1, 12, 0, 0, 0)), (3, "2001:db8::1%eth0", dt.datetime(2026, 1, 6)),
         (4, None, dt.datetime(2026, 1, 6)), (5, "2001:db8::2", None), (6, "2001:db8::3", dt.datetime(2026, 1, 20))],
        "row_id bigint, ip_address string, event_ts timestamp_ntz",
    )
    cascade = M.match_ipv6(lookups, builds, dates, "ip").select("row_id", "enc_location_id").collect()
    by_build = M.match_ipv6(lookups, builds, dates, "ip_build").select("row_id", "enc_location_id").collect()
    assert sorted(map(tuple, cascade)) == [(1, "narrow")]
    assert sorted(map(tuple, by_build)) == [(1, "narrow"), (2, "wide"), (2, "wide"), (2, "wide"), (2, "wide")]
    reasons = dict(map(tuple, M.unmatched_rows(lookups, builds, dates).select("row_id", "reason").collect()))
    assert reasons == {2: "no_range", 3: "invalid", 4: "null_ip", 5: "null_ts", 6: "no_build"}

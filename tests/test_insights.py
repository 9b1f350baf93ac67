"""Reports, views, SQL functions and key rotation on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from geofuse.functions import codecs as C
from geofuse.functions import sqlfuncs
from geofuse.operators import insights as I
from geofuse.operators.views import view_spans
from geofuse.sources.tables import DICTIONARY_COLUMNS

KEY, OTHER = bytes(range(16)), bytes(range(1, 17))
A, B, D = dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)
V6 = "20010DB8" + "0" * 24


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [str(value) for value in row])


@pytest.fixture(scope="module")
def tables(spark):
    ranges = [
        (A, "10.0.0.0", "10.0.0.255", None, None, "T1", "wide"), (A, "10.0.0.0", "10.0.0.63", None, None, "T1", "narrow"),
        (A, "10.0.0.0", "10.0.0.63", None, None, "T1", "narrow"), (B, "10.0.0.0", "10.0.0.255", None, None, None, "wide"),
        (D, "10.0.0.0", "10.0.0.63", None, None, "T1", "narrow"), (B, "2001:db8::", "2001:db8::ff", V6, V6[:-2] + "ff", "T2", "six"),
    ]
    names = ["build_dt", "start_ip", "end_ip", "start_ip_int_hex", "end_ip_int_hex", "tier", "enc_location_id"]
    builds = spark.createDataFrame(ranges, "build_dt date, " + ", ".join(f"{n} string" for n in names[1:]))
    rest = {c: F.lit(None).cast("bigint" if c == "horizontal_accuracy" else "string") for c in DICTIONARY_COLUMNS if c not in names}
    dates = spark.createDataFrame([(A, A, dt.date(2026, 1, 11)), (B, B, dt.date(2026, 1, 18))], "build_dt date, start_dt date, end_dt date")
    day = dt.datetime
    lookups = [
        (1, "10.0.0.9", day(2026, 1, 6), day(2026, 1, 6, 0, 0, 1)), (1, "10.0.0.9", day(2026, 1, 6), day(2026, 1, 6, 0, 0, 1)),
        (2, "10.0.0.9", day(2026, 1, 6), day(2026, 1, 7)), (2, "9.9.9.9", day(2026, 1, 6), day(2026, 1, 8)),
        (3, "2001:DB8::1", day(2026, 1, 13), day(2026, 1, 11, 23, 59, 59, 500000)), (4, None, None, day(2026, 1, 6)),
        (5, "10.0.0.200", day(2026, 1, 14), day(2026, 1, 14)),
    ]
    seen = spark.createDataFrame(lookups, "row_id bigint, ip_address string, event_ts timestamp_ntz, received_at timestamp_ntz")
    return seen, builds.withColumns(rest).select(*DICTIONARY_COLUMNS), dates


def test_one_location_per_event(tables):
    got = {r.row_id: (r.ip_address, r.build_dt, r.enc_location_id, r.tier) for r in I.one_location_per_event(*tables).collect()}
    assert got == {
        1: ("10.0.0.9", A, "narrow", "T1"), 2: ("9.9.9.9", None, None, None), 3: ("2001:DB8::1", B, "six", "T2"),
        4: (None, None, None, None), 5: ("10.0.0.200", B, "wide", None),
    }


def test_latency_counts_from_arrival(tables):
    got = {r.build_dt: r.latency_s for r in I.enrichment_latency_by_build(*tables).collect()}
    assert got == {A: 86_401, B: -1, D: None}


def test_location_reach(tables):
    assert rows(I.location_reach(*tables)) == [(A, 2, 2, 2, 0), (B, 2, 2, 1, 1)]


def test_intervals_break_where_a_build_lacks_the_range(tables):
    got = rows(I.dictionary_intervals(tables[1]).select("enc_location_id", "first_build_dt", "last_build_dt", "builds"))
    assert got == [("narrow", A, A, 1), ("narrow", D, D, 1), ("six", B, B, 1), ("wide", A, B, 2)]


def test_views_can_be_read_by_name(spark, tables):
    assert rows(view_spans(*tables[1:])) == [("build_dates", 2, A, B), ("builds", 6, A, D), ("builds_ipv4_exploded", 256 + 64 + 256 + 64, A, D)]
    assert spark.sql("select count(*) from builds where tier is null").first()[0] == 1


def test_sql_functions_agree_with_the_column_codecs(spark):
    sqlfuncs.register(spark)
    guid = "11111111-1111-1111-1111-111111111111"
    df = spark.createDataFrame([("ID-é-1",), (None,)], "p string").withColumn("stored", C.encrypt_id("p", KEY))
    args = {"k": F.lit(bytearray(KEY)), "o": F.lit(bytearray(OTHER)), "g": guid}
    made = spark.sql(
        """select p, decrypt_location(stored, :k) back, decrypt_location(stored, :o) wrong, encrypt_location(p, :k) again,
        encode_location_token(stored, :k, :o, 77, 11) token, stable_id_of_stored(stored, :k, :g, 1, 11, 'T0') a, stable_location_id(p, :g, 1, 11, 'T0') b
        from {df}""", args=args, df=df)
    made = made.withColumn("plain", C.decrypt_id("again", KEY)).withColumn("opened", C.decode_token("token", OTHER))
    both = spark.sql("select *, decode_location_token(token, :o) t, decode_location_token(token, :k) other from {made}", args=args, made=made).collect()
    one, none = sorted(both, key=lambda r: r.p is None)
    want = "T0-" + str(uuid.uuid5(uuid.UUID(guid), "111" + one.p))
    assert (one.back, one.wrong, one.plain, one.a, one.b) == (one.p, None, one.p, want, want)
    assert one.t == one.opened and tuple(one.t) == (one.p, 77, 11, "T0")
    assert one.other is None or one.other.location_id is None
    assert (none.back, none.again, none.token, none.a, none.b, none.t) == (None,) * 6

"""IPv4 ranges as blocks of addresses, and matching from a stored address table."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import ipv4_blocks
from geofuse.operators import dictionary as D
from geofuse.operators import match as M
from geofuse.plans.publish import store_addresses
from geofuse.session import fresh_dir
from geofuse.sources.tables import DICTIONARY_COLUMNS

DAY = dt.date(2026, 1, 5)


def dictionary(spark, ranges):
    rest = {c: F.lit(None).cast("bigint" if c == "horizontal_accuracy" else "string") for c in DICTIONARY_COLUMNS if c not in ("build_dt", "start_ip", "end_ip")}
    return spark.createDataFrame([(DAY, *r) for r in ranges], "build_dt date, start_ip string, end_ip string").withColumns(rest).select(*DICTIONARY_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark):
    """Random ranges around one place, the whole address space, repeated, reversed and malformed ones."""
    pick, base = random.Random(1), int(ipaddress.ip_address("10.1.0.0"))
    ends = [sorted(base + pick.randrange(3000) for _ in range(2)) for _ in range(60)]
    ranges = [tuple(str(ipaddress.ip_address(e)) for e in r) for r in ends]
    ranges += [ranges[0], ("0.0.0.0", "255.255.255.255"), ("10.1.0.9", "10.1.0.1"), ("10.1.0.01", "10.1.0.9"), ("::1", "::2")]
    dates = spark.createDataFrame([(DAY, DAY, DAY)], "build_dt date, start_dt date, end_dt date")
    asked = [str(ipaddress.ip_address(base + pick.randrange(3100))) for _ in range(300)] + ["0.0.0.0", "255.255.255.255", "10.1.0.07", " 10.1.0.7", None, "x"]
    seen = spark.createDataFrame([(n, a, dt.datetime(2026, 1, 5, 12)) for n, a in enumerate(asked)], "row_id bigint, ip_address string, event_ts timestamp_ntz")
    return seen, dictionary(spark, ranges), dates


def test_blocks_are_those_of_the_standard_library(spark):
    pick = random.Random(2)
    ends = [sorted(pick.randrange(1 << pick.choice([3, 8, 32])) for _ in range(2)) for _ in range(400)] + [[0, 2**32 - 1], [0, 0], [2**32 - 1] * 2, [1, 2**32 - 2]]
    found = spark.createDataFrame([(n, *e) for n, e in enumerate(ends)], "n int, low long, high long").select("n", ipv4_blocks("low", "high").alias("b")).collect()
    for r in found:
        nets = ipaddress.summarize_address_range(*(ipaddress.IPv4Address(e) for e in ends[r.n]))
        assert sorted((b.block << b.bits, b.bits) for b in r.b) == [(int(n.network_address), 32 - n.prefixlen) for n in nets]


def test_every_method_matches_the_same_rows(spark, tables):
    seen, builds, dates = tables
    found = sorted((r.row_id, r.start_ip, r.end_ip) for r in M.match_ipv4(*tables).collect())
    usable = [r for r in builds.select("start_ip", "end_ip").collect() if r.start_ip not in ("10.1.0.9", "10.1.0.01", "::1")]
    number = {r: tuple(int(ipaddress.ip_address(e)) for e in r) for r in usable}
    asked = {r.row_id: int(ipaddress.ip_address(r.ip_address)) for r in seen.collect() if r.ip_address and r.ip_address[:1] != " " and r.ip_address not in ("x", "10.1.0.07")}
    assert found == sorted((n, *r) for n, v in asked.items() for r in usable if number[r][0] <= v <= number[r][1])
    assert found == sorted((r.row_id, r.start_ip, r.end_ip) for r in M.match_ipv4_ranges(*tables).collect())


def test_the_address_table_is_not_shuffled(spark, tables):
    seen, builds, dates = tables
    narrow = builds.filter("start_ip <> '0.0.0.0'")
    addresses = store_addresses(narrow, "test_addresses", fresh_dir(spark, "test-addresses"), buckets=4)
    keys = M.lookup_keys(seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        hits = keys.withColumn("build_dt", F.col("event_date")).join(addresses, ["build_dt", "ip_address"])
        plan = hits._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        found = M.match_ipv4(seen, narrow, dates, "addresses", addresses)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, M.match_ipv4(seen, narrow, dates).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE test_addresses")  # its files stay


def test_wide_ranges_are_listed_in_stretches(spark, tables):
    wide = dictionary(spark, [("10.0.255.250", "10.5.0.3"), ("10.0.255.250", "10.5.0.3"), ("1.2.3.4", "1.2.3.4")])
    found = D.explode_ipv4(wide).agg(F.count("*"), F.count_distinct("ip_address"), F.min("ip_address"), F.max("ip_address")).first()
    assert tuple(found) == (4 * 65536 + 6 + 4 + 1, 4 * 65536 + 6 + 4 + 1, "1.2.3.4", "10.5.0.3")

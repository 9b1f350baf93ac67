"""Exported networks against a sweep in plain Python, and repaired addresses."""

from __future__ import annotations

import datetime as dt
import ipaddress as ip
import random

from pyspark.sql import functions as F

from geofuse.functions.ipaddr import next_hex, previous_hex, with_repaired_ip
from geofuse.operators.networks import export_networks
from geofuse.operators.recovery import recover_lookups
from geofuse.sources.tables import DICTIONARY_COLUMNS

A, B = dt.date(2026, 1, 5), dt.date(2026, 1, 12)


def dictionary(spark, ranges):
    """Ranges given as build, first and last address, tier and location."""
    kinds = {"build_dt": "date", "horizontal_accuracy": "bigint"}
    rows = []
    for build, low, high, tier, place in ranges:
        ends = (str(low), str(high)) if low.version == 4 else (low.exploded, high.exploded)
        given = dict(build_dt=build, start_ip=ends[0], end_ip=ends[1], tier=tier, enc_location_id=place)
        if low.version == 6:
            given |= dict(start_ip_int_hex=f"{int(low):032x}", end_ip_int_hex=f"{int(high):032X}")
        rows.append(tuple(given.get(c) for c in DICTIONARY_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in DICTIONARY_COLUMNS))


def dates(spark):
    return spark.createDataFrame([(d, d, d + dt.timedelta(days=6)) for d in (A, B)], "build_dt date, start_dt date, end_dt date")


def swept(ranges):
    """The fewest blocks, from one pass over all ends of a build's ranges."""
    found = set()
    for key in {(build, low.version) for build, low, *_ in ranges}:
        own = [r for r in ranges if (r[0], r[1].version) == key]
        address = type(own[0][1])
        cuts = sorted({int(r[1]) for r in own} | {int(r[2]) + 1 for r in own})
        runs = []
        for at, end in zip(cuts, cuts[1:]):
            around = [r for r in own if int(r[1]) <= at <= int(r[2])]
            if not around:
                continue
            text = str if key[1] == 4 else (lambda x: x.exploded)
            best = min(around, key=lambda r: (int(r[2]) - int(r[1]), text(r[1]), text(r[2]), r[4], r[3] is None, r[3] or ""))
            if runs and runs[-1][1] == at and runs[-1][2] == (best[4], best[3]):
                runs[-1][1] = end
            else:
                runs.append([at, end, (best[4], best[3])])
        for at, end, owner in runs:
            found |= {(key[0], n.network_address.exploded, n.prefixlen, *owner) for n in ip.summarize_address_range(address(at), address(end - 1))}
    return found


def test_networks_equal_a_sweep(spark):
    pick, ranges = random.Random(5), []
    for build in (A, B):
        for address, starts, widths in (
            (ip.IPv4Address, [0x0A00FF80, 0x0A010000, 0x0A03FFFF], [1, 2, 60, 256, 3 << 16]),
            (ip.IPv6Address, [0x20010DB8 << 96, (0x20010DB9 << 96) - 300], [1, 2, 77, 1 << 64, 1 << 96, 5 << 96]),
        ):
            for _ in range(25):
                low = pick.choice(starts) + pick.randrange(300)
                high = low + pick.choice(widths) - 1
                if pick.random() < 0.3:  # whole parcels
                    unit = 1 << (16 if address is ip.IPv4Address else 96)
                    low = low // unit * unit
                    high = low + unit * pick.randrange(1, 4) - 1
                ranges.append((build, address(low), address(high), pick.choice(["T1", None]), pick.choice("ab")))
    ranges += [(A, ip.IPv4Address(0), ip.IPv4Address(2**32 - 1), "T3", "all"), (B, ip.IPv6Address(0), ip.IPv6Address(2**128 - 1), None, "all")]
    got = [tuple(r) for r in export_networks(dictionary(spark, ranges + ranges[:3]), dates(spark)).collect()]
    assert len(got) == len(set(got)) and set(got) == swept(ranges)


def test_the_whole_address_space_is_one_network(spark):
    one = [(A, ip.IPv4Address(0), ip.IPv4Address(2**32 - 1), None, "x")]
    assert [tuple(r) for r in export_networks(dictionary(spark, one), dates(spark)).collect()] == [(A, "0.0.0.0", 0, "x", None)]
    assert export_networks(dictionary(spark, []), dates(spark)).collect() == []


def test_neighbouring_hex_values(spark):
    rows = spark.createDataFrame([("00FF",), ("0000",), ("FFFF",), ("9A00",)], "x string")
    got = {r.x: (r.n, r.p) for r in rows.select("x", next_hex("x").alias("n"), previous_hex("x").alias("p")).collect()}
    assert got == {"00FF": ("0100", "00FE"), "0000": ("0001", None), "FFFF": (None, "FFFE"), "9A00": ("9A01", "99FF")}


def test_repaired_addresses(spark):
    texts = {
        " 10.0.0.7\t": "10.0.0.7", "10.0.0.7, 9.9.9.9": "10.0.0.7", "010.000.00.07": "10.0.0.7", "::FFFF:10.0.0.7": "10.0.0.7",
        "0:0:0:0:0:ffff:0a00:0007\n": "10.0.0.7", "2001:db8::1 ": "2001:db8::1", "10.0.0": "10.0.0", "": "", ",10.0.0.7": "", "::ffff:1:2:3": "::ffff:1:2:3", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "ip string")
    assert {r.ip: r.fixed for r in with_repaired_ip(rows, "ip", "fixed").collect()} == texts


def test_recovered_lookups_had_no_match_before(spark):
    ranges = [
        (A, ip.IPv4Address("10.0.0.0"), ip.IPv4Address("10.0.0.255"), "T1", "four"), (A, ip.IPv4Address("10.0.0.0"), ip.IPv4Address("10.0.0.9"), None, "near"),
        (A, ip.IPv6Address("::ffff:9.0.0.0"), ip.IPv6Address("::ffff:9.0.0.9"), "T2", "mapped"), (A, ip.IPv6Address("2001:db8::"), ip.IPv6Address("2001:db8::9"), "T2", "six"),
        (A, ip.IPv4Address("9.0.0.0"), ip.IPv4Address("9.0.0.9"), "T2", "nine"),
    ]
    day = dt.datetime(2026, 1, 6)
    seen = [(1, "10.0.0.200", day), (2, "10.0.0.007", day), (2, "10.0.0.007", day), (3, "::ffff:9.0.0.1", day), (4, " 2001:db8::1", day), (5, None, day), (6, "10.0.0.07", None), (7, "x ", day)]
    lookups = spark.createDataFrame(seen, "row_id bigint, ip_address string, event_ts timestamp_ntz").withColumn("repaired", F.lit(1))
    got = recover_lookups(lookups, dictionary(spark, ranges), dates(spark)).collect()
    assert sorted((r.row_id, r.repaired_ip, r.enc_location_id) for r in got) == [(2, "10.0.0.7", "four")] * 2 + [(2, "10.0.0.7", "near")] * 2 + [(4, "2001:db8::1", "six")]

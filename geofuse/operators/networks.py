"""The dictionary as networks, for routers, caches and edge servers that know no overlapping ranges.

An address belongs to the narrowest range that covers it. The ends of all ranges cut the address space into segments
with one owner each, which a range join finds by the segment's first address. Neighbouring segments with the same
location are joined, and what results is split into aligned blocks.

Neighbours are looked for in parcels of the address space, so that no task has to sort a whole build. A block can only be
larger than a parcel if it is made of whole ones, and just those meet in a second step.
Addresses are hex texts of fixed width, whose order is that of the numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import hex_to_ipv6, long_to_ipv4, next_hex, previous_hex
from geofuse.operators.dictionary import v4_ranges, v6_ranges, validate_dictionary
from geofuse.operators.insights import range_size
from geofuse.operators.rangejoin import prefix_range_join
from geofuse.sources.store import kept


@dataclass(frozen=True)
class Family:
    """Hex digits of an address, and of the prefix that all addresses of a parcel share."""

    digits: int
    parcel: int

    def first(self, prefix: Column) -> Column:
        return F.rpad(prefix, self.digits, "0")

    def last(self, prefix: Column) -> Column:
        return F.rpad(prefix, self.digits, "F")


IPV4, IPV6 = Family(8, 4), Family(32, 8)


def _segments(ranges: DataFrame, family: Family) -> DataFrame:
    """build_dt, parcel, first, last, whole: the space between the ends of ranges, in order and without gaps.

    Every parcel with an end in it, and the one after it, has a segment that starts with it. A parcel without
    any other end is whole, and its segment goes on to the next parcel that has one.
    """
    ends = ranges.select("build_dt", F.explode(F.array("lo", next_hex("hi"))).alias("end")).filter("end IS NOT NULL").distinct()
    parcel = F.substring("end", 1, family.parcel)
    starts = F.array("end", family.first(parcel), family.first(next_hex(parcel)))
    points = ends.select("build_dt", F.explode(starts).alias("first")).filter("first IS NOT NULL").distinct()
    points = points.withColumn("parcel", F.substring("first", 1, family.parcel))

    order = Window.partitionBy("build_dt", "parcel").orderBy("first")
    points = points.withColumns({"_next": F.lead("first").over(order), "_leads": F.lag("first").over(order).isNull()})
    points = kept(points.withColumn("whole", F.isnull("_next") & F.col("_leads")), "segment-starts")
    parts = points.filter("NOT whole").withColumn("last", F.coalesce(previous_hex("_next"), family.last(F.col("parcel"))))
    following = F.lead("first").over(Window.partitionBy("build_dt").orderBy("first"))
    wholes = points.filter("_leads").withColumn("_next", following).filter("whole")
    wholes = wholes.withColumn("last", F.coalesce(previous_hex("_next"), F.lit("F" * family.digits)))
    return parts.unionByName(wholes).drop("_next", "_leads")


def _owned(segments: DataFrame, ranges: DataFrame) -> DataFrame:
    """Segments with the location and tier of the narrowest range around them; those without a range go."""
    high, low = range_size(F.lpad("lo", 32, "0"), F.lpad("hi", 32, "0"))
    order = [high.alias("high"), low.alias("low"), "start_ip", "end_ip", "enc_location_id", F.isnull("tier").alias("no_tier"), "tier"]
    around = prefix_range_join(segments, ranges, "first", ["build_dt"])
    best = around.groupBy(*segments.columns).agg(F.min(F.struct(*order)).alias("best"))
    return best.select(*segments.columns, F.struct("best.enc_location_id", "best.tier").alias("owner"))


def _joined(segments: DataFrame, within: list[str]) -> DataFrame:
    """Neighbours with the same owner as one segment."""
    order = Window.partitionBy(*within).orderBy("first")
    before = F.lag(F.struct("last", "owner")).over(order)
    goes_on = (next_hex("_before.last") == F.col("first")) & F.col("_before.owner").eqNullSafe(F.col("owner"))
    runs = segments.withColumn("_before", before).withColumn("_new", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy(*within, "_run", "owner").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def _bits(value: Column, digits: int) -> Column:
    """Binary digits of a hex text, 64 at a time."""
    parts = [(at, min(16, digits - at)) for at in range(0, digits, 16)]
    return F.concat(*(F.lpad(F.conv(F.substring(value, at + 1, n), 16, 2), 4 * n, "0") for at, n in parts))


def _blocks(segments: DataFrame, family: Family) -> DataFrame:
    """One row for each of the fewest aligned blocks that make up a segment: its first address in bits, and prefix_len.

    In the binary tree of all addresses, the paths to the addresses just before and after a segment part at some node.
    Below it, the blocks are what lies to the right of the first path and to the left of the second.
    One more digit in front gives the first and last address a neighbour as well.
    """
    size = 4 * (family.digits + 1)
    ends = {"_low": previous_hex(F.concat(F.lit("1"), "first")), "_high": next_hex(F.concat(F.lit("1"), "last"))}
    paths = segments.withColumns(ends).withColumns({c: _bits(F.col(c), family.digits + 1) for c in ends})

    def bit(path: str, at: Column) -> Column:
        return F.col(path).substr(at, F.lit(1))

    parted = F.array_position(F.transform(F.sequence(F.lit(1), F.lit(size)), lambda at: bit("_low", at) != bit("_high", at)), True)
    paths = paths.withColumn("_below", F.sequence(parted.cast("int") + 1, F.lit(size)))

    def beside(path: str, own: str, other: str) -> Column:
        def block(at: Column) -> Column:
            start = F.rpad(F.concat(F.col(path).substr(F.lit(1), at - 1), F.lit(other)), size, "0")
            return F.when(bit(path, at) == own, F.struct((at - 4).alias("prefix_len"), F.substring(start, 5, size).alias("bits")))

        return F.transform("_below", block)

    blocks = F.array_compact(F.concat(beside("_low", "0", "1"), beside("_high", "1", "0")))
    return paths.select("build_dt", "owner", F.explode(blocks).alias("_b")).select("build_dt", "_b.*", "owner.*")


def _networks(ranges: DataFrame, family: Family) -> DataFrame:
    segments = _owned(_segments(ranges, family), ranges.select("build_dt", "lo", "hi", "lvl", "pfx", "start_ip", "end_ip", "enc_location_id", "tier"))
    segments = kept(segments, "owned-segments")
    parts = _joined(segments.filter("NOT whole"), ["build_dt", "parcel"])
    full = (F.col("first") == family.first(F.col("parcel"))) & (F.col("last") == family.last(F.col("parcel")))
    parts = kept(parts.withColumn("whole", full), "joined-segments")
    wholes = parts.filter("whole").unionByName(segments.filter("whole")).drop("parcel", "whole")
    return _blocks(parts.filter("NOT whole").drop("parcel", "whole").unionByName(_joined(wholes, ["build_dt"])), family)


def export_networks(builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Each build as the fewest blocks that don't overlap and have one location and tier each.

    Only valid rows of the dictionary count. Of several ranges around an address the one with the fewest addresses
    wins, then the smallest texts. build_dt, network (the first address), prefix_len, enc_location_id, tier.
    """
    valid = kept(validate_dictionary(builds, build_dates).filter("reason IS NULL").drop("reason"), "valid-ranges")
    v4 = _networks(v4_ranges(valid), IPV4).withColumn("network", long_to_ipv4(F.conv("bits", 2, 10)))
    halves = [F.lpad(F.conv(F.substring("bits", at, 64), 2, 16), 16, "0") for at in (1, 65)]
    v6 = _networks(v6_ranges(valid), IPV6).withColumn("network", hex_to_ipv6(F.concat(*halves)))
    return v4.unionByName(v6).select("build_dt", "network", "prefix_len", "enc_location_id", "tier")

"""Table-level entry points for matching and dictionary queries: each takes (spark, base).

`base` is the folder holding the application's Parquet tables. Each function reads what
it needs, lazily, and returns the result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geofuse.operators import dictionary as D
from geofuse.operators import insights as I
from geofuse.operators import match as M
from geofuse.operators import networks as N
from geofuse.operators import profile as P
from geofuse.operators import recovery
from geofuse.operators import views as V
from geofuse.sources import tables as T


def _three(spark: SparkSession, base: str):
    return T.ip_lookups(spark, base), T.ip_builds(spark, base), T.build_dates(spark, base)


def match_ipv4(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 lookups matched by equality with the aligned blocks of addresses that ranges are made of."""
    return M.match_ipv4(*_three(spark, base), method="blocks")


def match_ipv4_ranges(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 lookups matched to ranges directly with the prefix-bucketed range join."""
    return M.match_ipv4(*_three(spark, base), method="ranges")


def match_ipv6_cascade(spark: SparkSession, base: str) -> DataFrame:
    """IPv6 matches where the narrowest shared-prefix level wins per address text."""
    return M.match_ipv6(*_three(spark, base), scope="ip")


def match_ipv6_by_build(spark: SparkSession, base: str) -> DataFrame:
    """IPv6 matches where the narrowest level wins per address text and build."""
    return M.match_ipv6(*_three(spark, base), scope="ip_build")


def match_all(spark: SparkSession, base: str) -> DataFrame:
    """Both families with geography and accuracy: the enrichment's match set."""
    return M.match_all(*_three(spark, base))


def one_location_per_event(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one row for each event, with the best location of its newest version."""
    return I.one_location_per_event(*_three(spark, base))


def enrichment_latency_by_build(spark: SparkSession, base: str) -> DataFrame:
    """How soon each build is first used."""
    return I.enrichment_latency_by_build(*_three(spark, base))


def location_reach(spark: SparkSession, base: str) -> DataFrame:
    """Locations per week: all, new ones, and those seen the week before."""
    return I.location_reach(*_three(spark, base))


def recover_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Matches that lookups with damaged addresses gain once these are repaired."""
    return recovery.recover_lookups(*_three(spark, base))


def export_networks(spark: SparkSession, base: str) -> DataFrame:
    """Every build as the fewest networks with one location each."""
    return N.export_networks(T.ip_builds(spark, base), T.build_dates(spark, base))


def dictionary_intervals(spark: SparkSession, base: str) -> DataFrame:
    """The weekly dictionaries as a history of each range's locations."""
    return I.dictionary_intervals(T.ip_builds(spark, base))


def dictionary_views(spark: SparkSession, base: str) -> DataFrame:
    """Create the named dictionary views, and report what each holds."""
    return V.view_spans(T.ip_builds(spark, base), T.build_dates(spark, base))


def join_build_date(spark: SparkSession, base: str) -> DataFrame:
    return M.join_build_date(T.ip_lookups(spark, base), T.build_dates(spark, base))


def relevant_builds(spark: SparkSession, base: str) -> DataFrame:
    return M.relevant_builds(*_three(spark, base))


def unmatched_rows(spark: SparkSession, base: str) -> DataFrame:
    return M.unmatched_rows(*_three(spark, base))


def except_seen(spark: SparkSession, base: str) -> DataFrame:
    return M.except_seen(*_three(spark, base))


def coverage_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.coverage_counts(*_three(spark, base))


def latest_build_per_ip(spark: SparkSession, base: str) -> DataFrame:
    return M.latest_build_per_ip(T.ip_lookups(spark, base), T.ip_builds(spark, base))


def ip_family(spark: SparkSession, base: str) -> DataFrame:
    return P.ip_family_of(T.ip_lookups(spark, base))


def ipv6_hex(spark: SparkSession, base: str) -> DataFrame:
    return P.ipv6_hex_of(T.ip_lookups(spark, base))


def ts_normalize(spark: SparkSession, base: str) -> DataFrame:
    return P.ts_normalize(T.ip_lookups(spark, base))


def ts_to_date(spark: SparkSession, base: str) -> DataFrame:
    return P.ts_to_date(T.ip_lookups(spark, base))


def v6_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return D.v6_dictionary(T.ip_builds(spark, base))


def prefix_level(spark: SparkSession, base: str) -> DataFrame:
    return D.prefix_level(T.ip_builds(spark, base))


def explode_ipv4(spark: SparkSession, base: str) -> DataFrame:
    return D.explode_ipv4(T.ip_builds(spark, base))


def validate_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return D.validate_dictionary(T.ip_builds(spark, base), T.build_dates(spark, base)).select(
        "build_dt", "start_ip", "end_ip", "enc_location_id", "reason"
    )


def dictionary_span(spark: SparkSession, base: str) -> DataFrame:
    return D.dictionary_span(T.ip_builds(spark, base))


def dictionary_churn(spark: SparkSession, base: str) -> DataFrame:
    return D.dictionary_churn(T.ip_builds(spark, base))


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.table_counts(T.ip_builds(spark, base), T.build_dates(spark, base), T.ip_lookups(spark, base))


def sample_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.sample_rows(T.ip_lookups(spark, base), 5)

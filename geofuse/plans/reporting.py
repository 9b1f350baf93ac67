"""Table-level entry points for profiles, coverage reports and telemetry counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geofuse.operators import profile as P
from geofuse.sources import tables as T

# Reference clock of the pre-flight profiles: a UTC wall clock.
PROFILE_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)


def _three(spark: SparkSession, base: str):
    return T.ip_lookups(spark, base), T.ip_builds(spark, base), T.build_dates(spark, base)


def tier_hits(spark: SparkSession, base: str) -> DataFrame:
    return P.tier_hits(*_three(spark, base))


def outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    from geofuse.operators.match import outcome_counts as oc

    return oc(*_three(spark, base))


def job_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.job_counts(*_three(spark, base))


def validate_ip(spark: SparkSession, base: str) -> DataFrame:
    return P.validate_ip(T.ip_lookups(spark, base))


def validate_ts(spark: SparkSession, base: str, now: dt.datetime = PROFILE_NOW) -> DataFrame:
    return P.validate_ts(T.ip_lookups(spark, base), now)


def validate_input(spark: SparkSession, base: str, now: dt.datetime = PROFILE_NOW) -> DataFrame:
    return P.validate_input(*_three(spark, base), now)


def hot_ips(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    return P.hot_ips(T.ip_lookups(spark, base), share)


def geo_rollup(spark: SparkSession, base: str) -> DataFrame:
    return P.geo_rollup(*_three(spark, base))


def match_rate_by_build(spark: SparkSession, base: str) -> DataFrame:
    return P.match_rate_by_build(*_three(spark, base))


def top_unmatched_blocks(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return P.top_unmatched_blocks(*_three(spark, base), k=k)


def approx_distinct_ips_per_build(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_distinct_ips_per_build(*_three(spark, base))


def approx_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_arrival_delay(T.ip_lookups(spark, base))

"""Table-level entry points for settings, licences, job history, telemetry and benchmarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geofuse.operators import benchmarks as B
from geofuse.operators import entitlements as E
from geofuse.operators import history as H
from geofuse.operators import settings as S
from geofuse.operators import telemetry as TM
from geofuse.session import fresh_dir
from geofuse.sources import logs
from geofuse.sources import tables as T

LOOKUP_KEYS = ["log_retention_days", "namespace_guid", "client_id", "missing_key"]
HISTORY_FILTER = {"operation": "ENCRYPT", "status": "All", "date_from": "2026-03-01", "date_to": "2026-06-30"}
PURGE_NOW = dt.datetime(2026, 12, 1, 0, 0, 0)


def config_lookup(spark: SparkSession, base: str) -> DataFrame:
    return S.config_lookup(T.app_config(spark, base), LOOKUP_KEYS)


def registry_listing(spark: SparkSession, base: str) -> DataFrame:
    return E.registry_listing(T.app_config(spark, base))


def seed_config(spark: SparkSession, base: str) -> DataFrame:
    return S.seed_config(T.app_config(spark, base))


def entitled_columns(spark: SparkSession, base: str, op: str = "encrypt") -> DataFrame:
    return E.entitled_columns(T.app_config(spark, base), op)


def license_gate(spark: SparkSession, base: str) -> DataFrame:
    return E.license_gate(T.app_config(spark, base))


def mask_license_json(spark: SparkSession, base: str) -> DataFrame:
    return E.mask_license_json(T.license_responses(spark, base))


def pick_access_entry(spark: SparkSession, base: str) -> DataFrame:
    return E.pick_access_entry(T.license_responses(spark, base))


def latest_license_per_client(spark: SparkSession, base: str) -> DataFrame:
    return E.latest_license_per_client(T.license_responses(spark, base))


def job_history(spark: SparkSession, base: str) -> DataFrame:
    return H.job_history(T.job_log(spark, base), **HISTORY_FILTER)


def recent_jobs(spark: SparkSession, base: str) -> DataFrame:
    return H.recent_jobs(T.job_log(spark, base), 5)


def export_history(spark: SparkSession, base: str) -> DataFrame:
    """Export to a new folder under the shared work root and return the file read back."""
    out = fresh_dir(spark, "exports", "job_history")
    return H.export_history(T.job_log(spark, base), out, **HISTORY_FILTER)


def purge_logs(spark: SparkSession, base: str, now: dt.datetime = PURGE_NOW) -> DataFrame:
    """Copy both logs into a fresh work root, apply retention there and report the counts."""
    root = fresh_dir(spark, "logs")
    logs.append(T.job_log(spark, base), root, "job_log")
    logs.append(T.app_logs(spark, base), root, "app_logs")
    days = S.retention_days(T.app_config(spark, base)).collect()[0]["retention_days"]
    return H.purge_logs(spark, root, int(days), now)


def stage_timers(spark: SparkSession, base: str) -> DataFrame:
    return TM.stage_timers(T.app_logs(spark, base))


def telemetry_rows(spark: SparkSession, base: str) -> DataFrame:
    return TM.telemetry_rows(T.app_logs(spark, base))


def telemetry_invariants(spark: SparkSession, base: str) -> DataFrame:
    return TM.telemetry_invariants(T.app_logs(spark, base), T.job_log(spark, base))


def usage_report(spark: SparkSession, base: str) -> DataFrame:
    return TM.usage_report(T.job_log(spark, base), T.app_logs(spark, base))


def bench_throughput(spark: SparkSession, base: str) -> DataFrame:
    return B.throughput(T.codec_timings(spark, base))


def bench_speedup(spark: SparkSession, base: str) -> DataFrame:
    return B.speedup(T.codec_timings(spark, base))


def latest_run_per_approach(spark: SparkSession, base: str) -> DataFrame:
    return B.latest_run_per_approach(T.codec_timings(spark, base))



"""Reading the application's tables by name from a folder of Parquet files.

Each table is one Parquet file or folder `<base>/<name>.parquet`. Reads are lazy; column
pruning and filter pushdown happen when a query uses the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DICTIONARY_COLUMNS = [
    "build_dt", "start_ip", "end_ip", "start_ip_int_hex", "end_ip_int_hex", "tier",
    "country", "country_code", "region_name", "region_code", "city", "city_code",
    "postal_code", "enc_location_id", "horizontal_accuracy",
]
GEO_COLUMNS = [
    "country", "country_code", "region_name", "region_code", "city", "city_code", "postal_code",
]
LOOKUP_COLUMNS = ["row_id", "ip_address", "event_ts", "client_ts_ms", "received_at", "user_agent"]
JOB_LOG_COLUMNS = [
    "job_id", "operation", "run_dt", "rows_in", "rows_matched", "rows_out", "runtime_s",
    "status", "error_msg", "input_table", "output_table", "warehouse", "output_cols",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def ip_builds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_builds")


def build_dates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "build_dates")


def ip_lookups(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_lookups")


def job_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_log")


def app_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_logs")


def app_config(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_config")


def license_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "license_responses")


def codec_timings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "codec_timings")

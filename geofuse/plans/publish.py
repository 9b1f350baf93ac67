"""Dictionary publishing and table writes: layout for pruning, reloads, named outputs, daily runs.

Published tables are partitioned by build_dt, so a reader filtering one build reads one
folder (partition pruning, and dynamic partition pruning when builds come from a join).
Republishing uses dynamic partition overwrite: only the builds present in the new data
are replaced, and rerunning the same input yields the same tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofuse.functions.timeconv import epoch_seconds_from_ntz
from geofuse.operators import dictionary as D
from geofuse.operators import history as H
from geofuse.operators import match as M
from geofuse.operators.codec_jobs import rotate_keys
from geofuse.plans.jobs import canonical_lookups, output_table_name
from geofuse.session import fresh_dir
from geofuse.sources import store
from geofuse.sources import tables as T

STREAM_COLUMNS = ["row_id", "ip_address", "event_ts", "build_dt", "start_ip", "end_ip", "tier", "enc_location_id"]


V6_COLUMNS = ["build_dt", "start_ip", "end_ip", "start_hex", "end_hex", "tier", "enc_location_id", "lvl", "pfx"]
#: What a published range says about its location.
PLACE = ["country", "country_code", "region_name", "region_code", "city", "city_code", "postal_code", "horizontal_accuracy"]
TYPES = {"build_dt": "date", "lvl": "int", "horizontal_accuracy": "bigint"}


def layout_dictionary(builds: DataFrame, path: str) -> None:
    """Write the dictionary partitioned by build, rows sorted by hex start then start text.

    Each writer task gets a range of builds and addresses, so a large build is shared by several, and
    sorts it: Parquet row-group statistics on start_ip_int_hex / start_ip are tight.
    """
    (
        builds.repartitionByRange("build_dt", "start_ip_int_hex", "start_ip")
        .sortWithinPartitions("build_dt", "start_ip_int_hex", "start_ip")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("build_dt")
        .parquet(path)
    )


def read_layout(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def publish_dictionary(builds: DataFrame, build_dates: DataFrame, root: str) -> DataFrame:
    """Validate, quarantine, and publish the ranges of both families and the exploded IPv4 table.

    Writes <root>/quarantine (tagged rows), <root>/v6_ranges (with levels), <root>/v4_ranges and
    <root>/v4_exploded (partitioned by build_dt, only the published builds overwritten) and
    <root>/build_dates. Returns the published IPv6 rows.
    """
    tagged = store.kept(D.validate_dictionary(builds, build_dates), "tagged-dictionary")
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    v6 = D.v6_ranges(valid).withColumnsRenamed({"lo": "start_hex", "hi": "end_hex"})
    store.replace_partitions(v6.select(*V6_COLUMNS, *PLACE), f"{root}/v6_ranges", ["build_dt"])
    v4 = valid.filter(~F.col("start_ip").contains(":"))
    store.replace_partitions(v4, f"{root}/v4_ranges", ["build_dt"])
    store.replace_partitions(D.explode_ipv4(v4), f"{root}/v4_exploded", ["build_dt"])
    build_dates.write.mode("overwrite").parquet(f"{root}/build_dates")
    return _published(builds.sparkSession, f"{root}/v6_ranges", V6_COLUMNS)


def store_addresses(builds: DataFrame, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Write every IPv4 address of the dictionary to a table of the catalogue, bucketed by what matching joins on.

    match_ipv4 with method 'addresses' then shuffles the lookups alone. Parquet's Bloom filters let readers
    that look for single addresses skip most row groups.
    """
    keys = ["build_dt", "ip_address"]
    rows = D.explode_ipv4(builds).repartition(buckets, *keys)  # so each bucket is one file
    writer = rows.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).option("path", path)
    writer.option("parquet.bloom.filter.enabled#ip_address", "true").saveAsTable(table)
    return builds.sparkSession.table(table)


def _published(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Columns of a published table, which may have no rows and so no files to tell their types."""
    return spark.read.schema(", ".join(f"{c} {TYPES.get(c, 'string')}" for c in columns)).parquet(path).select(*columns)


def published_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The published ranges of both families, in the form that matching reads."""
    v6 = _published(spark, f"{root}/v6_ranges", [*V6_COLUMNS, *PLACE])
    v6 = v6.withColumnsRenamed({"start_hex": "start_ip_int_hex", "end_hex": "end_ip_int_hex"}).select(*T.DICTIONARY_COLUMNS)
    return _published(spark, f"{root}/v4_ranges", T.DICTIONARY_COLUMNS).unionByName(v6)


def enrich_published(
    lookups: DataFrame, root: str, id_col: str = "row_id", ip_col: str = "ip_address", ts_col: str = "event_ts", ts_format: str = "timestamp"
) -> DataFrame:
    """A caller's table matched against the tables that publish_dictionary wrote under root.

    The id and address keep the caller's column names; event_s is the event time in epoch seconds, and
    the other columns describe the range. ts_format: timestamp, epoch_ms or epoch_sec.
    """
    spark = lookups.sparkSession
    seen = canonical_lookups(lookups, id_col, ip_col, ts_col, ts_format)
    matched = M.match_all(seen, published_dictionary(spark, root), spark.read.parquet(f"{root}/build_dates"))
    return matched.withColumn("event_ts", epoch_seconds_from_ntz("event_ts")).withColumnsRenamed(
        {"row_id": id_col, "ip_address": ip_col, "event_ts": "event_s"}
    )


def rotate_dictionary(spark: SparkSession, root: str, name: str, old_key: bytes, new_key: bytes, rotation: str, at_once: int = 4) -> DataFrame:
    """Re-encrypt the stored ids of a dictionary table, build by build, into a new version of it.

    Until all builds are done, readers get the old version with the old key. If the job stops, the next
    call with the same `rotation` does only the builds that are missing. Some builds are done at once, since
    each may be small.
    """
    source = store.current_path(spark, root, name)
    if source.endswith(rotation):
        return store.read(spark, root, name)
    rows, target = spark.read.parquet(source), store.unfinished(spark, root, name, rotation)
    done = set(store.finished_partitions(spark, target, "build_dt"))
    left = [r["build_dt"] for r in rows.select("build_dt").distinct().collect() if str(r["build_dt"]) not in done]

    def rotate(build: dt.date) -> None:
        own = rotate_keys(rows.filter(F.col("build_dt") == F.lit(build)), old_key, new_key)
        store.replace_partition(own.drop("build_dt"), target, "build_dt", build)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(rotate, sorted(left)))
    store.finish(spark, target)
    return store.read(spark, root, name)


def reload_tables(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Replace the dictionary and dates tables under root from the source tables; report row counts."""
    store.replace(T.ip_builds(spark, base), root, "ip_builds")
    store.replace(T.build_dates(spark, base), root, "build_dates")
    counts = [
        (name, store.read(spark, root, name).count()) for name in ("ip_builds", "build_dates")
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_output(df: DataFrame, root: str, operation: str, start: dt.datetime) -> str:
    """Write a job result as table <OPERATION>_OUTPUT_yyyymmdd_hhmmss (a new version replaces it)."""
    name = output_table_name(operation, start)
    store.replace(df, root, name)
    return name


def daily_enrich_window(
    spark: SparkSession, lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, day: dt.date, out_path: str,
    log_root: str,
) -> DataFrame:
    """Match the lookups received on `day` and replace that day's output partition.

    Matching uses per-(address, build) levels, so a day's result does not depend on other
    days. The output is partitioned by received_date; rerunning a day overwrites only it.
    """
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    todays = lookups.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    keys = M.lookup_keys(todays)
    matches = M.v4_matches(keys, builds, build_dates, "ranges").unionByName(
        M.v6_matches(keys, builds, build_dates, "ip_build").drop("lvl")
    )
    out = M.expand(todays, matches, keys).select(*STREAM_COLUMNS)
    written = store.replace_partition(out, out_path, "received_date", day)
    n = written.count()
    H.record_job(
        spark, log_root,
        H.JobRun(f"daily-{day.isoformat()}-{dt.datetime.now().strftime('%H%M%S%f')}", "ENCRYPT", dt.datetime.now(),
                 "SUCCESS", todays.count(), n, n, None, None, "ip_lookups", out_path),
    )
    return written


# ---------------------------------------------------------------- (spark, base) entry points


def layout_dictionary_query(spark: SparkSession, base: str) -> DataFrame:
    path = fresh_dir(spark, "layout", "ip_builds")
    builds = T.ip_builds(spark, base)
    layout_dictionary(builds, path)
    return read_layout(spark, path, builds.columns)


def publish_dictionary_query(spark: SparkSession, base: str) -> DataFrame:
    return publish_dictionary(T.ip_builds(spark, base), T.build_dates(spark, base), fresh_dir(spark, "published"))


def reload_tables_query(spark: SparkSession, base: str) -> DataFrame:
    return reload_tables(spark, base, fresh_dir(spark, "reload"))


WRITE_START = dt.datetime(2027, 1, 1, 8, 9, 10)


def write_output_query(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_dir(spark, "outputs")
    matched = M.match_all(T.ip_lookups(spark, base), T.ip_builds(spark, base), T.build_dates(spark, base))
    name = write_output(matched, root, "ENCRYPT", WRITE_START)
    return store.read(spark, root, name)


DAILY_DAY = dt.date(2026, 5, 12)


def daily_enrich_window_query(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_dir(spark, "daily")
    lk, b, bd = T.ip_lookups(spark, base), T.ip_builds(spark, base), T.build_dates(spark, base)
    return daily_enrich_window(spark, lk, b, bd, DAILY_DAY, f"{root}/output", root)


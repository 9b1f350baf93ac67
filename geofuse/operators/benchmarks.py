"""Codec throughput runs: timing jobs and reports over the recorded results.

`bench_codecs` materialises each codec over a whole column with the `noop` sink (every
row computed, nothing kept) and records one result row per approach. The reports are
plain aggregates over the small results table.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = (
    "approach string, warehouse_size string, rows_processed bigint, elapsed_s double, notes string, run_at timestamp_ntz"
)


def throughput(codec_timings: DataFrame) -> DataFrame:
    """krows_per_s = round(rows / elapsed / 1000, 1), half away from zero; NULL for 0 or NULL time."""
    e = F.col("elapsed_s")
    k = F.when(e.isNotNull() & (e != 0), F.round(F.col("rows_processed") / e / 1000, 1))
    return codec_timings.select("approach", "warehouse_size", "run_at", "notes", k.alias("krows_per_s"))


def speedup(codec_timings: DataFrame) -> DataFrame:
    """Per approach: runs, mean elapsed and speed-up against the slowest approach's mean."""
    ok = codec_timings.filter((F.col("elapsed_s") > 0) & (F.col("rows_processed") > 0))
    per = ok.groupBy("approach").agg(F.count(F.lit(1)).alias("runs"), F.avg("elapsed_s").alias("mean_elapsed_s"))
    slowest = per.agg(F.max("mean_elapsed_s").alias("_max"))
    return per.join(F.broadcast(slowest), how="inner", on=F.lit(True)).select(
        "approach", "runs", "mean_elapsed_s", (F.col("_max") / F.col("mean_elapsed_s")).alias("speedup")
    )


def latest_run_per_approach(codec_timings: DataFrame) -> DataFrame:
    """The newest run per approach; ties go to the greatest elapsed time, NULL last."""
    pick = F.struct(
        "run_at",
        F.col("elapsed_s").isNotNull().alias("_has"),
        "elapsed_s",
        "warehouse_size",
        "rows_processed",
        "notes",
    )
    return (
        codec_timings.groupBy("approach")
        .agg(F.max(pick).alias("p"))
        .select("approach", "p.warehouse_size", "p.rows_processed", "p.elapsed_s", "p.notes", "p.run_at")
    )


def bench_ids(df: DataFrame, key_col: str = "row_id") -> DataFrame:
    """21-character benchmark ids: upper(first 21 of md5(k) || md5(k*7+13)) of an integer column."""
    k = F.col(key_col).cast("bigint")
    return df.select(
        k.alias("row_id"),
        F.upper(F.substring(F.concat(F.md5(k.cast("string")), F.md5((k * 7 + 13).cast("string"))), 1, 21)).alias("loc_id"),
    )


def time_codec(df: DataFrame, codec: Callable[[Column], Column], col: str = "loc_id") -> tuple[int, float]:
    """Rows and wall seconds to compute codec(col) for every row through the noop sink."""
    rows = df.count()
    start = time.perf_counter()
    df.select(codec(F.col(col)).alias("out")).write.format("noop").mode("overwrite").save()
    return rows, time.perf_counter() - start


def bench_codecs(
    ids: DataFrame,
    codecs: dict[str, Callable[[Column], Column]],
    warehouse_size: str,
    notes: str,
    run_at: dt.datetime,
) -> DataFrame:
    """One result row per approach: rows processed and elapsed seconds of a full materialisation."""
    rows = []
    for approach, codec in codecs.items():
        n, secs = time_codec(ids, codec)
        rows.append((approach, warehouse_size, n, round(secs, 3), notes, run_at))
    return ids.sparkSession.createDataFrame(rows, RESULT_SCHEMA)

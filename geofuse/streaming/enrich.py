"""Incremental enrichment of lookup files as they arrive (Structured Streaming).

New files in the lookup folder are read as a stream; the dictionary and build dates are
static. Each micro-batch is matched in `foreachBatch` with the per-(address, build)
cascade scope, whose result for a row does not depend on which other rows share its batch,
so the union over batches equals the batch job over the whole table.

Exactly once: the batch's matches and its counts are written to partitions named by the
batch id, each replaced as a whole. If the query stops after writing but before
committing, the restart replays the same batch id and overwrites the same partitions, so
nothing is lost or counted twice. Progress lives in the checkpoint folder.

Hits per build and tier are a running count. Each batch adds its own to the totals that the batch before
it left, and writes the new totals beside them. So they can be read after every batch, go on after a stop,
and come out the same when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofuse.operators import match as M
from geofuse.sources import store

STREAM_COLUMNS = ["row_id", "ip_address", "event_ts", "build_dt", "start_ip", "end_ip", "tier", "enc_location_id"]


def enrich_batch(batch: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Matches of one batch of lookups: IPv4 ranges and IPv6 with per-build levels."""
    keys = M.lookup_keys(batch)
    matches = M.v4_matches(keys, builds, build_dates, "ranges").unionByName(
        M.v6_matches(keys, builds, build_dates, "ip_build").drop("lvl")
    )
    return M.expand(batch, matches, keys).select(*STREAM_COLUMNS)


TOTALS = "build_dt date, tier string, hits bigint"


def _totals(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Totals after the last finished batch, or after the last one before a given batch."""
    done = [int(b) for b in store.finished_partitions(spark, f"{out}/tier_hits", "batch_id") if before is None or int(b) < before]
    if not done:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{out}/tier_hits/batch_id={max(done)}")


def _batch_writer(builds: DataFrame, build_dates: DataFrame, out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        matched = enrich_batch(batch, builds, build_dates)
        written = store.replace_partition(matched, f"{out}/matches", "batch_id", batch_id)
        own = written.select("build_dt", F.coalesce("tier", F.lit("T0")).alias("tier"), F.lit(1).cast("bigint").alias("hits"))
        sums = own.unionByName(_totals(batch.sparkSession, out, batch_id)).groupBy("build_dt", "tier").agg(F.sum("hits").alias("hits"))
        store.replace_partition(sums.coalesce(1), f"{out}/tier_hits", "batch_id", batch_id)
        counts = batch.agg(F.count(F.lit(1)).alias("rows_in")).join(
            written.agg(F.count(F.lit(1)).alias("rows_matched")), how="inner", on=F.lit(True)
        )
        store.replace_partition(counts, f"{out}/batch_counts", "batch_id", batch_id)

    return write


def start_enrichment(
    spark: SparkSession,
    source: str,
    schema,
    builds: DataFrame,
    build_dates: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over `source` files; matches, running totals and counts land under `out`."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(_batch_writer(builds, build_dates, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def enriched(spark: SparkSession, out: str) -> DataFrame:
    """All matches written so far, over every committed batch."""
    return spark.read.parquet(f"{out}/matches").select(*STREAM_COLUMNS)


def tier_hits(spark: SparkSession, out: str) -> DataFrame:
    """Hits per (build, tier) over all batches so far."""
    return _totals(spark, out)


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/batch_counts")

"""Visits to locations while lookups stream in, corrected by late ones.

Each batch writes the located events it brought, and then all visits of their locations anew, each to a folder of its own that
a replay replaces. A location's current visits are those of the last batch that touched it, so visits that a late
event extended or joined don't show any more. A batch also reads the events of other locations, which costs less
than to sort them out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geofuse.operators.visits import VISIT_COLUMNS, location_visits
from geofuse.sources import store
from geofuse.streaming.enrich import enrich_batch

EVENTS = "enc_location_id string, row_id bigint, event_ts timestamp_ntz, batch_id bigint"
VISITS = "enc_location_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, events bigint, batch_id bigint"


def start_visits(
    spark: SparkSession, source: str, schema: StructType, builds: DataFrame, build_dates: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over the lookup files in `source`; events and visits land under `out`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        located = enrich_batch(batch, builds, build_dates).filter("enc_location_id <> ''")
        store.replace_partition(located.select("enc_location_id", "row_id", "event_ts"), f"{out}/events", "batch_id", batch_id)
        known = batch.sparkSession.read.schema(EVENTS).parquet(f"{out}/events").filter(F.col("batch_id") <= batch_id)
        store.replace_partition(location_visits(known, of=F.col("batch_id") == batch_id), f"{out}/visits", "batch_id", batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_visits(spark: SparkSession, out: str) -> DataFrame:
    """All visits after the last finished batch."""
    done = [int(b) for b in store.finished_partitions(spark, f"{out}/visits", "batch_id")]
    if not done:
        return spark.createDataFrame([], VISITS).drop("batch_id")
    visits = spark.read.schema(VISITS).parquet(f"{out}/visits").filter(F.col("batch_id") <= max(done))
    newest = visits.groupBy("enc_location_id").agg(F.max("batch_id").alias("batch_id"))
    return visits.join(newest, ["enc_location_id", "batch_id"]).select(*VISIT_COLUMNS)

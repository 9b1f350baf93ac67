"""Clean a corpus and pack it for training: toxic documents, repeated passages and near-duplicates go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofuse.llm import line_dedup, queries, simhash, toxicity
from geofuse.llm.frames import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5; the network learns from the labels table."""
    network = toxicity.train(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.score(docs, network).filter("toxicity < 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those of which nothing is left go."""
    kept = line_dedup.drop_repeated_passages(docs).filter("removed_lines = 0 or trim(text) <> ''")
    changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id (nulls first).

    Rows are told apart by a number of their own, so of rows that share an id only near-duplicates go.
    """
    rows = stored(docs.withColumn("_row", F.struct("doc_id", F.monotonically_increasing_id().alias("nth"))), "numbered-documents")
    groups = simhash.near_duplicates(rows, shingle=3, key="_row")
    others = groups.filter("_row.nth <> component_id.nth").select("_row.nth")
    return rows.withColumn("nth", F.col("_row.nth")).join(others, "nth", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is written and read by the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""Helpers shared by the text operators: stored intermediate tables and columns computed from Arrow text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geofuse.llm.tokens import text_slices
from geofuse.session import fresh_dir


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where this process found it, after their own paths."""
    root, seen = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in seen.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [seen, root]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder under the shared checkpoint folder and read it from there.

    What follows neither computes df again nor depends on the executors that made it.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_from_text(
    df: DataFrame,
    compute: Callable[..., list[pa.Array]],
    added: str,
    text: str = "text",
    drop: tuple[str, ...] = (),
    slice_bytes: int = 4 << 20,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """df without the `drop` columns, with columns that compute() makes from its texts (null: empty).

    added: their names and types as DDL; a column of df with such a name is replaced. compute()
    gets a few megabytes of text at a time, and after it the same rows of the columns in `more`.
    """
    new = StructType.fromDDL(added)
    gone = {c.lower() for c in (*drop, *new.names)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    at, source, others = [df.columns.index(f.name) for f in kept], df.columns.index(text), [df.columns.index(c) for c in more]
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(source), slice_bytes):
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in at), *compute(texts, *(rows.column(i) for i in others))], names=names)

    return df.mapInArrow(run, StructType([*kept, *new.fields]))

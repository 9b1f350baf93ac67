"""Folder-backed tables with whole-table replacement that readers never see half done.

A table lives in `<root>/<name>/`. Every replacement writes a new version folder
`v<epoch-ms>-<uuid>`; Spark's job commit drops a `_SUCCESS` marker into it last. Readers
take the newest version that has the marker, so a failed or running write is invisible
and the previous version stays readable. Nothing is deleted: older versions remain for
time travel until an operator's retention removes them.

Appends (job records, log rows) go to the current version folder with mode('append').
Partitioned tables support `replace_partitions`, which rewrites only the partitions present
in the new data by dynamic partition overwrite.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from geofuse.session import fresh_dir

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and fs.exists(st.getPath().suffix("/" + SUCCESS)):
            names.append(name)
    return sorted(names)


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    table_dir = f"{root.rstrip('/')}/{name}"
    versions = _versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(path)


def replace(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, tag: str | None = None) -> str:
    """Write df as the new current version of the table; returns the version folder, whose name ends with the tag if any."""
    version = "-".join(filter(None, [f"v{int(time.time() * 1000):015d}", uuid.uuid4().hex[:12], tag]))
    path = f"{root.rstrip('/')}/{name}/{version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def unfinished(spark: SparkSession, root: str, name: str, tag: str) -> str:
    """Folder of a version that is written in several steps: the one begun under this tag, or a new one.

    Readers don't see it before finish().
    """
    table_dir = f"{root.rstrip('/')}/{name}"
    fs, p = _fs(spark, table_dir)
    begun = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    version = next((n for n in begun if n.endswith(f"-{tag}")), f"v{int(time.time() * 1000):015d}-{tag}")
    return f"{table_dir}/{version}"


def finished_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the column whose folders were written to their end."""
    fs, p = _fs(spark, path)
    folders = [st.getPath() for st in fs.listStatus(p)] if fs.exists(p) else []
    own = [f for f in folders if f.getName().startswith(f"{column}=") and fs.exists(f.suffix(f"/{SUCCESS}"))]
    return [f.getName().split("=", 1)[1] for f in own]


def finish(spark: SparkSession, path: str) -> None:
    """Make a version that was written in steps the current one."""
    fs, p = _fs(spark, path)
    fs.create(p.suffix(f"/{SUCCESS}"), True).close()


def kept(df: DataFrame, name: str) -> DataFrame:
    """df from a table written once, so that several readers don't each compute it.

    Without a shared folder for it, df stays as it is.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    path = fresh_dir(spark, "kept", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append(df: DataFrame, root: str, name: str) -> str:
    """Append rows to the current version (creating the table when it has none)."""
    spark = df.sparkSession
    path = current_path(spark, root, name)
    if path is None:
        return replace(df, root, name)
    df.write.mode("append").parquet(path)
    return path


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> DataFrame:
    """Replace the folder of one partition, also by no rows at all, and read it back."""
    folder = f"{path}/{column}={value}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in df under a partitioned folder."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

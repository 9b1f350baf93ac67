"""The dictionary tables as views that SQL text can read by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.operators.dictionary import explode_ipv4


def create_views(builds: DataFrame, build_dates: DataFrame) -> list[str]:
    """Create or replace the temporary views builds, builds_ipv4_exploded and build_dates; returns their names."""
    views = {"builds": builds, "builds_ipv4_exploded": explode_ipv4(builds), "build_dates": build_dates}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


def view_spans(builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """For each view, read by its name: how many rows it has, and its first and last build."""
    spark = builds.sparkSession
    span = [F.count(F.lit(1)).alias("row_count"), F.min("build_dt").alias("first_build_dt"), F.max("build_dt").alias("last_build_dt")]
    each = [spark.table(name).agg(*span).select(F.lit(name).alias("view_name"), "*") for name in create_views(builds, build_dates)]
    return reduce(DataFrame.unionByName, each)

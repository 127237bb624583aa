"""Stored results that a rerun replaces without deleting anything.

Each run writes a whole version into a new folder and then adds its name to a
list beside it.  Readers take the version listed last, so they never see half a
result, and what was deleted at the source is gone from the next version.  Old
versions can be removed by the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(root: str) -> str:
    """A folder for the next version under ``root``; readers see it once it is published."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version``, a folder from ``new_version``, the current one."""
    name = version.rsplit("/", 1)[1]
    spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("published")).write.mode("append").parquet(f"{root}/published")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that was published last."""
    last = spark.read.parquet(f"{root}/published").orderBy(F.col("published").desc(), "version").first()
    return f"{root}/versions/{last['version']}"


def publish_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current version of the table at ``root``, with one folder per value of ``partition_by``."""
    version = new_version(root)
    # Rows of a folder go to few tasks, so that it holds few files; a large one is split by size.
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(version)
    publish(df.sparkSession, root, version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)

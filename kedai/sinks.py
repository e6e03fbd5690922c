"""Writing outputs: report folders and versioned table snapshots.

A snapshot is a complete copy of a table in its own folder.  A new version is
written beside the old ones and then recorded in a small version log, so a
reader never sees a half-written table and a job never overwrites the folder
it is reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

VERSION_LOG = "_versions"


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(f"{root}/{VERSION_LOG}").agg(F.max("version")).collect()[0][0]
    except AnalysisException:
        return None
    return row


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed snapshot under ``root``, or None before the first."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v:08d}")


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, version: int | None = None,
                   partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next snapshot version and record it; returns the version."""
    if version is None:
        prev = latest_version(spark, root)
        version = 0 if prev is None else prev + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/v={version:08d}")
    log = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                "version long, committed_at timestamp_ntz")
    log.coalesce(1).write.mode("append").parquet(f"{root}/{VERSION_LOG}")
    return version


def write_reports(spark: SparkSession, df: DataFrame, root: str, keys: list[str], chosen: bool = False) -> int:
    """Write one report for each combination of ``keys``; returns the version written.

    A full run makes a new numbered version and leaves the earlier ones as they
    are.  A run for ``chosen`` keys only replaces the reports that ``df`` holds
    within the latest version; all others stay.  Large reports are written by
    several tasks.
    """
    df = df.hint("rebalance", *keys)
    latest = latest_version(spark, root)
    if not chosen or latest is None:
        return write_snapshot(spark, df, root, partition_by=keys)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{root}/v={latest:08d}")
    return latest


def read_reports(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The reports of the latest version; keys keep the types that ``schema`` gives them."""
    return spark.read.schema(schema).parquet(f"{root}/v={latest_version(spark, root):08d}")

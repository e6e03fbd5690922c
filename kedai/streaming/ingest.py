"""Incremental ingestion of landed exports into a staging table.

A file stream over the landing folder hands each new file to exactly one
micro-batch; Spark's checkpoint remembers which files were consumed, so a
restart neither replays nor skips any.  Each micro-batch is conformed and
upserted into the staging table, written as a new snapshot version named
after the batch id.  Rewriting a batch after a failure reads the snapshot
before that batch, so the write is idempotent.  There is no watermark: a
late file still updates its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from kedai.operators import warehouse as wh
from kedai.sinks import VERSION_LOG

PLATFORMS = {
    "grab": (wh.conform_grab, "long_order_id", wh.GRAB_STAGE_COLUMNS, wh.GRAB_UPDATES),
    "shopee": (wh.conform_shopee, "transaction_id", wh.SHOPEE_STAGE_COLUMNS, wh.SHOPEE_UPDATES),
}


def snapshot_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest committed snapshot with a version below ``batch_id``."""
    try:
        log = spark.read.parquet(f"{root}/{VERSION_LOG}")
    except AnalysisException:
        return None
    v = log.where(F.col("version") < batch_id).agg(F.max("version")).collect()[0][0]
    return None if v is None else spark.read.parquet(f"{root}/v={v:08d}")


def commit_snapshot(spark: SparkSession, df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={version:08d}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{root}/{VERSION_LOG}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    return snapshot_before(spark, root, 1 << 62)


def ingest_incrementally(spark: SparkSession, landing: str, staging_root: str, checkpoint: str,
                         platform: str, schema, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream of landed files of one platform into its staging table.

    Rows with a null or blank key are quarantined under ``<staging_root>/_rejects``.
    """
    conform, key, columns, updates = PLATFORMS[platform]
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch).persist()
        current = snapshot_before(spark, staging_root, batch_id)
        merged = wh.upsert_staging(current, rows, key, columns, updates)
        commit_snapshot(spark, merged, staging_root, batch_id)
        wh.rejects(rows).drop("_key").write.mode("overwrite").parquet(
            f"{staging_root}/_rejects/batch={batch_id:08d}")
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

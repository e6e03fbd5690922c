"""Daily booking counts maintained while bookings stream in.

Bookings are revised by new rows with a larger ``event_ms``, and rows may
arrive days late.  Each micro-batch adds the newest versions of its bookings
to a table beside the counts and emits count deltas: minus the contribution
that a booking's earlier version made to its store and day, plus the new
one's.  The deltas are added to the daily count table, kept as snapshot
versions.  Versions and counts are named after the batch id, so a replayed
batch rewrites its own from the same inputs.  No watermark: nothing arriving
late is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kedai.operators.bookings import current_bookings
from kedai.streaming.ingest import commit_snapshot, latest_snapshot, snapshot_before

BOOKINGS = "_bookings"


def booking_versions(bookings: DataFrame) -> DataFrame:
    """The newest version of each booking: when it was made, its store and day, and 1 if it is completed."""
    done = F.coalesce(F.col("data.status") == "COMPLETED", F.lit(False)).cast("long")
    return current_bookings(bookings).select("id", "event_ms", F.col("merchant_id").alias("store_id"), "day", done.alias("completed"))


def booking_deltas(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Count deltas per store and day when the versions ``new`` follow all ``earlier`` ones."""
    version = F.struct("event_ms", "store_id", "day", "completed")
    was = earlier.join(new.select("id"), "id", "left_semi").groupBy("id").agg(F.max(version).alias("was"))
    changed = new.select("id", version.alias("now")).join(was, "id", "left")
    changed = changed.where(F.col("was").isNull() | (F.col("now.event_ms") > F.col("was.event_ms")))

    def part(version: str, sign: int) -> DataFrame:
        of = changed.where(F.col(version).isNotNull())
        return of.select(f"{version}.store_id", f"{version}.day", (sign * F.col(f"{version}.completed")).alias("completed"), F.lit(sign).cast("long").alias("total"))
    return part("now", 1).unionByName(part("was", -1))


def add_deltas(counts: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Daily counts plus summed deltas, full outer on (store, day)."""
    d = deltas.groupBy("store_id", "day").agg(F.sum("completed").alias("dc"), F.sum("total").alias("dt"))
    if counts is None:
        return d.select("store_id", "day", F.col("dc").alias("completed"), F.col("dt").alias("total"))
    j = counts.join(d, ["store_id", "day"], "full")
    return j.select("store_id", "day",
                    (F.coalesce("completed", F.lit(0)) + F.coalesce("dc", F.lit(0))).alias("completed"),
                    (F.coalesce("total", F.lit(0)) + F.coalesce("dt", F.lit(0))).alias("total"))


def stream_daily_bookings(spark: SparkSession, landing: str, counts_root: str, checkpoint: str, schema,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the stream keeping daily booking counts current."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    known = f"{counts_root}/{BOOKINGS}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        booking_versions(batch).write.mode("overwrite").parquet(f"{known}/batch={batch_id}")
        versions = spark.read.parquet(known)
        deltas = booking_deltas(versions.where(F.col("batch") == batch_id), versions.where(F.col("batch") < batch_id))
        commit_snapshot(spark, add_deltas(snapshot_before(spark, counts_root, batch_id), deltas), counts_root, batch_id)

    return (reader.parquet(landing).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_counts(spark: SparkSession, counts_root: str, stores: DataFrame, start: str, end: str) -> DataFrame:
    """The current daily counts over a zero-filled store-by-day grid."""
    from kedai.operators.bookings import day_grid
    counts = latest_snapshot(spark, counts_root)
    grid = day_grid(stores, start, end)
    if counts is None:
        return grid.select("store_id", "day", F.lit(0).cast("bigint").alias("completed"),
                           F.lit(0).cast("bigint").alias("total"))
    out = grid.join(counts, ["store_id", "day"], "left")
    return out.select("store_id", "day", F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
                      F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))

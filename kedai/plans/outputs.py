"""Runs that write their results: staging snapshots, the warehouse, masters and published tables.

Each writer takes an output folder and never overwrites a folder it reads:
tables that are updated in place (staging, dimension, fact, order registry)
are kept as versioned snapshots below their folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kedai.catalog import Tables
from kedai.functions import money
from kedai.operators import metrics, publish, wallet
from kedai.operators import roster as ro
from kedai.operators import warehouse as wh
from kedai.plans import grab_reports, shopee_reports
from kedai.operators.tables import union_exports
from kedai.session import run_dir
from kedai.sinks import latest_version, read_reports, read_snapshot, write_reports, write_snapshot
from kedai.sources import reports

AS_OF = "2026-07-01 00:00:00"


def refresh_staging(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Upsert every landed file into the Grab and Shopee staging tables; returns new versions.

    The files that a version holds are listed beside it, and only others are
    applied.  A file that landed before one already applied can't simply be put
    on top, so the table is then built anew from all files.  Quarantined rows
    are written beside each version.
    """
    t = Tables(spark, root)
    versions = {}
    for name, table, conform, key, cols, updates in [
        ("stg_grab_orders", t.grab_ledger, wh.conform_grab, "long_order_id", wh.GRAB_STAGE_COLUMNS, wh.GRAB_UPDATES),
        ("stg_shopee_orders", t.shopee_orders, wh.conform_shopee, "transaction_id", wh.SHOPEE_STAGE_COLUMNS,
         wh.SHOPEE_UPDATES),
    ]:
        path = f"{out}/{name}"
        current = read_snapshot(spark, path)
        fresh = table
        if current is not None:
            applied = spark.read.parquet(f"{path}/_files")
            fresh = table.join(applied, "source_file", "left_anti")
            newest = applied.agg(F.max("landed_at")).first()[0]
            if not fresh.where(F.col("landed_at") <= F.lit(newest)).isEmpty():
                current, fresh = None, table
        rows = conform(fresh)
        merged = wh.upsert_staging(current, rows, key, cols, updates)
        v = write_snapshot(spark, merged, path)
        wh.rejects(rows).drop("_key").write.mode("overwrite").parquet(f"{path}/_rejects/v={v:08d}")
        files = fresh.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
        files.write.mode("append" if current is not None else "overwrite").parquet(f"{path}/_files")
        versions[name] = v
    return versions


def refresh_warehouse_tables(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> dict[str, int]:
    """Refresh dimension and staging snapshots, then merge the new facts into the fact table.

    The fact table is written partitioned by platform and month; GoFood is
    not loaded.
    """
    t = Tables(spark, root)
    dim = wh.sync_merchant_dim(read_snapshot(spark, f"{out}/dim_merchants"), t.roster, as_of)
    versions = {"dim_merchants": write_snapshot(spark, dim, f"{out}/dim_merchants")}
    versions.update(refresh_staging(spark, root, out))
    dim = read_snapshot(spark, f"{out}/dim_merchants")
    grab = read_snapshot(spark, f"{out}/stg_grab_orders").drop("raw_metadata")
    shopee = read_snapshot(spark, f"{out}/stg_shopee_orders").drop("raw_metadata")
    batch = wh.fact_rows(grab, shopee, dim, as_of)
    current = read_snapshot(spark, f"{out}/fact_transactions")
    if current is not None:
        current = current.drop("month_start")
    fact = wh.upsert_fact(current, batch, as_of).withColumn("month_start", F.trunc("transaction_date", "month"))
    versions["fact_transactions"] = write_snapshot(spark, fact, f"{out}/fact_transactions",
                                                   partition_by=["platform", "month_start"])
    return versions


def write_grab_masters(spark: SparkSession, root: str, out: str) -> None:
    """The Grab per-week master and the brand-portal master, one folder per report range."""
    ledger = Tables(spark, root).grab_ledger
    grab_reports.grab_range_master(spark, root).write.mode("overwrite").partitionBy("range").parquet(
        f"{out}/grab_master")
    brand = reports.scan_report_folder(ledger).withColumn("range", reports.report_range())
    brand = brand.where(F.coalesce(F.trim("long_order_id").rlike("[^A-Za-z0-9]"), F.lit(False)))
    brand.write.mode("overwrite").partitionBy("range").parquet(f"{out}/brand_grab_master")


def publish_grab_sheet(spark: SparkSession, root: str, out: str, merchants: list[str] | None = None) -> str:
    """Publish the Grab master in sheet header order; a run for some merchants appends."""
    master = grab_reports.grab_range_master(spark, root)
    if merchants:
        master = master.where(F.col("merchant").isin(merchants))
    sheet = publish.conform_to_header(publish.tag_for_publish(master, "created_on"),
                                      publish.GRAB_SHEET_HEADER, publish.GRAB_LEDGER_HEADERS)
    return publish.publish_table(sheet, f"{out}/grab_sheet", filtered=bool(merchants))


def publish_shopee_sheet(spark: SparkSession, root: str, out: str, merchants: list[str] | None = None) -> str:
    """Publish the Shopee master under the sheet's headers; a run for some merchants appends."""
    master = shopee_reports.shopee_merged_master(spark, root)
    if merchants:
        master = master.where(F.col("merchant_name").isin(merchants))
    rows = publish.shopee_sheet_rows(master).drop("source_file", "source_row")
    return publish.publish_table(rows.toDF(*publish.SHOPEE_SHEET_HEADER), f"{out}/shopee_sheet", filtered=bool(merchants))


REPORT_KEYS = ["platform", "range", "merchant"]


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the Grab and Shopee masters by platform, report range and merchant.

    ``sales`` is the row's net sales, and ``report`` holds the three names as they
    are, since a folder's name can't tell empty from missing.
    """
    grab = grab_reports.grab_range_master(spark, root).withColumn("platform", F.lit("grab"))
    grab = grab.withColumn("sales", money.decimal_or_zero("net_sales", 15, 2))
    shopee = shopee_reports.shopee_merged_master(spark, root)
    dates = [F.regexp_extract("source_file", r"_Transactions_(\d\d)(\d\d)(\d{4})_(\d\d)(\d\d)(\d{4})", i) for i in range(7)]
    span = F.concat_ws("_", F.concat_ws("-", dates[3], dates[2], dates[1]), F.concat_ws("-", dates[6], dates[5], dates[4]))
    sales = (F.col("food_original_price") - F.col("item_discounts")).cast("decimal(15,2)")
    shopee = shopee.withColumns({"platform": F.lit("shopee"), "range": F.when(dates[0] != "", span), "merchant": F.col("merchant_name"), "sales": sales})
    return union_exports([grab, shopee]).withColumn("report", F.struct(*REPORT_KEYS))


def report_index(rows: DataFrame) -> DataFrame:
    """Row count and net sales of each report in ``rows``."""
    return rows.groupBy("report").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales").cast("decimal(18,2)").alias("net_sales"))


def _standing_index(spark: SparkSession, out: str, schema: StructType) -> DataFrame | None:
    """The index of the latest version's reports; made from the reports themselves where none was written."""
    latest = latest_version(spark, out)
    if latest is None:
        return None
    path = f"{out}/_index/{latest:08d}"
    if latest_version(spark, path) is None:
        write_snapshot(spark, report_index(read_reports(spark, out, schema)), path)
    return read_snapshot(spark, path)


def write_merchant_reports(spark: SparkSession, root: str, out: str, merchants: list[str] | None = None) -> DataFrame:
    """Write one report per platform, range and merchant below ``out``; returns the index of what stands there.

    A full run becomes a new version beside the earlier ones.  A run for some
    merchants replaces only their reports in the latest version.  The index is
    kept beside the reports, since listing and opening a folder for each takes
    longer than computing them.
    """
    rows = report_rows(spark, root)
    if merchants:
        rows = rows.where(F.col("merchant").isin(merchants))
    kept = run_dir(spark, "merchant_report_rows")
    rows.write.parquet(kept)
    rows = spark.read.schema(rows.schema).parquet(kept)
    index = report_index(rows)
    standing = _standing_index(spark, out, rows.schema) if merchants else None
    if standing is not None:
        # A folder's name can't tell empty from missing, so both are replaced together.
        new = index.select(F.col("report").alias("new"))
        same = [F.nullif(f"report.{k}", F.lit("")).eqNullSafe(F.nullif(f"new.{k}", F.lit(""))) for k in REPORT_KEYS]
        index = standing.join(new, same, "left_anti").unionByName(index)
    version = write_reports(spark, rows, out, REPORT_KEYS, chosen=bool(merchants))
    path = f"{out}/_index/{version:08d}"
    write_snapshot(spark, index, path)
    return read_snapshot(spark, path).select("report.*", "row_count", "net_sales")


def merchant_reports(spark: SparkSession, root: str) -> DataFrame:
    """The index of all merchants' reports, written to a new shared folder."""
    return write_merchant_reports(spark, root, run_dir(spark, "merchant_reports"))


def append_order_ids(spark: SparkSession, root: str, out: str) -> int:
    """Append the masters' new order IDs (Grab first) to the order registry; returns its version."""
    path = f"{out}/order_registry"
    registry = read_snapshot(spark, path)
    new = shopee_reports.new_order_ids(spark, root, registry)
    rows = new.withColumn("_rank", F.when(F.col("platform") == "grab", 0).otherwise(1))
    merged = rows.select("order_id", "platform", "_rank")
    if registry is not None:
        merged = registry.select("order_id", "platform", F.lit(-1).alias("_rank")).unionByName(merged)
    return write_snapshot(spark, merged.orderBy("_rank", "order_id").drop("_rank"), path)


def write_gofood_daily(spark: SparkSession, root: str, out: str) -> None:
    """The GoFood daily master, plus one folder per store, kept apart from the master."""
    t = Tables(spark, root)
    daily = metrics.gofood_daily_master(metrics.period_metrics(t.histogram_responses), t.roster).persist()
    daily.repartition("store_id").write.mode("overwrite").partitionBy("store_id").parquet(f"{out}/gofood_daily/per_store")
    daily.write.mode("overwrite").parquet(f"{out}/gofood_daily/master")
    daily.unpersist()


def write_wallet_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The four wallet sheet tables of eligible portals, empty ones included."""
    t = Tables(spark, root)
    master = wallet.wallet_master(t.wallet_rows, ro.eligible_portals(t.portals))
    return wallet.write_sheet_tables(master, f"{out}/wallet")


def validate_exports(spark: SparkSession, root: str) -> DataFrame:
    """Fail when a landed Grab export lacks a required column; else return the exports."""
    return reports.require_columns(reports.scan_report_folder(Tables(spark, root).grab_ledger),
                                   grab_reports.REQUIRED_GRAB_COLUMNS)

"""Warehouse jobs: staging, merchant dimension, fact table and their derived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.operators import metrics
from kedai.operators import warehouse as wh

# Refresh time of the warehouse jobs and the landing cut-off of the replay target.
AS_OF = "2026-07-01 00:00:00"
REPLAY_CUTOFF = "2026-04-01 00:00:00"


def stage_grab_orders(spark: SparkSession, root: str) -> DataFrame:
    """The Grab staging table after applying every landed ledger file in landing order."""
    return wh.stage_grab(Tables(spark, root).grab_ledger)


def grab_staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows quarantined from staging for a null or blank long order ID."""
    return wh.rejects(wh.conform_grab(Tables(spark, root).grab_ledger)).drop("_key")


def stage_shopee_orders(spark: SparkSession, root: str) -> DataFrame:
    """The Shopee staging table after applying every landed export in landing order."""
    return wh.stage_shopee(Tables(spark, root).shopee_orders)


def sync_merchant_dim(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The merchant dimension refreshed from the roster, starting empty."""
    return wh.sync_merchant_dim(None, Tables(spark, root).roster, as_of)


def enrich_with_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders of both platforms with merchant attributes and fallbacks."""
    dim = sync_merchant_dim(spark, root)
    cols = ["platform", "external_id", "store_id", "merchant_id", "group_code", "outlet_name", "branch_name"]
    t = Tables(spark, root)
    g = wh.enrich_with_merchant(wh.stage_grab(t.grab_ledger, with_raw=False), dim, "GrabFood").select(
        "platform", F.col("long_order_id").alias("external_id"), "store_id",
        F.col("fact_merchant_id").alias("merchant_id"), "group_code", "outlet_name", "branch_name")
    s = wh.enrich_with_merchant(wh.stage_shopee(t.shopee_orders, with_raw=False), dim, "ShopeeFood").select(
        "platform", F.col("transaction_id").alias("external_id"), "store_id",
        F.col("fact_merchant_id").alias("merchant_id"), "group_code", "outlet_name", "branch_name")
    return g.unionByName(s).select(*cols)


def grab_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per staged Grab order: recomputed net sales, OFD fees and revenue."""
    return wh.grab_fact_rows(wh.stage_grab(Tables(spark, root).grab_ledger, with_raw=False))


def _facts(spark: SparkSession, root: str, ledger: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    dim = wh.sync_merchant_dim(None, Tables(spark, root).roster, as_of)
    grab = wh.stage_grab(ledger, with_raw=False, only=wh.GRAB_FACT_INPUTS)
    shopee = wh.stage_shopee(orders, with_raw=False, only=wh.SHOPEE_FACT_INPUTS)
    return wh.fact_rows(grab, shopee, dim, as_of)


def refresh_warehouse(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The unified fact table built from both staging tables and the merchant dimension."""
    t = Tables(spark, root)
    facts = _facts(spark, root, t.grab_ledger, t.shopee_orders, as_of)
    return facts.select(*wh.FACT_COLUMNS, "gmv_vs_ofd_commission", "gmv_vs_ofd_fees", "gmv_vs_revenue")


def fee_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Commission, OFD fees and revenue as percentage strings of net sales per fact row."""
    return refresh_warehouse(spark, root).select(
        "platform", "external_id", "gmv_vs_ofd_commission", "gmv_vs_ofd_fees", "gmv_vs_revenue")


def upsert_fact_replay(spark: SparkSession, root: str, cutoff: str = REPLAY_CUTOFF,
                       as_of: str = AS_OF) -> DataFrame:
    """Re-apply a full refresh onto a fact table built from the files landed before ``cutoff``."""
    t = Tables(spark, root)
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    target = _facts(spark, root, t.grab_ledger.where(early), t.shopee_orders.where(early), as_of)
    batch = _facts(spark, root, t.grab_ledger, t.shopee_orders, as_of)
    merged = wh.upsert_fact(target, batch, as_of)
    return merged.select("platform", "external_id", "status", "revenue", "net_sales", "transaction_date")


def outlet_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet, platform and month: gross sales, discounts, net sales, platform fees and revenue.

    Cancelled orders are left out; orders without a date form a month of their own.
    """
    t = Tables(spark, root)
    facts = _facts(spark, root, t.grab_ledger, t.shopee_orders, AS_OF)
    status = F.lower(F.col("status"))
    kept = facts.where(~F.coalesce(status.contains("cancel") | status.contains("batal"), F.lit(False)))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("gross_amount", "discounts", "net_sales", "ofd_fees", "revenue")]
    return kept.groupBy("platform", "group_code", "outlet_name", "branch_name", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"), *sums)


def cross_platform_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant group and calendar month: net sales and orders of each platform and all together."""
    t = Tables(spark, root)
    facts = refresh_warehouse(spark, root)
    status = F.lower(F.col("status"))
    kept = facts.where(F.coalesce(~(status.contains("cancel") | status.contains("batal")), F.lit(True)))
    fact_rows = kept.select(
        "group_code", "platform", F.trunc("transaction_date", "month").alias("month_start"),
        F.col("net_sales").cast("decimal(18,2)").alias("sales"), F.lit(1).alias("n"))
    daily = metrics.gofood_daily_master(metrics.period_metrics(t.histogram_responses), t.roster)
    go = F.coalesce(F.lower(F.trim("aplikasi")).contains("gofood"), F.lit(False))
    groups = (t.roster.where(go & F.col("store_id").isNotNull())
              .groupBy(F.trim("store_id").alias("store_id"))
              .agg(F.min(F.struct("source_row", "group_code")).alias("f"))
              .select("store_id", F.col("f.group_code").alias("group_code")))
    go_rows = daily.join(groups, "store_id", "left").select(
        F.coalesce("group_code", F.lit("UNKNOWN")).alias("group_code"), F.lit("GoFood").alias("platform"),
        F.trunc("tanggal", "month").alias("month_start"),
        F.col("penjualan_kotor").cast("decimal(18,2)").alias("sales"), F.col("order_sukses").alias("n"))
    rows = fact_rows.unionByName(go_rows)
    per = rows.groupBy("group_code", "platform", "month_start").agg(
        F.sum("sales").cast("decimal(18,2)").alias("sales"), F.sum("n").cast("bigint").alias("orders"))
    total = per.groupBy("group_code", "month_start").agg(
        F.sum("sales").cast("decimal(18,2)").alias("sales"), F.sum("orders").cast("bigint").alias("orders"))
    return per.unionByName(total.select("group_code", F.lit("all").alias("platform"), "month_start",
                                        "sales", "orders"))

"""Jobs over landed Shopee order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.functions import money, rupiah, text, times
from kedai.operators import baseline, publish, shopee
from kedai.operators.masters import grab_range_master
from kedai.operators.validity import not_batal

RANGE_START, RANGE_END = "2026-02-01", "2026-04-30"


def clean_money(spark: SparkSession, root: str) -> DataFrame:
    """The ten Shopee money columns as whole rupiah."""
    df = Tables(spark, root).shopee_orders
    return money.clean_money(df, shopee.SHOPEE_MONEY_COLUMNS).select(
        "source_file", "source_row", *shopee.SHOPEE_MONEY_COLUMNS)


def clean_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Shopee and wallet order IDs as text without a spreadsheet '.0' suffix."""
    t = Tables(spark, root)
    orders = t.shopee_orders.select(
        F.lit("shopee_orders").alias("source_table"), "source_file",
        F.lit(None).cast("string").alias("sheet"), "source_row",
        text.clean_order_id("transaction_id").alias("order_id"))
    wallet = t.wallet_rows.select(
        F.lit("wallet_rows").alias("source_table"), "source_file", "sheet", "source_row",
        text.clean_order_id("order_id").alias("order_id"))
    return orders.unionByName(wallet)


def parse_indonesian_times(spark: SparkSession, root: str) -> DataFrame:
    """Shopee completion times parsed, and rewritten where they parse."""
    df = times.parse_indonesian_times(Tables(spark, root).shopee_orders)
    return df.select("source_file", "source_row", "parsed", "text")


def shopee_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales under both named rules: baseline (minus flash sale) and publish."""
    df = money.clean_money(Tables(spark, root).shopee_orders,
                           ["food_original_price", "item_discounts", "flash_sale_discount"])
    p, d, f = F.col("food_original_price"), F.col("item_discounts"), F.col("flash_sale_discount")
    return df.select("source_file", "source_row",
                     shopee.net_sales_baseline(p, d, f).alias("baseline"),
                     shopee.net_sales_publish(p, d).alias("publish"))


def shopee_order_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per order line: commission at 25%, revenue and report OFD fees, exact decimals."""
    df = Tables(spark, root).shopee_orders
    m = shopee.order_metrics(money.locale_money("transaction_amount"), money.locale_money("food_original_price"))
    return df.select("source_file", "source_row", m["commission"].alias("commission"),
                     m["revenue"].alias("revenue"), m["ofd_fees"].alias("ofd_fees"))


def attribute_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed Shopee file with the first roster merchant whose name prefixes it."""
    t = Tables(spark, root)
    return shopee.attribute_files(t.shopee_orders, shopee.shopee_merchants(t.roster))


def shopee_merged_master(spark: SparkSession, root: str) -> DataFrame:
    """The merged Shopee master of all landed exports."""
    t = Tables(spark, root)
    return shopee.shopee_merged_master(t.shopee_orders, t.roster)


def shopee_baseline(spark: SparkSession, root: str, start: str = RANGE_START,
                    end: str = RANGE_END) -> DataFrame:
    """Per Shopee merchant: monthly net sales and orders numbered by observed month, with averages."""
    orders = Tables(spark, root).shopee_orders
    raw = orders.withColumns({"_raw_status": F.col("status"), "_raw_id": F.col("transaction_id")})
    rows = shopee.shopee_merged_master(raw, Tables(spark, root).roster)
    rows = rows.where(
        text.is_plain_id(text.clean_order_id(F.trim("_raw_id")))
        & not_batal("_raw_status") & times.in_range("complete_ts", start, end))
    rows = rows.select(
        "merchant_name", "complete_ts",
        shopee.net_sales_baseline(F.col("food_original_price"), F.col("item_discounts"),
                                  F.col("flash_sale_discount")).alias("sales"),
        F.lit(1).alias("weight"))
    monthly = baseline.merchant_monthly(rows, merchant="merchant_name", time="complete_ts")
    return baseline.baseline_long(monthly, "ShopeeFood")


def format_rupiah(spark: SparkSession, root: str) -> DataFrame:
    """Shopee master revenue as rupiah text in the report styles, and read back."""
    m = shopee_merged_master(spark, root)
    compact = rupiah.rupiah_compact("revenue")
    return m.select("source_file", "source_row", compact.alias("compact"),
                    rupiah.rupiah_spaced("revenue", "truncate").alias("spaced_trunc"),
                    rupiah.rupiah_spaced("revenue", "half_up").alias("spaced_half_up"),
                    rupiah.parse_rupiah(compact).alias("parsed"))


def new_order_ids(spark: SparkSession, root: str, registry: DataFrame | None = None) -> DataFrame:
    """Order IDs of the Grab and Shopee masters the registry lacks, Grab first.

    An ID present on both platforms is appended once, as Grab.
    """
    t = Tables(spark, root)
    grab_ids = grab_range_master(t.grab_ledger, keep=["long_order_id"]).select(
        F.trim("long_order_id").alias("order_id"), F.lit(0).alias("rank"))
    shopee_ids = shopee.shopee_merged_master(t.shopee_orders, t.roster).select(
        F.trim("transaction_id").alias("order_id"), F.lit(1).alias("rank"))
    ids = grab_ids.unionByName(shopee_ids).where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    first = ids.groupBy("order_id").agg(F.min("rank").alias("rank"))
    new = first.select("order_id", F.when(F.col("rank") == 0, "grab").otherwise("shopee").alias("platform"))
    if registry is not None:
        new = new.join(registry.select("order_id"), "order_id", "left_anti")
    return new


def publish_shopee_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Shopee master rows as published: sheet columns in order, then what identifies the row here."""
    return publish.shopee_sheet_rows(shopee_merged_master(spark, root))

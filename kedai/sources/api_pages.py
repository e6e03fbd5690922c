"""Saved portal API pages turned into rows.

Pages are JSON documents stored one per row.  Each page kind has a declared
schema, so ``from_json`` parses it JVM-side and ``posexplode`` turns its list
into rows; pages with an error code or without the list give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.functions.times import epoch_seconds_jakarta

GRAB_TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("long_order_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()), T.StructField("transaction_category", T.StringType()),
    T.StructField("transaction_status", T.StringType()), T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()), T.StructField("net_total", T.DoubleType())])

MERCHANT_LIST_PAGE = T.StructType([
    T.StructField("errorCode", T.LongType()),
    T.StructField("data", T.StructType([T.StructField("selectMerchant", T.StructType([
        T.StructField("merchantList", T.ArrayType(T.StructType([
            T.StructField("merchantId", T.LongType()), T.StructField("merchantName", T.StringType()),
            T.StructField("isActive", T.BooleanType())])))]))]))])

REPORT_LIST_PAGE = T.StructType([
    T.StructField("errorCode", T.LongType()),
    T.StructField("data", T.StructType([T.StructField("reportInfoList", T.ArrayType(T.StructType([
        T.StructField("reportId", T.LongType()), T.StructField("reportName", T.StringType()),
        T.StructField("reportStatus", T.IntegerType()), T.StructField("createTime", T.LongType())])))]))])

# Food-order transaction types kept from Grab transaction pages.
GRAB_FOOD_TYPES = ("grabfood", "grabfood for one")
GRAB_TIME_TEXT = "dd MMM yyyy hh:mm a"


def _capitalized(c: Column) -> Column:
    """First letter upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 20)))


def _utc_text_to_ledger_time(c: Column) -> Column:
    fmt = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    ts = F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
    return F.date_format(ts, GRAB_TIME_TEXT)


def flatten_grab_json(pages: DataFrame, source: str = "grab_transactions") -> DataFrame:
    """Ledger-shaped rows of saved Grab transaction pages: food orders that are not cancelled."""
    arr = F.from_json(F.col("body"), T.ArrayType(GRAB_TRANSACTION))
    rows = pages.where(F.col("source") == source).select(
        "page_id", F.posexplode(arr).alias("idx", "t"))
    kept = rows.where(F.lower(F.col("t.transaction_type")).isin(*GRAB_FOOD_TYPES)
                      & F.coalesce(F.col("t.transaction_status") != "canceled", F.lit(True)))
    return kept.select(
        "page_id", F.col("idx").cast("int").alias("idx"),
        _utc_text_to_ledger_time(F.col("t.created_at")).alias("created_on"),
        _utc_text_to_ledger_time(F.col("t.updated_at")).alias("updated_on"),
        F.coalesce(F.col("t.long_order_id"), F.concat(F.lit("DUMMY-"), F.col("t.transaction_id"))).alias("long_order_id"),
        _capitalized(F.coalesce(F.col("t.transaction_category"), F.lit("Payment"))).alias("category"),
        _capitalized(F.coalesce(F.col("t.transaction_status"), F.lit("Settled"))).alias("status"),
        F.coalesce(F.col("t.net_total"), F.lit(0.0)).alias("net_sales"))


def flatten_merchant_listings(pages: DataFrame, source: str = "shopee_merchant_list") -> DataFrame:
    """One row per merchant listed on a successful Shopee merchant-list page."""
    doc = F.from_json(F.col("body"), MERCHANT_LIST_PAGE)
    ok = pages.where(F.col("source") == source).select("page_id", doc.alias("d")).where(F.col("d.errorCode") == 0)
    rows = ok.select("page_id", F.posexplode("d.data.selectMerchant.merchantList").alias("idx", "m"))
    return rows.select("page_id", F.col("idx").cast("int"), F.col("m.merchantId").alias("merchant_id"),
                       F.col("m.merchantName").alias("merchant_name"), F.col("m.isActive").alias("is_active"))


def flatten_report_listings(pages: DataFrame, source: str = "shopee_report_list") -> DataFrame:
    """One row per report listed on a successful Shopee report-list page."""
    doc = F.from_json(F.col("body"), REPORT_LIST_PAGE)
    ok = pages.where(F.col("source") == source).select("page_id", doc.alias("d")).where(F.col("d.errorCode") == 0)
    rows = ok.select("page_id", F.explode("d.data.reportInfoList").alias("r"))
    return rows.select("page_id", F.col("r.reportId").alias("report_id"), F.col("r.reportName").alias("report_name"),
                       F.col("r.reportStatus").alias("report_status"),
                       epoch_seconds_jakarta(F.col("r.createTime")).alias("created"))

"""Grab exports: harmonised rows, monthly summaries and per-account numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.functions.money import decimal_or_zero, digits_number
from kedai.functions.times import export_time, in_range, parse_wall_clock
from kedai.operators.validity import valid_orders
from kedai.sources.reports import scan_report_folder

HARMONIZED_COLUMNS = ("format", "source_file", "source_row", "merchant", "time", "category",
                      "status", "long_order_id", "sales", "weight")


def harmonize_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows in the common Grab row shape (one row per landed ledger row)."""
    rows = scan_report_folder(ledger)
    return rows.select(
        F.lit("ledger").alias("format"), "source_file", "source_row", "merchant",
        export_time("updated_on").alias("time"), "category", "status", "long_order_id",
        digits_number("net_sales").alias("sales"), F.lit(1).cast("bigint").alias("weight"))


def harmonize_insights(insights: DataFrame) -> DataFrame:
    """Insights rows (pre-aggregated per day and service) in the common row shape."""
    return insights.select(
        F.lit("insights").alias("format"), "source_file", "source_row", "merchant",
        parse_wall_clock("date", "dd/MM/yyyy").alias("time"),
        F.col("grab_service").alias("category"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("long_order_id"),
        digits_number("net_sales_rp").alias("sales"),
        digits_number("number_of_transactions").alias("weight"))


def harmonize_grab(ledger: DataFrame, insights: DataFrame) -> DataFrame:
    """Ledger and insights rows in one shape; each format is harmonised first."""
    return harmonize_ledger(ledger).unionByName(harmonize_insights(insights))


def baseline_rows(harmonized: DataFrame, start: str, end: str) -> DataFrame:
    """Rows a Grab baseline counts.

    Ledger rows need a separator order ID and a status other than cancelled;
    insights rows need a GrabFood service.  Both must fall in the range.
    """
    ledger = valid_orders(harmonized.where(F.col("format") == "ledger"), "grab_baseline", "long_order_id")
    insights = harmonized.where((F.col("format") == "insights")
                                & F.lower(F.col("category")).contains("grabfood"))
    return ledger.unionByName(insights).where(in_range("time", start, end))


def strict_report_rows(ledger: DataFrame, profile: str = "grab_strict") -> DataFrame:
    """Landed ledger rows under a report profile, with ``account`` and ``time``."""
    rows = scan_report_folder(ledger).withColumnRenamed("merchant", "account")
    rows = valid_orders(rows, profile, "long_order_id")
    if profile == "grab_created":
        time = F.coalesce(export_time("created_on"), export_time("updated_on"))
    else:
        time = export_time("updated_on")
    return rows.withColumn("time", time)


def monthly_summary(rows: DataFrame, start: str, end: str, account_col: str = "account") -> DataFrame:
    """Per account and month: ledger row count and net-sales sum (bad values as 0)."""
    kept = rows.where(in_range("time", start, end))
    return (kept.groupBy(account_col, F.trunc(F.to_date("time"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(decimal_or_zero("net_sales")).cast("decimal(18,2)").alias("sales")))


def account_wide(monthly: DataFrame, account_col: str = "account") -> DataFrame:
    """Number each account's own observed months 1..n (no zero-fill, no averages).

    The window is partitioned by account over at most one row per month, so
    its partitions stay small whatever the size of the ledger.
    """
    w = Window.partitionBy(account_col).orderBy("month_start")
    return monthly.withColumn("month_no", F.row_number().over(w)).select(
        account_col, "month_no", "month_start", "orders", "sales")


def account_wide_columns(numbered: DataFrame, max_months: int, account_col: str = "account") -> DataFrame:
    """Wide output: all sales columns, then all order columns, per account."""
    values = list(range(1, max_months + 1))
    wide = numbered.groupBy(account_col).pivot("month_no", values).agg(
        F.first("sales").alias("sales"), F.first("orders").alias("orders"))
    cols = [F.col(f"{i}_sales").alias(f"Sales Month {i}") for i in values]
    cols += [F.col(f"{i}_orders").alias(f"Orders Month {i}") for i in values]
    return wide.select(account_col, *cols)

"""Jobs over landed Grab ledger exports: masters, audits and report tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.functions import money, times
from kedai.operators import audit, grab, masters, publish
from kedai.operators.dedupe import dedupe_transactions as _dedupe
from kedai.operators.dedupe import usable_transaction_id
from kedai.operators.validity import GRAB_PROFILES, profile_condition
from kedai.sources import reports

REPORT_START, REPORT_END = "2026-02-01", "2026-04-30"
AUDIT_MONTH = "2026-03"
REQUIRED_GRAB_COLUMNS = ["created_on", "long_order_id", "net_sales", "category"]


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed ledger rows (earlier outputs skipped) with ``account`` = file stem."""
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger)
    return rows.withColumnRenamed("merchant", "account")


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows without duplicates: first row per usable transaction ID, else per long order ID."""
    return _dedupe(Tables(spark, root).grab_ledger,
                   keep=["source_file", "source_row", "transaction_id", "long_order_id"])


def _profiles_kept(df: DataFrame, profiles, id_col: str) -> DataFrame:
    """One row per input row and profile that keeps it, from a single scan."""
    kept = F.array_compact(F.array(*[F.when(profile_condition(p, id_col), F.lit(p)) for p in profiles]))
    return df.select("*", F.explode(kept).alias("profile"))


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by each of the eight order-validity profiles (each table scanned once)."""
    t = Tables(spark, root)
    sheet_null = F.lit(None).cast("string").alias("sheet")
    grab = _profiles_kept(t.grab_ledger, GRAB_PROFILES, "long_order_id").select(
        "profile", "source_file", sheet_null, "source_row")
    shopee = _profiles_kept(t.shopee_orders, ["shopee_baseline"], "transaction_id").select(
        "profile", "source_file", sheet_null, "source_row")
    wallet = _profiles_kept(t.wallet_rows.where(F.col("sheet") == "Order_Payment_Details"), ["wallet"],
                            "order_id").select("profile", "source_file", "sheet", "source_row")
    return grab.unionByName(shopee).unionByName(wallet)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of ledger category and status values, most frequent first."""
    return audit.value_counts(_landed(spark, root), ["category", "status"])


def category_status_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Category-by-status counts of landed ledger rows, zero-filled."""
    return audit.category_status_crosstab(_landed(spark, root))


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per account, every ledger row whose long order ID repeats, and the repeated-ID count."""
    return audit.duplicate_orders(_landed(spark, root)).select(
        "account", "source_file", "source_row", "long_order_id", "dup_ids")


def duplicate_orders_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten listed duplicate rows per account, by ID."""
    return audit.first_listed(duplicate_orders(spark, root))


def zero_sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per account, completed or transferred rows whose net sales is missing or zero."""
    return audit.zero_sales_anomalies(_landed(spark, root))


def reconcile_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month of creation, net sales of all rows, payments and the rest."""
    return audit.reconcile_sales(_landed(spark, root))


def adjustment_audit(spark: SparkSession, root: str, month: str = AUDIT_MONTH) -> DataFrame:
    """Per account for one month, adjustments and payment orders and sales."""
    return audit.adjustment_audit(_landed(spark, root), month)


def grab_range_master(spark: SparkSession, root: str) -> DataFrame:
    """The Grab master of each report range: merged, deduped, times normalised."""
    return masters.grab_range_master(Tables(spark, root).grab_ledger)


def master_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per report range of the Grab master: rows before and after dedupe, merchants, removed.

    One pass: the dedupe groups are counted as they are formed, so the
    ledger is scanned and shuffled once.
    """
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger).withColumn(
        "range", reports.report_range())
    has_id = usable_transaction_id()
    key = F.when(has_id, F.col("transaction_id")).otherwise(F.col("long_order_id"))
    groups = rows.groupBy("range", has_id.alias("_has_id"), key.alias("_key")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "source_row", "merchant")).alias("f"))
    return groups.groupBy("range").agg(
        F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
        F.count_distinct("f.merchant").alias("merchants")).select(
        "range", "rows_before", "rows_after", "merchants",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"))


def latest_export(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the most recently landed export file and its row count."""
    return reports.latest_export(_landed(spark, root), account_col="account")


def monthly_summary(spark: SparkSession, root: str, start: str = REPORT_START,
                    end: str = REPORT_END) -> DataFrame:
    """Per account and month: ledger rows and net sales under the strict report profile."""
    rows = grab.strict_report_rows(Tables(spark, root).grab_ledger, "grab_strict")
    return grab.monthly_summary(rows, start, end)


def account_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its own observed months numbered 1..n with sales and orders."""
    return grab.account_wide(monthly_summary(spark, root))


def account_wide_sheet(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """One row per account: the sales of its own months in order, then their orders.

    The sheet has as many months as the report range, whatever the accounts have.
    """
    first, last = (dt.date.fromisoformat(d) for d in (start, end))
    months = 12 * (last.year - first.year) + last.month - first.month + 1
    return grab.account_wide_columns(grab.account_wide(monthly_summary(spark, root, start, end)), months)


def scan_report_folder(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows of the Grab report folder, tagged with names from their file."""
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger)
    return rows.select("source_file", "source_row", "merchant", "merchant_filter_name")


def scan_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Landed Grab exports lacking required columns, with what each lacks."""
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger)
    return reports.missing_columns(rows, REQUIRED_GRAB_COLUMNS)


def parse_export_times(spark: SparkSession, root: str) -> DataFrame:
    """The three ledger time columns parsed and rewritten as 'yyyy-MM-dd at HH:mm'."""
    df = times.parse_export_times(Tables(spark, root).grab_ledger)
    return df.select("source_file", "source_row", *[f"{c}_{s}" for c in masters.GRAB_TIME_COLUMNS
                                                     for s in ("ts", "text")])


def add_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of each ledger row's creation time."""
    df = times.parse_export_times(Tables(spark, root).grab_ledger, ["created_on"])
    return times.add_calendar(df, "created_on_ts").select(
        "source_file", "source_row", "day", "year", "month_name", "iso_week", "month_start")


def brand_grab_master(spark: SparkSession, root: str) -> DataFrame:
    """Brand-portal Grab master: landed rows whose order ID has a separator (cancelled stay)."""
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger)
    kept = rows.where(profile_condition("brand_grab", "long_order_id"))
    return kept.select(F.col("merchant").alias("portal_filter_name"), "source_file", "source_row",
                       "store_id", "long_order_id", "status", "net_sales")


def publish_grab_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Grab master rows tagged for the published sheet, nulls as ''."""
    tagged = publish.tag_for_publish(grab_range_master(spark, root), "created_on")
    cols = ["flag", "month", "merchant_name", "store_id", "updated_on", "created_on", "status", "transaction_id",
            "long_order_id", "net_sales", "move_to_oe_op"]
    return publish.blank_nulls(tagged, cols).select(*cols, "source_file", "source_row")


def grab_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The Grab master in the full published header order."""
    tagged = publish.tag_for_publish(grab_range_master(spark, root), "created_on")
    return publish.conform_to_header(tagged, publish.GRAB_SHEET_HEADER, publish.GRAB_LEDGER_HEADERS)


def order_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose status or total differs between the first and the last export that holds them.

    Of each file only a transaction's first row counts.  First and last versions
    are a least and a greatest struct, so hot IDs are combined before the shuffle.
    """
    rows = reports.scan_report_folder(Tables(spark, root).grab_ledger).where(usable_transaction_id())
    values = [F.lower(F.trim("status")).alias("status"), money.decimal_or_null("total", 15, 2).alias("total")]
    found = rows.groupBy("transaction_id").agg(
        F.count_distinct("source_file").alias("versions"),
        F.min(F.struct("landed_at", "source_file", "source_row", *values)).alias("a"),
        F.max(F.struct("landed_at", "source_file", (-F.col("source_row")).alias("row"), *values)).alias("b"))
    changed = ~(F.col("a.status").eqNullSafe(F.col("b.status")) & F.col("a.total").eqNullSafe(F.col("b.total")))
    return found.where(changed).select(
        "transaction_id", "versions", F.col("a.status").alias("first_status"), F.col("b.status").alias("last_status"),
        F.col("a.total").alias("first_total"), F.col("b.total").alias("last_total"),
        (F.col("b.total") - F.col("a.total")).cast("decimal(15,2)").alias("change"))


EXPORT_COLUMNS = ["store_id", "created_on", "updated_on", "category", "status", "transaction_id", "long_order_id",
                  "net_sales", "total", "description"]


def load_exports(exports: DataFrame, rejects: str) -> DataFrame:
    """All rows of the complete Grab CSV exports, by column name; rejected files are listed in a table at ``rejects``."""
    loaded, rejected = reports.load_csv_exports(exports, REQUIRED_GRAB_COLUMNS, EXPORT_COLUMNS)
    rejected.write.parquet(rejects)
    return loaded

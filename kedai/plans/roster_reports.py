"""Jobs over the merchant roster, staff list, portals and download manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.functions import text, times
from kedai.operators import roster as ro
from kedai.sources.ragged_csv import scan_ragged_csv as _scan_ragged
from kedai.sources.reports import scan_report_folder

# Report weeks a pending-work check covers (Mondays of the first and last week).
FIRST_WEEK, LAST_WEEK = "2025-12-29", "2026-06-29"
# Names used by the name-filter job.
NAME_FILTER = "Dapur Rempah Sentosa|ayam_|  Sentosa  "


def live_roster(spark: SparkSession, root: str) -> DataFrame:
    """Live roster rows per platform, each platform with its own matching rule."""
    return ro.live_roster(Tables(spark, root).roster)


def filter_by_names(spark: SparkSession, root: str, names: str = NAME_FILTER) -> DataFrame:
    """Roster rows matching a name list in each matching mode."""
    r = Tables(spark, root).roster
    parts = [ro.filter_by_names(r, names, m).select(F.lit(m).alias("mode"), "source_row", "merchant_name",
                                                    "nama_outlet")
             for m in ("exact", "trailing", "substring")]
    return reduce(DataFrame.unionByName, parts)


def eligible_portals(spark: SparkSession, root: str) -> DataFrame:
    """Brand portals that may be downloaded, with account and merchant label."""
    return ro.eligible_portals(Tables(spark, root).portals)


def preferred_account(spark: SparkSession, root: str) -> DataFrame:
    """Login account per roster row and GoFood contact emails."""
    return ro.preferred_account(Tables(spark, root).roster)


def outlets_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Live Grab outlets grouped under their login account."""
    return ro.outlets_by_account(Tables(spark, root).roster)


def list_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct outlet names per platform."""
    return ro.list_outlets(Tables(spark, root).roster)


def union_outlet_lists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct outlet names across platforms."""
    return ro.union_outlet_lists(list_outlets(spark, root))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Merchant and outlet-name join keys per roster row."""
    return text.normalize_keys(Tables(spark, root).roster).select("source_row", "merchant_key", "name_key")


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased emails and digits-only local phone numbers per roster row."""
    return text.normalize_contacts(Tables(spark, root).roster).select("source_row", "email", "phone")


def add_partition_label(spark: SparkSession, root: str) -> DataFrame:
    """Custom output label per roster outlet and branch."""
    r = Tables(spark, root).roster
    return r.select("source_row", text.partition_label(F.col("nama_outlet"), F.col("cabang")).alias("label"))


def resolve_outlet_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant names for each Shopee outlet and branch, in three tiers."""
    return ro.resolve_outlet_merchants(Tables(spark, root).roster)


def lookup_owner(spark: SparkSession, root: str) -> DataFrame:
    """Owner of each outlet named in Grab exports."""
    t = Tables(spark, root)
    outlets = (t.grab_ledger.select(F.trim("merchant_name").alias("outlet"))
               .where(F.col("outlet").isNotNull()).distinct())
    return ro.lookup_owner(outlets, t.roster)


def scan_ragged_csv(spark: SparkSession, root: str) -> DataFrame:
    """The staff list, repaired from its ragged CSV lines."""
    return _scan_ragged(Tables(spark, root).staff_csv, width=4, overflow_at=3)


def merchants_for_manager(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows managed under the first staff row's manager, or 'Nobody'."""
    t = Tables(spark, root)
    staff = scan_ragged_csv(spark, root)
    first_bd = staff.orderBy("line_no").select(F.col("bd").alias("name")).limit(1)
    names = first_bd.unionByName(spark.createDataFrame([("Nobody",)], "name string"))
    return ro.merchants_for_manager(t.roster, staff, names)


def assign_staff(spark: SparkSession, root: str) -> DataFrame:
    """Each roster row's manager account and phone."""
    return ro.assign_staff(Tables(spark, root).roster, scan_ragged_csv(spark, root))


def pending_work(spark: SparkSession, root: str, first_week: str = FIRST_WEEK,
                 last_week: str = LAST_WEEK) -> DataFrame:
    """Account and week pairs lacking a report fetched after the week ended."""
    t = Tables(spark, root)
    return ro.pending_work(t.roster, t.manifest, first_week, last_week)


def add_report_window(spark: SparkSession, root: str) -> DataFrame:
    """Report windows each manifest row's run date would download."""
    m = Tables(spark, root).manifest.select("key", "fetched_at")
    return ro.report_windows_for(m, "fetched_at", times.report_windows(F.to_date("fetched_at")))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Insights dates as ISO text, with rejects flagged."""
    df = times.normalize_dates(Tables(spark, root).grab_insights)
    return df.select("source_file", "source_row", "iso", "rejected")


def date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Insights rows whose date matches no known form."""
    return normalize_dates(spark, root).where("rejected")


def clean_money_variants(spark: SparkSession, root: str) -> DataFrame:
    """Insights net sales and transaction counts read in digits mode."""
    from kedai.functions.money import digits_number
    df = Tables(spark, root).grab_insights
    return df.select("source_file", "source_row", digits_number("net_sales_rp").alias("net_sales"),
                     digits_number("number_of_transactions").alias("transactions"))


def wallet_master(spark: SparkSession, root: str) -> DataFrame:
    """Wallet rows of eligible brand portals, money cleaned, payment IDs filtered."""
    from kedai.operators import wallet
    t = Tables(spark, root)
    m = wallet.wallet_master(t.wallet_rows, ro.eligible_portals(t.portals))
    return m.select("portal", "sheet", "source_file", "source_row", "order_id", "amount", "order_amount",
                    "commission", "net_income", "wallet_adjustment_amount", "ads_bill_amount",
                    "actual_ads_deduction_amount")


def fan_out_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each account's landed ledger rows copied to every outlet of the account; earlier outputs are skipped."""
    t = Tables(spark, root)
    out = ro.fan_out_accounts(scan_report_folder(t.grab_ledger), t.roster)
    return out.select("label", "account", "source_file", "source_row", "transaction_id", "long_order_id")


def store_directory(spark: SparkSession, root: str) -> DataFrame:
    """Contact-keyed GoFood store directory."""
    return ro.store_directory(Tables(spark, root).roster)


def match_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Roster contacts of every platform matched to the GoFood store directory."""
    t = Tables(spark, root)
    directory = ro.store_directory(t.roster).where(F.col("kind") == "contact")
    # Directory order: the roster order of each key's first store row.
    first_rows = t.roster.select(ro.contact_key().alias("key"), "source_row").groupBy("key").agg(
        F.min("source_row").alias("dir_row"))
    directory = directory.join(first_rows, "key", "left")
    requests = t.roster.select(F.col("source_row").alias("request_id"), ro.contact_key().alias("contact"))
    return ro.match_contacts(requests, directory)


def expand_account_stores(spark: SparkSession, root: str) -> DataFrame:
    """GoFood accounts expanded to their stores."""
    return ro.expand_account_stores(Tables(spark, root).roster)


def update_baseline_rows(spark: SparkSession, root: str) -> DataFrame:
    """Three months of Grab sales and orders written onto the first sheet row per outlet."""
    from kedai.operators.baseline import update_baseline_rows as _update
    from kedai.plans import grab_reports
    t = Tables(spark, root)
    sheet = ro.live_grab(t.roster).select("source_row", ro.outlet_label().alias("account"), "nama_outlet")
    updates = grab_reports.account_wide(spark, root).select(
        "account", "month_no", F.col("sales").cast("bigint").alias("sales"), "orders")
    updated, _ = _update(sheet, updates, "account", "source_row")
    return updated


def unmatched_baseline_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with monthly values but no baseline sheet row."""
    from kedai.operators.baseline import update_baseline_rows as _update
    from kedai.plans import grab_reports
    t = Tables(spark, root)
    sheet = ro.live_grab(t.roster).select("source_row", ro.outlet_label().alias("account"))
    updates = grab_reports.account_wide(spark, root).select(
        "account", "month_no", F.col("sales").cast("bigint").alias("sales"), "orders")
    return _update(sheet, updates, "account", "source_row")[1]


def roster_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stores with sales but no live listing, and live listings without any sales."""
    t = Tables(spark, root)
    orders = (t.grab_ledger.select(F.lit("grab").alias("platform"), "store_id", F.col("long_order_id").alias("order_id"))
              .unionByName(t.shopee_orders.select(F.lit("shopee").alias("platform"), "store_id", text.clean_order_id(F.trim("transaction_id")).alias("order_id")))
              .unionByName(t.bookings.where(~F.col("id").startswith("FP")).select(F.lit("gofood").alias("platform"), F.col("merchant_id").alias("store_id"), F.col("id").alias("order_id"))))
    return ro.roster_gaps(t.roster, orders)

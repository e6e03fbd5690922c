"""Shopee wallet workbooks of brand portals: four sheets merged and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.functions.money import with_locale_money
from kedai.functions.text import is_plain_id
from kedai.operators.shopee import file_prefixes

# Money columns of each wallet sheet.
WALLET_SHEETS = {
    "Overall": ["amount"],
    "Order_Payment_Details": [
        "order_amount", "merchant_service_charge", "pb1", "merchant_surcharge_fee", "merchant_prepaid_subsidy",
        "platform_flash_sale_subsidy", "merchant_shipping_fee_voucher_subsidy", "food_direct_discount",
        "merchant_food_voucher_subsidy", "subtotal", "total", "commission", "net_income"],
    "Adjustment": ["wallet_adjustment_amount"],
    "Ads_Deduction": ["ads_bill_amount", "actual_ads_deduction_amount"],
}
PAYMENT_SHEET = "Order_Payment_Details"
MONEY_COLUMNS = [c for cols in WALLET_SHEETS.values() for c in cols]


def attribute_wallet_files(files: DataFrame, portals: DataFrame) -> DataFrame:
    """Each wallet file's portal: the first eligible portal whose account plus '_' starts its name."""
    prefixes = portals.select("source_row", "portal", F.concat("account", F.lit("_")).alias("prefix"))
    names = files.select("source_file").distinct().where(F.instr("source_file", "_") > 0)
    cands = names.select("source_file", F.explode(file_prefixes(F.col("source_file"))).alias("prefix"))
    matched = cands.join(prefixes, "prefix")
    return matched.groupBy("source_file").agg(F.min_by("portal", "source_row").alias("portal"))


def wallet_master(rows: DataFrame, eligible: DataFrame) -> DataFrame:
    """Wallet rows of eligible portals with each sheet's money columns as whole rupiah.

    Only the payment sheet is filtered, to plain order IDs; a money column a
    sheet does not carry stays null.
    """
    owners = attribute_wallet_files(rows, eligible)
    kept = rows.join(owners, "source_file").where(
        (F.col("sheet") != PAYMENT_SHEET) | is_plain_id("order_id"))
    cleaned = with_locale_money(kept.withColumns({f"__m_{c}": F.col(c) for c in MONEY_COLUMNS}),
                                [f"__m_{c}" for c in MONEY_COLUMNS])
    return cleaned.withColumns({
        c: F.when(F.col("sheet").isin(*[s for s, cols in WALLET_SHEETS.items() if c in cols]),
                  F.col(f"__m_{c}")).cast("bigint") for c in MONEY_COLUMNS}).drop(*[f"__m_{c}" for c in MONEY_COLUMNS])


def write_sheet_tables(master: DataFrame, out_dir: str) -> dict[str, str]:
    """One table per sheet, written even when a sheet has no rows."""
    paths = {}
    for sheet in WALLET_SHEETS:
        path = f"{out_dir.rstrip('/')}/{sheet}"
        master.where(F.col("sheet") == sheet).write.mode("overwrite").parquet(path)
        paths[sheet] = path
    return paths

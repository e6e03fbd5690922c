"""Shopee order exports: file attribution, money metrics and the per-week master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.money import with_locale_money
from kedai.functions.text import clean_order_id, file_name, is_earlier_output
from kedai.functions.times import render_or_keep, with_indonesian_time

# The ten money columns of a Shopee transaction export.
SHOPEE_MONEY_COLUMNS = [
    "food_original_price", "item_discounts", "flash_sale_discount", "surcharge_fee",
    "merchant_voucher_subsidy", "platform_flash_sale_subsidy", "food_voucher_subsidy",
    "food_direct_discount", "transaction_amount", "checkout_murah_price",
]

# Share of the transaction amount the platform keeps as commission.
COMMISSION_RATE = "0.25"


def order_metrics(amount: Column, food_price: Column, rate: str = COMMISSION_RATE) -> dict[str, Column]:
    """Commission, revenue and report OFD fees as exact decimals (fractions kept)."""
    amt = amount.cast("decimal(18,4)")
    commission = (amt * F.lit(rate).cast("decimal(6,4)")).cast("decimal(18,4)")
    revenue = (amt - commission).cast("decimal(18,4)")
    return {"commission": commission, "revenue": revenue,
            "ofd_fees": (food_price.cast("decimal(18,4)") - revenue).cast("decimal(18,4)")}


def net_sales_baseline(price: Column, discount: Column, flash: Column) -> Column:
    """Baseline rule: food price - item discount - flash-sale discount."""
    return price - discount - flash


def net_sales_publish(price: Column, discount: Column) -> Column:
    """Publish and warehouse rule: food price - item discount."""
    return price - discount


def shopee_merchants(roster: DataFrame) -> DataFrame:
    """Live ShopeeFood roster merchants: first row per merchant name, with its file prefix."""
    rows = roster.where((F.col("aplikasi") == "ShopeeFood") & (F.col("status") == "Live")
                        & F.col("merchant_name").isNotNull() & (F.col("merchant_name") != "-"))
    first = rows.groupBy("merchant_name").agg(F.min("source_row").alias("source_row"))
    return first.withColumn(
        "prefix", F.concat(F.regexp_replace(F.trim("merchant_name"), " ", "_"), F.lit("_")))


def file_prefixes(path: Column) -> Column:
    """Every prefix of a file name that ends with '_' (the candidates a merchant prefix can be)."""
    parts = F.split(path, "_")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "_"), F.lit("_")))


def attribute_files(files: DataFrame, merchants: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Each file's merchant: the first in roster order whose prefix starts the file name.

    The prefix test is an equi-join: every file name is expanded to its own
    prefixes ending in '_' (a handful per name) and joined on equality, so no
    file is compared with every merchant.  Files without a match are dropped.
    """
    names = files.select(path_col).distinct().where(F.instr(F.col(path_col), "_") > 0)
    cands = names.select(path_col, F.explode(file_prefixes(F.col(path_col))).alias("prefix"))
    matched = cands.join(merchants.select("prefix", "merchant_name", "source_row"), "prefix")
    return matched.groupBy(path_col).agg(F.min_by("merchant_name", "source_row").alias("merchant_name"))


def usable_files(orders: DataFrame, required=("transaction_amount", "food_original_price")) -> DataFrame:
    """Files that are exports (not earlier outputs) and carry every required column."""
    landed = orders.where(~is_earlier_output(file_name(F.col("source_file"))))
    present = landed.groupBy("source_file").agg(
        *[F.max(F.col(c).isNotNull()).alias(c) for c in required])
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c)
    return present.where(cond).select("source_file")


def shopee_merged_master(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """Landed Shopee exports merged into one master.

    Files are attributed to roster merchants (unmatched files and files
    lacking the amount or food-price column are skipped), the ten money
    columns become whole rupiah, commission, revenue and OFD fees are added,
    order IDs lose a trailing '.0', completion times are rewritten as
    'yyyy-MM-dd at HH:mm', ``long_order_id`` is the trimmed order ID and the
    status is trimmed and lower-cased.  No validity filter and no dedupe.
    """
    files = usable_files(orders)
    owners = attribute_files(files, shopee_merchants(roster))
    # Rows are cleaned where they are read: after the join, tasks are dealt by size and few would do it all.
    rows = with_locale_money(orders, SHOPEE_MONEY_COLUMNS)
    order_id = clean_order_id("transaction_id")
    rows = with_indonesian_time(rows, "complete_time", "complete_ts")
    ts = F.col("complete_ts")
    metrics = order_metrics(F.col("transaction_amount"), F.col("food_original_price"))
    rows = rows.withColumns({
        "transaction_id": order_id,
        "complete_time": render_or_keep(ts, "complete_time"),
        **metrics,
        "long_order_id": F.trim(F.coalesce(order_id, F.lit(""))),
        "status": F.lower(F.trim(F.coalesce(F.col("status"), F.lit("")))),
    })
    own = [c for c in orders.columns if c != "source_file"]
    # Without the hint, orders that are small on disk would pass through the driver to reach each file's owner.
    return rows.join(owners.hint("shuffle_hash"), "source_file").select("source_file", *own, "merchant_name", *[c for c in rows.columns if c not in orders.columns])

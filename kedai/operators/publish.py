"""Sheet publishing: fixed header order, tags and blank-filled cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.operators.shopee import net_sales_publish

# Published Grab sheet header, in sheet order.
GRAB_SHEET_HEADER = [
    "Flag", "Month", "Merchant Name", "Merchant ID", "Store Name", "Store ID",
    "Updated On", "Created On", "Type", "Category", "Subcategory", "Status",
    "Transaction ID", "Linked Transaction ID", "Partner transaction ID 1",
    "Partner transaction ID 2", "Long Order ID", "Short Order ID", "Booking ID",
    "Order Channel", "Order Type", "Payment Method", "Receiving account / Source of fund",
    "Terminal ID", "Channel", "Offer Type", "Grab Fee (%)", "Points Multiplier",
    "Points Issued", "Settlement ID", "Transfer Date", "Amount", "Tax on Order Value",
    "Restaurant Packaging Charge", "Non-Member Fee", "Restaurant Service Charge",
    "Offer", "Discount (Merchant-Funded)", "Delivery Fee Discount (Merchant-Funded)",
    "Delivery Charge (Grab Online Store)", "Delivery Charge (Merchant Delivery)",
    "GrabExpress Delivery Service Fee", "Net Sales", "Net MDR", "Tax on MDR",
    "Grab Fee", "Marketing success fee", "Delivery Commission", "Channel Commission",
    "Order commission", "GrabFood / GrabMart Other Commission", "GrabKitchen Commission",
    "GrabKitchen Other Commission", "Withholding Tax", "Total", "Tax on MDR (%)",
    "Delivery Commission (%)", "Channel Commission (%)", "Order Commission (%)",
    "Tax on GrabFood / GrabMart Commission, Adjustments, Ads",
    "Tax on Total GrabKitchen Commission", "Cancellation Reason", "Cancelled by",
    "Reason for Refund", "Description", "Incident group", "Incident alias",
    "Customer refund Item", "Appeal link", "Appeal status", "Package/Voucher Used",
    "Attributed Service Fee", "Attributed Promo", "Move to OE/OP",
]

# Published Shopee sheet header, in sheet order.
SHOPEE_SHEET_HEADER = [
    "Flag", "Month", "Store ID", "Store name", "Transaction type", "Transaction ID (Order ID)",
    "Complete Time", "Status", "Food original price", "Item discounts", "Flash sale discount",
    "Surcharge fee", "Merchant Voucher Deals Subsidy", "Platform Flash Sale Subsidy",
    "Food Voucher Subsidy", "Food Direct Discount", "Transaction amount", "Checkout Murah Price",
    "Notes", "Net Sales", "Commission", "Revenue", "Move to OE/OP",
]

# Ledger column names (snake_case) behind the Grab sheet headers they fill.
GRAB_LEDGER_HEADERS = {
    "flag": "Flag", "month": "Month", "merchant_name": "Merchant Name", "merchant_id": "Merchant ID",
    "store_name": "Store Name", "store_id": "Store ID", "updated_on": "Updated On",
    "created_on": "Created On", "type": "Type", "category": "Category", "subcategory": "Subcategory",
    "status": "Status", "transaction_id": "Transaction ID", "long_order_id": "Long Order ID",
    "short_order_id": "Short Order ID", "transfer_date": "Transfer Date", "amount": "Amount",
    "discount_merchant_funded": "Discount (Merchant-Funded)",
    "delivery_fee_discount_merchant_funded": "Delivery Fee Discount (Merchant-Funded)",
    "net_sales": "Net Sales", "marketing_success_fee": "Marketing success fee",
    "order_commission": "Order commission", "step_up_commission": "GrabFood / GrabMart Other Commission",
    "total": "Total", "cancellation_reason": "Cancellation Reason", "description": "Description",
    "move_to_oe_op": "Move to OE/OP",
}


# Master column names behind the Shopee sheet headers, in sheet order.
SHOPEE_MASTER_COLUMNS = [
    "flag", "month", "store_id", "store_name", "transaction_type", "transaction_id", "complete_time", "status",
    "food_original_price", "item_discounts", "flash_sale_discount", "surcharge_fee", "merchant_voucher_subsidy",
    "platform_flash_sale_subsidy", "food_voucher_subsidy", "food_direct_discount", "transaction_amount",
    "checkout_murah_price", "notes", "net_sales", "commission", "revenue", "move_to_oe_op",
]


def shopee_sheet_rows(master: DataFrame) -> DataFrame:
    """Shopee master rows with the sheet's columns in order; null text becomes '', amounts stay numbers."""
    net = net_sales_publish(F.col("food_original_price"), F.col("item_discounts"))
    tagged = tag_for_publish(master, "complete_time").withColumn("net_sales", net)
    text = dict(tagged.dtypes)
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) if text[c] == "string" else F.col(c) for c in SHOPEE_MASTER_COLUMNS]
    return tagged.select(*cells, "source_file", "source_row")


def tag_for_publish(df: DataFrame, time_col: str) -> DataFrame:
    """Add Flag 'Final OP', a blank Move to OE/OP, and Month from the time text.

    Month is the first seven characters of the first space-separated token,
    so '2026-05-07 at 13:05' gives '2026-05'; a null time gives ''.
    """
    token = F.substring_index(F.col(time_col), " ", 1)
    return df.withColumns({
        "flag": F.lit("Final OP"),
        "move_to_oe_op": F.lit(""),
        "month": F.coalesce(F.substring(token, 1, 7), F.lit("")),
    })


def blank_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cells as text with nulls as '' (a numeric 0 stays '0')."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols})


def conform_to_header(df: DataFrame, header: list[str], names: dict[str, str]) -> DataFrame:
    """Select ``header`` in order; columns the rows lack become ''."""
    by_header = {h: c for c, h in names.items() if c in df.columns}
    return df.select(*[F.coalesce(F.col(by_header[h]).cast("string"), F.lit("")).alias(h)
                       if h in by_header else F.lit("").alias(h) for h in header])


def publish_table(df: DataFrame, path: str, mode: str = "overwrite", filtered: bool = False,
                  fmt: str = "parquet") -> str:
    """Write a published table; a run filtered to some merchants only appends.

    Returns the save mode used.
    """
    if filtered and mode == "overwrite":
        mode = "append"
    df.write.mode(mode).format(fmt).option("header", "true").save(path)
    return mode

"""GoFood bookings: current versions, daily counts and period comparisons.

A booking is identified by its id; each revision is a new row with a larger
``event_ms``.  Only the current version counts.  Choosing it is an
aggregation (``max`` of a struct led by ``event_ms``) so one busy store or a
heavily revised booking is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.times import jakarta_day
from kedai.functions.text import usable

# Cancellation reasons that count against the merchant, matched exactly.
MERCHANT_CANCEL_REASONS = (
    "MERCHANT_ACCEPTANCE_TIMEOUT", "HIGH_DEMAND", "MERCHANT_HIGH_DEMAND",
    "CCU_PORTAL_MERCHANT_UNCONTACTABLE", "DCU_PORTAL_MERCHANT_UNCONTACTABLE",
    "PORTAL_MERCHANT_UNCONTACTABLE", "MERCHANT_OTHERS", "CCU_PORTAL_MERCHANT_OUT_OF_STOCK",
    "CUSTOMER_OUT_OF_STOCK", "DCU_PORTAL_MERCHANT_OUT_OF_STOCK", "DRIVER_OUT_OF_STOCK",
    "ITEMS_OUT_OF_STOCK", "MCU_PORTAL_MERCHANT_OUT_OF_STOCK", "MERCHANT_ITEMS_OUT_OF_STOCK",
    "PORTAL_MERCHANT_OUT_OF_STOCK", "CCU_PORTAL_MERCHANT_CLOSED", "CUSTOMER_STORE_IS_CLOSED",
    "DCU_PORTAL_MERCHANT_CLOSED", "DRIVER_RESTAURANT_MART_CLOSED", "MCU_PORTAL_MERCHANT_CLOSED",
    "MERCHANT_RESTAURANT_CLOSED", "PORTAL_MERCHANT_CLOSED", "RESTAURANT_CLOSED",
    "CCU_PORTAL_MERCHANT_WRONG_PRICE", "DCU_PORTAL_MERCHANT_WRONG_PRICE",
    "MCU_PORTAL_MERCHANT_WRONG_PRICE", "PORTAL_MERCHANT_WRONG_PRICE",
)

# Booking ids of test bookings start with this prefix.
TEST_PREFIX = "FP"


def current_bookings(bookings: DataFrame) -> DataFrame:
    """The current version of every non-test booking, with its Jakarta ``day``."""
    real = bookings.where(~F.col("id").startswith(TEST_PREFIX))
    latest = real.groupBy("id").agg(F.max(F.struct("event_ms", "merchant_id", "time", "data")).alias("v"))
    return latest.select("id", "v.event_ms", "v.merchant_id", "v.time", "v.data",
                         jakarta_day(F.col("v.time")).alias("day"))


def gofood_stores(roster: DataFrame) -> DataFrame:
    """Distinct trimmed store ids of GoFood roster rows."""
    go = F.coalesce(F.lower(F.trim("aplikasi")).contains("gofood"), F.lit(False))
    return roster.where(go & usable("store_id")).select(F.trim("store_id").alias("store_id")).distinct()


def day_grid(stores: DataFrame, start: str, end: str) -> DataFrame:
    """Every store once per calendar day of the inclusive range."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return stores.select("store_id", F.explode(days).alias("day"))


def is_merchant_cancel(data: str = "data") -> Column:
    return F.coalesce(F.col(f"{data}.cancel_reason_code").isin(*MERCHANT_CANCEL_REASONS), F.lit(False))


def _daily(current: DataFrame, stores: DataFrame, start: str, end: str, measures: dict) -> DataFrame:
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    in_range = current.where(F.col("day").between(F.lit(lo), F.lit(hi)))
    counts = in_range.groupBy(F.col("merchant_id").alias("store_id"), "day").agg(
        *[F.count_if(c).alias(name) for name, c in measures.items()])
    grid = day_grid(stores, start, end)
    out = grid.join(counts, ["store_id", "day"], "left")
    return out.select("store_id", "day", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                           for n in measures])


def daily_bookings(current: DataFrame, stores: DataFrame, start: str, end: str) -> DataFrame:
    """Per store and Jakarta day: completed and total bookings, zero-filled."""
    return _daily(current, stores, start, end, {
        "completed": F.coalesce(F.col("data.status") == "COMPLETED", F.lit(False)),
        "total": F.lit(True)})


def daily_cancellations(current: DataFrame, stores: DataFrame, start: str, end: str) -> DataFrame:
    """Per store and Jakarta day: bookings cancelled for a merchant-side reason, zero-filled."""
    return _daily(current, stores, start, end, {"cancelled": is_merchant_cancel()})


def period_comparison(current: DataFrame, stores: DataFrame, start: str, end: str,
                      lookback_days: int = 10) -> DataFrame:
    """Per store: accepted, total and merchant-cancelled bookings for the range and the days before it."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    prev_lo, prev_hi = lo - dt.timedelta(days=lookback_days), lo - dt.timedelta(days=1)
    cur = F.col("day").between(F.lit(lo), F.lit(hi))
    prev = F.col("day").between(F.lit(prev_lo), F.lit(prev_hi))
    accepted = F.col("data.restaurant_accepted_timestamp").isNotNull()
    cancel = is_merchant_cancel()
    agg = (current.where(cur | prev).groupBy(F.col("merchant_id").alias("store_id")).agg(
        F.count_if(cur & accepted).alias("accepted"), F.count_if(cur).alias("total"),
        F.count_if(cur & cancel).alias("cancelled"), F.count_if(prev & accepted).alias("prev_accepted"),
        F.count_if(prev).alias("prev_total"), F.count_if(prev & cancel).alias("prev_cancelled")))
    cols = ["accepted", "total", "cancelled", "prev_accepted", "prev_total", "prev_cancelled"]
    return stores.join(agg, "store_id", "left").select(
        "store_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])

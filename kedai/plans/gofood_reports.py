"""Jobs over GoFood bookings and saved metric responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.operators import bookings as bk
from kedai.operators import metrics
from kedai.sources import histograms

RANGE_START, RANGE_END = "2026-02-01", "2026-04-30"


def _current(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return bk.current_bookings(t.bookings), bk.gofood_stores(t.roster)


def daily_bookings(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per GoFood store and Jakarta day: completed and total bookings, zero-filled."""
    cur, stores = _current(spark, root)
    return bk.daily_bookings(cur, stores, start, end)


def daily_cancellations(spark: SparkSession, root: str, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """Per GoFood store and Jakarta day: merchant-side cancellations, zero-filled."""
    cur, stores = _current(spark, root)
    return bk.daily_cancellations(cur, stores, start, end)


def period_comparison(spark: SparkSession, root: str, start: str = RANGE_START,
                      end: str = RANGE_END) -> DataFrame:
    """Per GoFood store: accepted, total and cancelled bookings, now and in the ten days before."""
    cur, stores = _current(spark, root)
    return bk.period_comparison(cur, stores, start, end)


def flatten_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Buckets of every successful saved metric response."""
    return histograms.flatten_histograms(Tables(spark, root).histogram_responses)


def period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per GoFood store and Jakarta day: sales, fees, orders and cancellations from saved responses."""
    return metrics.period_metrics(Tables(spark, root).histogram_responses)


def spread_total(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation totals without buckets spread over the days of their range."""
    used = metrics.used_responses(Tables(spark, root).histogram_responses)
    return metrics.spread_total(used)


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per GoFood store: totals and per-day averages."""
    return metrics.store_totals(period_metrics(spark, root))


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per GoFood store and calendar month: summed measures with a month label."""
    return metrics.monthly_metrics(period_metrics(spark, root))


def gofood_daily_master(spark: SparkSession, root: str) -> DataFrame:
    """The published GoFood daily table with idle days dropped."""
    return metrics.gofood_daily_master(period_metrics(spark, root), Tables(spark, root).roster)


def _months(start: str, end: str) -> list:
    d = dt.date.fromisoformat(start).replace(day=1)
    last = dt.date.fromisoformat(end)
    out = []
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def gofood_calendar_baseline(spark: SparkSession, root: str, start: str = RANGE_START,
                             end: str = RANGE_END) -> DataFrame:
    """Per GoFood store: gross sales and orders for each calendar month of the range."""
    t = Tables(spark, root)
    stores = t.histogram_responses.select("store_id").distinct()
    daily = period_metrics(spark, root).where(F.col("day").between(F.lit(dt.date.fromisoformat(start)),
                                                                   F.lit(dt.date.fromisoformat(end))))
    return metrics.calendar_baseline(daily, stores, t.roster, _months(start, end))


def store_daily_operations(spark: SparkSession, root: str, start: str = RANGE_START,
                           end: str = RANGE_END) -> DataFrame:
    """Per GoFood store and day: bookings, merchant cancellations and sales side by side."""
    b = daily_bookings(spark, root, start, end)
    c = daily_cancellations(spark, root, start, end)
    m = period_metrics(spark, root).where(F.col("day").between(F.lit(dt.date.fromisoformat(start)),
                                                               F.lit(dt.date.fromisoformat(end))))
    m = m.select("store_id", "day", "gross", "net", "orders")
    out = b.join(c, ["store_id", "day"], "full").join(m, ["store_id", "day"], "full")
    cols = ["completed", "total", "cancelled", "gross", "net", "orders"]
    return out.select("store_id", "day", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols])

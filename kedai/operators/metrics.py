"""GoFood store metrics from saved date-histogram responses.

Bucket values are summed as decimals, so daily sums and differences do not
depend on summation order.

Per (store, metric, range) the latest successful response is used.  Its
buckets become daily values in Asia/Jakarta; a cancellations response that
carries only a total is spread evenly over the days of its range.  Every day
of every used range appears, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.functions.times import jakarta_day
from kedai.operators.baseline import half_even_ratio, month_grid, truncated_ratio
from kedai.sources.histograms import COUNT_METRICS, parsed_response, response_status

# Metric names of the responses and the measure each fills.
MEASURES = {"gross_sales": "gross", "net_sales": "net", "commission": "commission",
            "ad_spend": "ad_spend", "orders": "orders", "cancellations": "cancellations"}
MONEY = ("gross", "net", "commission", "ad_spend")
RESPONSE_KEY = ["store_id", "metric", "range_from_ms", "range_to_ms"]


def used_responses(responses: DataFrame) -> DataFrame:
    """The latest status-200 response per store, metric and range, parsed.

    The choice reads only the status JVM-side; the body is parsed only for
    the chosen responses.
    """
    ok = responses.where(response_status(F.col("body")) == 200)
    chosen = ok.groupBy(*RESPONSE_KEY).agg(F.max(F.struct("fetched_at", "response_id")).alias("c")) \
        .select(F.col("c.response_id").alias("response_id"))
    used = ok.join(chosen, "response_id", "left_semi")
    return used.select(*RESPONSE_KEY, "response_id", parsed_response(F.col("body")).alias("p"),
                       jakarta_day(F.col("range_from_ms")).alias("first_day"),
                       jakarta_day(F.col("range_to_ms")).alias("last_day"))


def spread_total(used: DataFrame) -> DataFrame:
    """Days of cancellations responses with a total but no bucket array.

    Day i of n (1-based, date order) gets total div n, plus one when
    i <= total mod n, so the days sum to the total.
    """
    only_total = used.where((F.col("metric") == "cancellations") & ~F.col("p.has_buckets")
                            & F.col("p.total").isNotNull())
    n = F.datediff(F.col("last_day"), F.col("first_day")) + 1
    days = only_total.select("store_id", F.col("p.total").alias("total"), n.alias("n"),
                             F.posexplode(F.sequence("first_day", "last_day")).alias("i", "day"))
    base = F.floor(F.col("total") / F.col("n")).cast("bigint")
    extra = F.when(F.col("i") + 1 <= F.pmod(F.col("total"), F.col("n")), 1).otherwise(0)
    return days.select("store_id", "day", (base + extra).cast("bigint").alias("cancellations"))


def bucket_values(used: DataFrame) -> DataFrame:
    """(store, day, metric, value) of every bucket with a usable key."""
    b = used.select("store_id", "metric", F.explode("p.buckets").alias("b"))
    value = F.when(F.col("metric").isin(*COUNT_METRICS), F.col("b.doc_count").cast("double")) \
        .otherwise(F.col("b.value"))
    return b.where(F.col("b.key").isNotNull() & (F.col("b.key") != 0)).select(
        "store_id", jakarta_day(F.col("b.key")).alias("day"), "metric",
        value.cast("decimal(38,6)").alias("value"))


def _trunc(c: Column) -> Column:
    return c.cast("decimal(38,6)").cast("bigint")


def period_metrics(responses: DataFrame) -> DataFrame:
    """Per store and Jakarta day: gross, net, commission, ad spend, orders, cancellations,
    deduction (gross - net) and average order value (trunc(gross / orders), 0 without orders).
    """
    used = used_responses(responses)
    values = bucket_values(used)
    spread = spread_total(used).select("store_id", "day", F.lit("cancellations").alias("metric"),
                                       F.col("cancellations").cast("decimal(38,6)").alias("value"))
    allv = values.unionByName(spread)
    sums = allv.groupBy("store_id", "day").agg(*[
        F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(name) for m, name in MEASURES.items()])
    grid = used.select("store_id", F.explode(F.sequence("first_day", "last_day")).alias("day")).distinct()
    out = grid.join(sums, ["store_id", "day"], "left")
    zero = F.lit(0).cast("decimal(38,6)")
    raw = {name: F.coalesce(F.col(name), zero) for name in MEASURES.values()}
    gross = _trunc(raw["gross"])
    orders = _trunc(raw["orders"])
    return out.select(
        "store_id", "day",
        *[_trunc(raw[n]).alias(n) for n in ("gross", "net", "commission", "ad_spend", "orders", "cancellations")],
        _trunc(raw["gross"] - raw["net"]).alias("deduction"),
        F.when(orders > 0, truncated_ratio(gross, orders)).otherwise(F.lit(0)).cast("bigint").alias("aov"))


def store_totals(daily: DataFrame) -> DataFrame:
    """Per store: totals and per-day averages over all its days, idle days included."""
    cols = ["gross", "net", "commission", "ad_spend", "orders", "cancellations"]
    t = daily.groupBy("store_id").agg(F.count(F.lit(1)).alias("days"),
                                      *[F.sum(c).cast("bigint").alias(c) for c in cols])
    return t.select(
        "store_id", "days", *cols,
        truncated_ratio(F.col("gross"), F.col("days")).alias("avg_gross"),
        truncated_ratio(F.col("net"), F.col("days")).alias("avg_net"),
        half_even_ratio(F.col("orders"), F.col("days")).alias("avg_orders"),
        F.bround(F.col("cancellations").cast("decimal(38,10)") / F.col("days"), 2).cast("double")
        .alias("avg_cancellations"))


def monthly_metrics(daily: DataFrame) -> DataFrame:
    """Per store and calendar month: summed measures, deduction, order value and a label."""
    cols = ["gross", "net", "commission", "ad_spend", "orders", "cancellations"]
    m = daily.groupBy("store_id", F.trunc("day", "month").alias("month_start")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols])
    return m.select(
        "store_id", "month_start", F.date_format("month_start", "MMMM yyyy").alias("label"), *cols,
        (F.col("gross") - F.col("net")).alias("deduction"),
        F.when(F.col("orders") > 0, truncated_ratio(F.col("gross"), F.col("orders"))).otherwise(F.lit(0))
        .cast("bigint").alias("aov"))


def store_names(roster: DataFrame) -> DataFrame:
    """Outlet name of the first GoFood roster row per store id."""
    go = F.coalesce(F.lower(F.trim("aplikasi")).contains("gofood"), F.lit(False))
    rows = roster.where(go & F.col("store_id").isNotNull())
    return rows.groupBy("store_id").agg(F.min(F.struct("source_row", "nama_outlet")).alias("f")) \
        .select("store_id", F.col("f.nama_outlet").alias("outlet_name"))


def gofood_daily_master(daily: DataFrame, roster: DataFrame) -> DataFrame:
    """The published GoFood daily table: idle days dropped, outlet names attached."""
    named = daily.join(store_names(roster), "store_id", "left")
    busy = (F.col("gross") != 0) | (F.col("commission") != 0) | (F.col("ad_spend") != 0) \
        | (F.col("orders") != 0) | (F.col("cancellations") != 0)
    return named.where(busy).select(
        F.col("day").alias("tanggal"), F.coalesce("outlet_name", "store_id").alias("outlet_name"), "store_id",
        F.col("gross").alias("penjualan_kotor"), F.col("commission").alias("biaya_komisi"),
        F.col("ad_spend").alias("pengeluaran_iklan_diskon"), F.col("orders").alias("order_sukses"),
        F.col("cancellations").alias("order_batal"))


def calendar_baseline(daily: DataFrame, stores: DataFrame, roster: DataFrame, months: list) -> DataFrame:
    """Per store: gross sales and orders for each calendar month of the range, zero-filled.

    Average sales is truncated, average orders rounded half to even, over
    the number of calendar months (not observed months).
    """
    n = len(months)
    monthly = daily.groupBy("store_id", F.trunc("day", "month").alias("month_start")).agg(
        F.sum("gross").cast("bigint").alias("sales"), F.sum("orders").cast("bigint").alias("orders"))
    grid = month_grid(stores.select("store_id"), months)
    out = grid.join(monthly, ["store_id", "month_start"], "left").join(store_names(roster), "store_id", "left")
    out = out.select("store_id", F.coalesce("outlet_name", "store_id").alias("merchant"), "month_no",
                     "month_start", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                     F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    w = Window.partitionBy("store_id")
    return out.select("store_id", "merchant", F.lit("GoFood").alias("aplikasi"), "month_no", "month_start",
                      "sales", "orders",
                      truncated_ratio(F.sum("sales").over(w), n).alias("avg_sales"),
                      half_even_ratio(F.sum("orders").over(w), n).alias("avg_orders"))

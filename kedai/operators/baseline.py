"""Monthly sales baselines per merchant, combined across platforms.

Baselines stay in long form (one row per merchant and month number) until the
output step pivots them.  Month numbering only needs the distinct months of
the data, which is bounded by the report range, so that list alone is
collected to build the pivot values and the zero-filled month grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASELINE_COLUMNS = ("merchant", "aplikasi", "month_no", "month_start", "sales", "orders",
                    "avg_sales", "avg_orders")


def merchant_monthly(rows: DataFrame, merchant: str = "merchant", time: str = "time",
                     sales: str = "sales", weight: str = "weight") -> DataFrame:
    """Per merchant and month: summed sales and order weight (partial aggregation first)."""
    return (rows.groupBy(F.col(merchant).alias("merchant"),
                         F.trunc(F.to_date(time), "month").alias("month_start"))
            .agg(F.sum(sales).cast("bigint").alias("sales"),
                 F.sum(weight).cast("bigint").alias("orders")))


def observed_months(monthly: DataFrame) -> list:
    """Sorted distinct months present in ``monthly`` (at most one per calendar month)."""
    return [r[0] for r in monthly.select("month_start").distinct().orderBy("month_start").collect()]


def half_even_ratio(total: Column, n: int | Column) -> Column:
    """``total / n`` rounded half to even, as bigint."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.bround(total.cast("decimal(38,6)") / n.cast("decimal(38,6)"), 0).cast("bigint")


def truncated_ratio(total: Column, n: int | Column) -> Column:
    """``total / n`` truncated toward zero, as bigint."""
    n = F.lit(n) if isinstance(n, int) else n
    return (total.cast("decimal(38,6)") / n.cast("decimal(38,6)")).cast("bigint")


def month_grid(keys: DataFrame, months: list) -> DataFrame:
    """Every key row once per month, numbered 1..N in date order."""
    arr = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    return keys.select("*", F.posexplode(arr).alias("pos", "month_start")).select(
        *keys.columns, (F.col("pos") + 1).cast("int").alias("month_no"), "month_start")


def baseline_long(monthly: DataFrame, aplikasi: str, months: list | None = None) -> DataFrame:
    """Zero-filled baseline over the months observed anywhere in ``monthly``.

    One row per merchant with data and per month number 1..N.  Average sales
    is total / N unrounded; average orders is total / N rounded half to even.
    """
    if months is None:
        months = observed_months(monthly)
    n = max(len(months), 1)
    totals = monthly.groupBy("merchant").agg(F.sum("sales").alias("tot_sales"),
                                             F.sum("orders").alias("tot_orders"))
    grid = month_grid(totals, months)
    cells = monthly.select(F.col("merchant").alias("_m"), F.col("month_start").alias("_at"), "sales", "orders")
    out = grid.join(cells, F.expr("merchant <=> _m and month_start = _at"), "left")
    return out.select(
        "merchant", F.lit(aplikasi).alias("aplikasi"), "month_no", "month_start",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        (F.col("tot_sales").cast("double") / F.lit(float(n))).alias("avg_sales"),
        half_even_ratio(F.col("tot_orders"), n).alias("avg_orders"))


def baseline_wide(long: DataFrame, n_months: int, key_cols=("merchant", "aplikasi")) -> DataFrame:
    """Sheet layout: interleaved 'Omzet Bulan ke-i' / 'Order Bulan ke-i' then averages."""
    values = list(range(1, n_months + 1))
    wide = (long.groupBy(*key_cols, "avg_sales", "avg_orders")
            .pivot("month_no", values)
            .agg(F.first("sales").alias("s"), F.first("orders").alias("o")))
    cells = []
    for i in values:
        cells += [F.coalesce(F.col(f"{i}_s"), F.lit(0)).alias(f"Omzet Bulan ke-{i}"),
                  F.coalesce(F.col(f"{i}_o"), F.lit(0)).alias(f"Order Bulan ke-{i}")]
    return wide.select(
        F.col("merchant").alias("Merchant"), F.col("aplikasi").alias("Aplikasi"), *cells,
        F.col("avg_sales").alias("Rata-rata Omzet"), F.col("avg_orders").alias("Rata-rata Order"))


COMBINED_COLUMNS = ("merchant", "aplikasi", "month_no", "sales", "orders", "avg_sales", "avg_orders")


def combine_baselines(parts: list[DataFrame], n_months: int | None = None) -> DataFrame:
    """Stack platform baselines aligned by month number, zero-filled to the widest N.

    Each part has ``merchant``, ``aplikasi``, ``month_no``, ``sales``,
    ``orders``, ``avg_sales``, ``avg_orders`` and optionally ``row_id``
    (a merchant row identity when names can repeat, such as GoFood stores).
    Averages are carried unchanged from the input rows.
    """
    shaped = []
    for p in parts:
        row_id = F.col("row_id") if "row_id" in p.columns else F.col("merchant")
        shaped.append(p.select(row_id.cast("string").alias("row_id"), "merchant", "aplikasi",
                               F.col("month_no").cast("int"), F.col("sales").cast("bigint"),
                               F.col("orders").cast("bigint"), F.col("avg_sales").cast("double"),
                               F.col("avg_orders").cast("bigint")))
    stacked = shaped[0]
    for s in shaped[1:]:
        stacked = stacked.unionByName(s)
    if n_months is None:
        n_months = stacked.agg(F.max("month_no")).collect()[0][0] or 0
    rows = stacked.groupBy("aplikasi", "row_id").agg(
        F.first("merchant").alias("merchant"), F.first("avg_sales").alias("avg_sales"),
        F.first("avg_orders").alias("avg_orders"))
    grid = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(n_months, 1)))).alias("month_no"))
    if n_months == 0:
        grid = grid.limit(0)
    cells = stacked.select(F.col("aplikasi").alias("_a"), F.col("row_id").alias("_r"), F.col("month_no").alias("_n"),
                           "sales", "orders")
    out = grid.join(cells, F.expr("aplikasi = _a and row_id <=> _r and month_no = _n"), "left")
    return out.select("row_id", "merchant", "aplikasi", F.col("month_no").cast("int"),
                      F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      "avg_sales", "avg_orders")


def platform_label(aplikasi: str = "aplikasi") -> Column:
    """'grab', 'shopee' or 'go' from a platform label."""
    a = F.lower(F.col(aplikasi))
    return F.when(a.contains("grab"), "grab").when(a.contains("shopee"), "shopee").otherwise("go")


PLATFORMS = ("grab", "shopee", "go")


def platform_summary(combined: DataFrame, n_months: int) -> DataFrame:
    """Per platform: merchant rows and platform-level monthly averages (half-even).

    All three platforms appear, with zeros when absent.
    """
    n = max(n_months, 1)
    per = combined.groupBy(platform_label().alias("platform")).agg(
        F.count_distinct(F.struct("aplikasi", "row_id")).alias("merchants"), F.sum("sales").alias("s"),
        F.sum("orders").alias("o"))
    # Rows made from a Python list would start a Python worker for each core.
    names = combined.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, PLATFORMS))).alias("platform"))
    out = names.join(per, "platform", "left")
    return out.select("platform", F.coalesce("merchants", F.lit(0)).cast("bigint").alias("merchants"),
                      F.coalesce(half_even_ratio(F.col("s"), n), F.lit(0)).cast("bigint").alias("avg_sales"),
                      F.coalesce(half_even_ratio(F.col("o"), n), F.lit(0)).cast("bigint").alias("avg_orders"))


def recompute_averages(wide: DataFrame, month_prefixes=("Omzet Bulan ke-", "Order Bulan ke-")) -> DataFrame:
    """Recompute each wide baseline row's averages from its month cells.

    Month columns are found by prefix; a missing or non-numeric cell counts
    as 0.  Sales are truncated, orders rounded half to even, over N columns.
    """
    sales_cols = [c for c in wide.columns if c.startswith(month_prefixes[0])]
    order_cols = [c for c in wide.columns if c.startswith(month_prefixes[1])]
    n = max(len(sales_cols), 1)

    def total(cols):
        cells = [F.coalesce(F.col(f"`{c}`").cast("string").try_cast("decimal(38,6)"), F.lit(0)) for c in cols]
        return F.aggregate(F.array(*cells), F.lit(0).cast("decimal(38,6)"), lambda acc, x: acc + x) \
            if cells else F.lit(0)
    return wide.withColumns({
        "Rata-rata Omzet": truncated_ratio(total(sales_cols), n),
        "Rata-rata Order": half_even_ratio(total(order_cols), n),
    })


def outlet_scorecard(combined: DataFrame, n_months: int, owners: DataFrame, report_date: Column) -> DataFrame:
    """Per outlet: per-platform mean monthly sales and orders, totals before rounding, owner, date."""
    n = float(max(n_months, 1))
    p = platform_label()
    agg = combined.groupBy(F.col("merchant").alias("outlet")).agg(*[
        F.sum(F.when(p == plat, F.col(m)).otherwise(F.lit(0))).alias(f"{plat}_{m}_sum")
        for plat in PLATFORMS for m in ("sales", "orders")])
    means = {f"{plat}_{m}": F.col(f"{plat}_{m}_sum").cast("decimal(38,6)") / F.lit(n).cast("decimal(38,6)")
             for plat in PLATFORMS for m in ("sales", "orders")}
    # Sums are added before the one division, so thirds of a rupiah aren't lost.
    total_sales, total_orders = (
        sum((F.col(f"{p}_{m}_sum") for p in PLATFORMS), F.lit(0)).cast("decimal(38,6)") / F.lit(n).cast("decimal(38,6)")
        for m in ("sales", "orders"))

    def trunc(c):
        return c.cast("bigint")

    def half_even(c):
        return F.bround(c, 0).cast("bigint")
    out = agg.select("outlet", *[(trunc(means[k]) if k.endswith("sales") else half_even(means[k])).alias(k)
                                 for k in means],
                     trunc(total_sales).alias("total_sales"), half_even(total_orders).alias("total_orders"))
    out = out.join(owners.withColumnRenamed("outlet", "outlet"), "outlet", "left")
    return out.select("outlet", "grab_sales", "grab_orders", "shopee_sales", "shopee_orders", "go_sales",
                      "go_orders", "total_sales", "total_orders", F.coalesce("owner", F.lit("-")).alias("owner"),
                      report_date.alias("report_date"))


def update_baseline_rows(sheet: DataFrame, updates: DataFrame, key: str, order: str, n_months: int = 3):
    """Write month values onto the first sheet row per key; never insert.

    ``updates`` has ``key``, ``month_no``, ``sales`` and ``orders``; missing
    months are written as 0 on matched rows.  Returns the updated sheet and
    the update keys no sheet row has.
    """
    months = list(range(1, n_months + 1))
    wide = updates.where(F.col("month_no").isin(months)).groupBy(key).pivot("month_no", months).agg(
        F.first("sales").alias("sales"), F.first("orders").alias("orders"))
    cells = {}
    for i in months:
        cells[f"sales_{i}"] = F.coalesce(F.col(f"{i}_sales"), F.lit(0)).cast("bigint")
        cells[f"orders_{i}"] = F.coalesce(F.col(f"{i}_orders"), F.lit(0)).cast("bigint")
    wide = wide.select(key, *[c.alias(n) for n, c in cells.items()])
    first = sheet.groupBy(key).agg(F.min(order).alias("_first"))
    marked = sheet.join(first, key, "left").withColumn("_is_first", F.col(order) == F.col("_first"))
    out = marked.join(wide.withColumn("_hit", F.lit(True)), key, "left")
    values = {n: F.when(F.col("_is_first") & F.col("_hit"), F.col(n)) for n in cells}
    updated = out.select(*sheet.columns, *[v.alias(n) for n, v in values.items()],
                         F.coalesce(F.col("_is_first") & F.col("_hit"), F.lit(False)).alias("updated"))
    unmatched = wide.select(key).join(sheet.select(key).distinct(), key, "left_anti")
    return updated, unmatched

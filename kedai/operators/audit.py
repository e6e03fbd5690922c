"""Audits of landed ledger exports: frequencies, duplicates, anomalies and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.functions.money import decimal_or_null, is_zero_or_blank
from kedai.functions.times import export_time


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, each distinct non-null value as written and its row count, most frequent first."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cv")).select("cv.*").where(F.col("value").isNotNull())
    return (stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def category_status_crosstab(df: DataFrame, row: str = "category", col: str = "status") -> DataFrame:
    """Counts for every pair of an occurring row value and column value, zero-filled.

    The result has a row for each pair by definition, so the two lists of
    distinct values are crossed, on the executors.
    """
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = rows.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    grid = counts.select(row).distinct().crossJoin(counts.select(col).distinct())
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def duplicate_orders(df: DataFrame, account: str = "account", id_col: str = "long_order_id") -> DataFrame:
    """Rows whose order ID repeats within their account, with the account's repeated-ID count.

    Null IDs are equal to each other, so null-ID rows are listed when there
    are two or more, but they are not counted as a repeated ID.  Counting is
    an aggregation joined back on (account, id), so a hot ID is combined
    map-side before the shuffle.
    """
    counts = df.groupBy(account, id_col).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.where(F.col("_n") > 1)
    per_account = (repeated.where(F.col(id_col).isNotNull()).groupBy(account)
                   .agg(F.count(F.lit(1)).alias("dup_ids")))
    listed = df.join(repeated.select(account, id_col), [df[account] == repeated[account],
                                                         df[id_col].eqNullSafe(repeated[id_col])], "left_semi")
    return (listed.join(per_account, account, "left")
            .withColumn("dup_ids", F.coalesce("dup_ids", F.lit(0)).cast("bigint")))


def first_listed(dups: DataFrame, n: int = 10, account: str = "account",
                 id_col: str = "long_order_id") -> DataFrame:
    """The first ``n`` listed rows per account by ID (a top-n report per account)."""
    from pyspark.sql import Window
    w = Window.partitionBy(account).orderBy(F.asc_nulls_last(id_col), "source_file", "source_row")
    return dups.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def zero_sales_anomalies(df: DataFrame, account: str = "account") -> DataFrame:
    """Per account, Completed or Transferred rows whose net sales is missing or zero."""
    hit = F.col("status").isin("Completed", "Transferred") & is_zero_or_blank("net_sales")
    return df.groupBy(account).agg(F.count_if(hit).alias("anomalies"))


def reconcile_sales(df: DataFrame, account: str = "account") -> DataFrame:
    """Per account and month of creation: net sales of all rows, payments, and the rest."""
    sales = F.coalesce(decimal_or_null("net_sales"), F.lit(0).cast("decimal(18,2)"))
    rows = df.select(account, F.trunc(F.to_date(export_time("created_on")), "month").alias("month_start"),
                     sales.alias("s"), (F.col("category") == "Payment").alias("is_payment"))
    agg = (rows.where(F.col("month_start").isNotNull()).groupBy(account, "month_start")
           .agg(F.sum("s").alias("all_sales"),
                F.sum(F.when(F.col("is_payment"), F.col("s")).otherwise(F.lit(0))).alias("payment_sales")))
    return agg.select(account, "month_start",
                      F.col("all_sales").cast("decimal(18,2)").alias("all_sales"),
                      F.col("payment_sales").cast("decimal(18,2)").alias("payment_sales"),
                      (F.col("all_sales") - F.col("payment_sales")).cast("decimal(18,2)").alias("other_sales"))


def adjustment_audit(df: DataFrame, month: str, account: str = "account") -> DataFrame:
    """Per account for one month ('yyyy-MM') of creation: adjustments and payment orders and sales."""
    created = export_time("created_on")
    sales = F.coalesce(decimal_or_null("net_sales"), F.lit(0).cast("decimal(18,2)"))
    rows = df.where(F.date_format(created, "yyyy-MM") == month).select(
        account, "category", "long_order_id", sales.alias("s"))
    pay = F.col("category") == "Payment"
    both = F.col("category").isin("Payment", "Adjustment")
    agg = rows.groupBy(account).agg(
        F.count_if(F.col("category") == "Adjustment").alias("adjustment_rows"),
        F.count_distinct(F.when(pay, F.col("long_order_id"))).alias("payment_orders"),
        F.sum(F.when(pay, F.col("s")).otherwise(F.lit(0))).alias("payment_sales"),
        F.count_distinct(F.when(both, F.col("long_order_id"))).alias("both_orders"),
        F.sum(F.when(both, F.col("s")).otherwise(F.lit(0))).alias("both_sales"))
    return agg.select(account, F.col("adjustment_rows").cast("bigint"), F.col("payment_orders").cast("bigint"),
                      F.col("payment_sales").cast("decimal(18,2)"), F.col("both_orders").cast("bigint"),
                      F.col("both_sales").cast("decimal(18,2)"))


def master_stats(before: DataFrame, after: DataFrame, by: str = "range",
                 merchant: str = "merchant") -> DataFrame:
    """Per group: rows before and after dedupe, distinct merchants and rows removed."""
    b = before.groupBy(by).agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy(by).agg(F.count(F.lit(1)).alias("rows_after"),
                              F.count_distinct(merchant).alias("merchants"))
    return (b.join(a, by, "left")
            .select(by, "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    F.coalesce("merchants", F.lit(0)).cast("bigint").alias("merchants"),
                    (F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).alias("removed")))

"""Monthly baselines per platform and their combined report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import Tables
from kedai.functions.times import indonesian_long_date
from kedai.operators import baseline, grab
from kedai.operators import roster as ro
from kedai.session import run_dir

# The default three-month report range of a baseline run.
RANGE_START, RANGE_END = "2026-02-01", "2026-04-30"


def harmonize_grab(spark: SparkSession, root: str) -> DataFrame:
    """Grab ledger and insights exports in one row shape."""
    t = Tables(spark, root)
    return grab.harmonize_grab(t.grab_ledger, t.grab_insights)


def grab_baseline(spark: SparkSession, root: str, start: str = RANGE_START,
                  end: str = RANGE_END) -> DataFrame:
    """Per Grab merchant: monthly net sales and orders numbered by observed month, with averages."""
    rows = grab.baseline_rows(harmonize_grab(spark, root), start, end)
    monthly = baseline.merchant_monthly(rows)
    return baseline.baseline_long(monthly, "GrabFood")


def grab_baseline_sheet(spark: SparkSession, root: str, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """The Grab baseline in sheet layout (interleaved month columns, then averages)."""
    long = grab_baseline(spark, root, start, end)
    n = long.agg({"month_no": "max"}).collect()[0][0] or 0
    return baseline.baseline_wide(long, n)


# Date the scorecard reports as its issue date.
REPORT_AS_OF = "2027-01-10"


def _platform_parts(spark: SparkSession, root: str) -> list[DataFrame]:
    from kedai.plans import gofood_reports, shopee_reports
    go = gofood_reports.gofood_calendar_baseline(spark, root).withColumn("row_id", F.col("store_id"))
    return [grab_baseline(spark, root), shopee_reports.shopee_baseline(spark, root), go]


def combined_baselines(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The stacked baselines and their month count N (the widest platform's)."""
    combined = baseline.combine_baselines(_platform_parts(spark, root))
    n = combined.agg(F.max("month_no")).collect()[0][0] or 0
    return combined, n


def combine_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Grab, Shopee and GoFood baselines stacked, months aligned by number."""
    combined, _ = combined_baselines(spark, root)
    return combined.select(*baseline.COMBINED_COLUMNS)


def platform_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per platform of the combined baseline: merchants and average monthly sales and orders."""
    combined, n = combined_baselines(spark, root)
    return baseline.platform_summary(combined, n)


def combined_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The combined baseline in sheet layout."""
    combined, n = combined_baselines(spark, root)
    return baseline.baseline_wide(combined, n, key_cols=("row_id", "merchant", "aplikasi")).drop("row_id")


def recompute_averages(spark: SparkSession, root: str) -> DataFrame:
    """Each combined row's averages recomputed from its month cells."""
    wide = baseline.recompute_averages(combined_sheet(spark, root))
    return wide.select(F.col("Aplikasi").alias("aplikasi"), F.col("Merchant").alias("merchant"),
                       F.col("Rata-rata Omzet").alias("avg_sales"), F.col("Rata-rata Order").alias("avg_orders"))


def _scorecard(spark: SparkSession, root: str, combined: DataFrame, n: int, as_of: str) -> DataFrame:
    outlets = combined.select(F.col("merchant").alias("outlet")).distinct()
    owners = ro.lookup_owner(outlets, Tables(spark, root).roster)
    date = indonesian_long_date(F.lit(dt.date.fromisoformat(as_of)))
    return baseline.outlet_scorecard(combined, n, owners, date)


def outlet_scorecard(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per outlet: platform averages, their totals, owner and an Indonesian report date."""
    return _scorecard(spark, root, *combined_baselines(spark, root), as_of)


def report_sections(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> dict[str, DataFrame]:
    """The report's tables by name: three platform baselines, the combined sheet, platform summary and scorecard.

    Platform baselines and their combination are computed once, into the shared
    folder, and all sections read them there.
    """
    folder = run_dir(spark, "baseline_report")

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    names = ("grab_baseline", "shopee_baseline", "gofood_baseline")
    parts = {name: keep(name, df) for name, df in zip(names, _platform_parts(spark, root), strict=True)}
    combined = keep("combined", baseline.combine_baselines(list(parts.values())))
    n = combined.agg(F.max("month_no")).first()[0] or 0
    return {
        **parts, "gofood_baseline": parts["gofood_baseline"].drop("row_id"),
        "combined": baseline.baseline_wide(combined, n, key_cols=("row_id", "merchant", "aplikasi")).drop("row_id"),
        "platform_summary": baseline.platform_summary(combined, n),
        "outlet_scorecard": _scorecard(spark, root, combined, n, as_of),
    }


def baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """The full baseline report: all its tables as one, named by ``section``; columns a section lacks are null."""
    sections = [df.select(F.lit(name).alias("section"), "*") for name, df in report_sections(spark, root).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)


def write_baseline_report(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write each section of the baseline report to a folder of its name."""
    paths = {}
    for name, df in report_sections(spark, root).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths

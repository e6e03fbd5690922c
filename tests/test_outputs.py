"""Writers round-trip: what a run writes reads back as the job's result."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kedai.operators import warehouse as wh
from kedai.plans import baselines, outputs, shopee_reports, warehouse_jobs
from kedai.sinks import read_snapshot
from kedai.sources.reports import MissingColumnsError


def test_warehouse_refresh_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wh-")
    first = outputs.refresh_warehouse_tables(spark, small_dir, out)
    again = outputs.refresh_warehouse_tables(spark, small_dir, out)
    assert again["fact_transactions"] == first["fact_transactions"] + 1
    fact = read_snapshot(spark, f"{out}/fact_transactions").drop("month_start", "updated_at")
    want = warehouse_jobs.refresh_warehouse(spark, small_dir)
    cols = [c for c in want.columns]
    assert fact.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(fact.select(*cols)).count() == 0
    stg = read_snapshot(spark, f"{out}/stg_grab_orders")
    assert stg.count() == wh.stage_grab(spark.read.parquet(f"{small_dir}/grab_ledger.parquet")).count()


def test_order_registry_appends_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="reg-")
    outputs.append_order_ids(spark, small_dir, out)
    n = read_snapshot(spark, f"{out}/order_registry").count()
    outputs.append_order_ids(spark, small_dir, out)
    assert read_snapshot(spark, f"{out}/order_registry").count() == n
    assert n == shopee_reports.new_order_ids(spark, small_dir).count()


def test_daily_and_wallet_writers(spark, small_dir):
    out = tempfile.mkdtemp(prefix="out-")
    outputs.write_gofood_daily(spark, small_dir, out)
    master = spark.read.parquet(f"{out}/gofood_daily/master")
    per_store = spark.read.parquet(f"{out}/gofood_daily/per_store")
    assert master.count() == per_store.count()
    paths = outputs.write_wallet_tables(spark, small_dir, out)
    assert set(paths) == {"Ads_Deduction", "Adjustment", "Order_Payment_Details", "Overall"}
    for p in paths.values():
        spark.read.parquet(p).count()


def test_validate_exports_names_missing_columns(spark, small_dir):
    with pytest.raises(MissingColumnsError) as err:
        outputs.validate_exports(spark, small_dir)
    assert "created_on" in str(err.value) or "net_sales" in str(err.value) or "category" in str(err.value)


def test_baseline_report_has_every_section(spark, small_dir):
    paths = baselines.write_baseline_report(spark, small_dir, tempfile.mkdtemp(prefix="report-"))
    written = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert set(written) == {"grab_baseline", "shopee_baseline", "gofood_baseline", "combined", "platform_summary", "outlet_scorecard"}
    report = baselines.baseline_report(spark, small_dir)
    assert {r.section: r["count"] for r in report.groupBy("section").count().collect()} == written and all(written.values())
    summary = report.where("section = 'platform_summary'").select("platform", "merchants", F.col("avg_sales").cast("bigint"), "avg_orders")
    assert summary.exceptAll(baselines.platform_summary(spark, small_dir)).isEmpty()

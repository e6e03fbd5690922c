"""Literal cases for rules that are easy to lose."""

import datetime as dt

from pyspark.sql import functions as F

from kedai.functions.money import decimal_or_null, locale_money, with_locale_money
from kedai.operators import baseline, roster
from kedai.plans import outputs


def test_null_merchants_keep_their_sales(spark):
    rows = [(None, dt.date(2026, 2, 1), 500, 2), ("a", dt.date(2026, 2, 1), 100, 1), ("a", dt.date(2026, 3, 1), 300, 1)]
    long = baseline.baseline_long(spark.createDataFrame(rows, "merchant string, month_start date, sales long, orders long"), "GrabFood")
    got = {(r.merchant, r.month_no): (r.sales, r.orders, r.avg_sales) for r in long.collect()}
    assert got == {(None, 1): (500, 2, 250.0), (None, 2): (0, 0, 250.0), ("a", 1): (100, 1, 200.0), ("a", 2): (300, 1, 200.0)}
    both = baseline.combine_baselines([long])
    assert {(r.merchant, r.month_no): r.sales for r in both.collect()}[(None, 1)] == 500


def test_scorecard_adds_platforms_before_dividing(spark):
    rows = [("x", p, 1, 100, 1) for p in ("GrabFood", "ShopeeFood", "GoFood")]
    combined = spark.createDataFrame(rows, "merchant string, aplikasi string, month_no int, sales long, orders long")
    owners = spark.createDataFrame([("x", "Ani")], "outlet string, owner string")
    row = baseline.outlet_scorecard(combined, 3, owners, F.lit("today")).first()
    assert (row.grab_sales, row.total_sales, row.total_orders) == (33, 100, 1)


def test_owner_lookup_trims_both_sides(spark):
    names = spark.createDataFrame([(1, " Foo Bar Baru", "Ani"), (2, "foo bar", "Budi")], "source_row long, nama_outlet string, owner string")
    outlets = spark.createDataFrame([(" Foo Bar ",), ("bar baru",), ("qux",), ("",)], "outlet string")
    assert {r.outlet: r.owner for r in roster.lookup_owner(outlets, names).collect()} == {" Foo Bar ": "Budi", "bar baru": "Ani", "qux": "-", "": "Ani"}


def test_money_is_cut_not_rounded(spark):
    df = spark.createDataFrame([("12.99999999",), ("-7,5",), ("1.23.4",)], "m string")
    assert [r[0] for r in df.select(locale_money("m")).collect()] == [r[0] for r in with_locale_money(df, ["m"]).collect()]
    assert [r[0] for r in df.select(locale_money("m")).collect()][:2] == [12, -7]
    plain = spark.createDataFrame([("1e5",), ("12.5",), ("-3",)], "m string").select(decimal_or_null("m")).collect()
    assert [None if r[0] is None else float(r[0]) for r in plain] == [None, 12.5, -3.0]


def test_files_that_appear_late_are_staged(spark, small_dir, tmp_path):
    for name in ("grab_ledger", "shopee_orders"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        middle = rows.select("source_file", "landed_at").distinct().orderBy("landed_at", "source_file").collect()
        late = middle[len(middle) // 2].source_file
        rows.where(F.col("source_file") != late).write.parquet(f"{tmp_path}/first/{name}.parquet")
        rows.write.parquet(f"{tmp_path}/all/{name}.parquet")
    outputs.refresh_staging(spark, f"{tmp_path}/first", f"{tmp_path}/a")
    outputs.refresh_staging(spark, f"{tmp_path}/all", f"{tmp_path}/a")
    outputs.refresh_staging(spark, f"{tmp_path}/all", f"{tmp_path}/b")
    for name in ("stg_grab_orders", "stg_shopee_orders"):
        one, two = outputs.read_snapshot(spark, f"{tmp_path}/a/{name}"), outputs.read_snapshot(spark, f"{tmp_path}/b/{name}")
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()

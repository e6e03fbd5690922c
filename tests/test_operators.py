"""Operators on small rows built here (names, IDs and contacts are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kedai.operators import baseline, dedupe, roster, warehouse
from kedai.operators.grab import baseline_rows, harmonize_ledger
from kedai.operators.metrics import spread_total

LEDGER_COLS = ("source_file string, source_row long, landed_at timestamp_ntz, merchant_name string, "
               "merchant_id string, store_name string, store_id string, updated_on string, created_on string, "
               "transfer_date string, type string, category string, subcategory string, status string, "
               "transaction_id string, long_order_id string, short_order_id string, amount string, "
               "discount_merchant_funded string, delivery_fee_discount_merchant_funded string, net_sales string, "
               "marketing_success_fee string, order_commission string, total string, description string, "
               "step_up_commission string, cancellation_reason string")


def ledger_row(file, row, updated, status, tx, order, net, landed=dt.datetime(2026, 5, 4), amount="100000",
               commission="-18000", total="1"):
    return (file, row, landed, "M", "MID", "S", "ST1", updated, updated, updated, "GrabFood", "Payment", None,
            status, tx, order, None, amount, "-10000", None, net, "-2000", commission, total, None, None, None)


def test_dedupe_transactions_literal(spark):
    df = spark.createDataFrame([("f", 1, "T1", "O1"), ("f", 2, "T1", "O2"), ("f", 3, None, "O1"),
                                ("f", 4, None, "O1"), ("f", 5, None, None), ("f", 6, " nan ", None)],
                               "source_file string, source_row long, transaction_id string, long_order_id string")
    kept = sorted(r.source_row for r in dedupe.dedupe_transactions(df).collect())
    assert kept == [1, 3, 5]
    again = sorted(r.source_row for r in dedupe.dedupe_transactions(df.repartition(7)).collect())
    assert again == kept


def test_grab_baseline_worked_example(spark):
    rows = [ledger_row("grab/x/A.csv", 1, "1 Feb 2026 10:00 AM", "Completed", "t1", "A-1", "10000"),
            ledger_row("grab/x/A.csv", 2, "28 Feb 2026 11:59 PM", "Transferred", "t2", "A-2", "20000"),
            ledger_row("grab/x/A.csv", 3, "30 Apr 2026 11:59 PM", "Completed", "t3", "A-3", "30001"),
            ledger_row("grab/x/A.csv", 4, "2 Mar 2026 9:00 AM", "CANCELLED", "t4", "A-4", "99999"),
            ledger_row("grab/x/A.csv", 5, "3 Mar 2026 9:00 AM", "Completed", "t5", "ADS1", "-5000"),
            ledger_row("grab/x/B.csv", 1, "5 Apr 2026 1:05 PM", "Completed", "t6", "B-1", "x"),
            ledger_row("grab/x/B.csv", 2, "1 May 2026 12:00 AM", "Completed", "t7", "B-2", "7000"),
            ledger_row("grab/x/B.csv", 3, "unknown", "Completed", "t8", "B-3", "7000")]
    ledger = spark.createDataFrame(rows, LEDGER_COLS)
    monthly = baseline.merchant_monthly(baseline_rows(harmonize_ledger(ledger), "2026-02-01", "2026-04-30"))
    long = baseline.baseline_long(monthly, "GrabFood")
    got = {(r.merchant, r.month_no): (r.sales, r.orders, r.avg_sales, r.avg_orders) for r in long.collect()}
    assert got == {("A", 1): (30000, 2, 30000.5, 2), ("A", 2): (30001, 1, 30000.5, 2),
                   ("B", 1): (0, 0, 0.0, 0), ("B", 2): (0, 1, 0.0, 0)}
    summary = {r.platform: r for r in baseline.platform_summary(
        baseline.combine_baselines([long]), 2).collect()}
    assert (summary["grab"].merchants, summary["grab"].avg_sales, summary["grab"].avg_orders) == (2, 30000, 2)
    assert summary["go"].merchants == 0 and summary["shopee"].avg_sales == 0
    wide = baseline.baseline_wide(long, 2).collect()
    assert sum(r["Omzet Bulan ke-1"] + r["Omzet Bulan ke-2"] for r in wide) == 60001


def test_platform_summary_starts_no_python_worker(spark):
    combined = spark.sql("select 'GoFood' aplikasi, 's' row_id, 1 month_no, 30L sales, 3L orders")
    summary = baseline.platform_summary(combined, 2)
    assert "ExistingRDD" not in summary._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in summary.collect()} == {("grab", 0, 0, 0), ("shopee", 0, 0, 0), ("go", 1, 15, 2)}


def test_combine_aligns_by_month_number(spark):
    grab = spark.createDataFrame([("A", "GrabFood", 1, 10, 1, 5.0, 1), ("A", "GrabFood", 2, 0, 0, 5.0, 1)],
                                 "merchant string, aplikasi string, month_no int, sales long, orders long, "
                                 "avg_sales double, avg_orders long")
    go = spark.createDataFrame([("A", "GoFood", i, 3 * i, i, 6.0, 2, "G1") for i in (1, 2, 3)],
                               "merchant string, aplikasi string, month_no int, sales long, orders long, "
                               "avg_sales double, avg_orders long, row_id string")
    comb = baseline.combine_baselines([grab, go])
    got = sorted((r.aplikasi, r.month_no, r.sales) for r in comb.collect())
    assert got == [("GoFood", 1, 3), ("GoFood", 2, 6), ("GoFood", 3, 9),
                   ("GrabFood", 1, 10), ("GrabFood", 2, 0), ("GrabFood", 3, 0)]
    card = baseline.outlet_scorecard(comb, 3, spark.createDataFrame([("A", "Owner X")], "outlet string, owner string"),
                                     F.lit("10 Januari 2027")).collect()[0]
    assert (card.grab_sales, card.go_sales, card.total_sales, card.total_orders, card.owner) == (3, 6, 9, 2, "Owner X")


def test_recompute_averages_truncates_and_rounds(spark):
    wide = spark.createDataFrame([("A", "x", "10", "1", "11", "2", "bad", "2")],
                                 "Merchant string, Aplikasi string, `Omzet Bulan ke-1` string, `Order Bulan ke-1` string, "
                                 "`Omzet Bulan ke-2` string, `Order Bulan ke-2` string, `Omzet Bulan ke-3` string, "
                                 "`Order Bulan ke-3` string")
    r = baseline.recompute_averages(wide).collect()[0]
    assert (r["Rata-rata Omzet"], r["Rata-rata Order"]) == (7, 2)


def test_spread_total_sums_to_total(spark):
    ms = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone(dt.timedelta(hours=7))).timestamp() * 1000)
    used = spark.createDataFrame(
        [("S1", "cancellations", {"status": 200, "total": 10, "has_buckets": False, "buckets": None},
          dt.date(2026, 2, 1), dt.date(2026, 2, 4), ms)],
        "store_id string, metric string, p struct<status:int,total:bigint,has_buckets:boolean,"
        "buckets:array<struct<key:bigint,doc_count:bigint,value:double>>>, first_day date, last_day date, ms long")
    got = [r.cancellations for r in spread_total(used).orderBy("day").collect()]
    assert got == [3, 3, 2, 2]


def test_staging_upsert_updates_only_named_columns(spark):
    first = [ledger_row("grab/w1/A.csv", 1, "7 May 2026 1:05 PM", "Completed", "t1", "O-1", "100",
                        landed=dt.datetime(2026, 5, 4), amount="100", total="90")]
    later = [ledger_row("grab/w2/A.csv", 1, "7 May 2026 1:05 PM", "Transferred", "t1", "O-1", "100",
                        landed=dt.datetime(2026, 5, 11), amount="999", total="95"),
             ledger_row("grab/w2/A.csv", 2, "8 May 2026 1:05 PM", "Completed", "t2", " ", "1",
                        landed=dt.datetime(2026, 5, 11))]
    a = warehouse.stage_grab(spark.createDataFrame(first, LEDGER_COLS))
    rows = warehouse.conform_grab(spark.createDataFrame(later, LEDGER_COLS))
    merged = warehouse.upsert_staging(a, rows, "long_order_id", warehouse.GRAB_STAGE_COLUMNS,
                                      warehouse.GRAB_UPDATES).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.status, r.total, r.amount, r.ingested_at) == ("Transferred", Decimal("95.00"), Decimal("100.00"),
                                                             dt.datetime(2026, 5, 11))
    batch = warehouse.stage_grab(spark.createDataFrame(first + later, LEDGER_COLS)).collect()
    assert [(b.status, b.total, b.amount) for b in batch] == [(r.status, r.total, r.amount)]
    assert warehouse.rejects(rows).count() == 1
    replay = warehouse.upsert_staging(spark.createDataFrame(merged, a.schema), rows, "long_order_id",
                                      warehouse.GRAB_STAGE_COLUMNS, warehouse.GRAB_UPDATES).collect()
    assert replay == merged


def test_grab_fact_amounts(spark):
    stg = spark.createDataFrame([("O", Decimal(100000), Decimal(-10000), None, Decimal(-18000), Decimal(-2000))],
                                "long_order_id string, amount decimal(15,2), discount_merchant_funded decimal(15,2), "
                                "delivery_fee_discount_merchant_funded decimal(15,2), order_commission decimal(15,2), "
                                "marketing_success_fee decimal(15,2)")
    r = warehouse.grab_fact_rows(stg).collect()[0]
    assert (r.net_sales, r.ofd_fees, r.revenue, r.delivery_discount) == (90000, 20000, 70000, None)


ROSTER = ("source_row long, store_id string, aplikasi string, nama_outlet string, cabang string, brand string, "
          "group_code string, owner string, merchant_id string, merchant_name string, nama_pengguna string, "
          "nama_pengguna_2 string, status string, bd string, email string, phone string")


def roster_row(row, store, app, outlet, status="Live", account="acc", email=None, phone=None, branch="Cab. A"):
    return (row, store, app, outlet, branch, None, "G1", "Own", "M", outlet, account, None, status, "BD X", email, phone)


def test_merchant_dim_sync(spark):
    existing = warehouse.sync_merchant_dim(None, spark.createDataFrame(
        [roster_row(1, "S1", "GrabFood", "A"), roster_row(2, "S2", "GrabFood", "B")], ROSTER), "2026-06-01 00:00:00")
    new_roster = spark.createDataFrame([roster_row(1, "S1", "GrabFood", "A", status="Not Live"),
                                        roster_row(2, " S3 ", "GrabFood", "C"), roster_row(3, "S3", "GrabFood", "D")],
                                       ROSTER)
    dim = {r.store_id: r for r in warehouse.sync_merchant_dim(existing, new_roster, "2026-07-01 00:00:00").collect()}
    assert sorted(dim) == ["S2", "S3"]
    assert dim["S3"].outlet_name == "C" and dim["S2"].updated_at == dt.datetime(2026, 6, 1)


def test_fan_out_copies_to_each_outlet(spark):
    r = spark.createDataFrame([roster_row(1, "ST1", "GrabFood", "Ayam", branch="Cab. A"),
                               roster_row(2, "ST2", "GrabFood", "Ayam", branch="Cab. B"),
                               roster_row(3, "ST3", "GrabFood", "Soto", account="other")], ROSTER)
    ledger = spark.createDataFrame([ledger_row("grab/x/a.csv", 1, "x", "Completed", "t", "O-1", "1")], LEDGER_COLS)
    labels = sorted(x.label for x in roster.fan_out_accounts(ledger, r).collect())
    assert labels == ["Ayam_Cab._A", "Ayam_Cab._B"]


def test_store_directory_and_contact_matching(spark):
    r = spark.createDataFrame([roster_row(1, "G1, G2|G1", "GoFood", "Outlet A", phone="+62 811-000-111"),
                               roster_row(2, "G3", "gofood", "Outlet A", phone="0811000111"),
                               roster_row(3, "G4", "", "Outlet B", status="", email=" X@Mail.Example ")], ROSTER)
    d = {(x.kind, x.key): x for x in roster.store_directory(r).collect()}
    assert [s.id for s in d[("contact", "811000111")].store_ids] == ["G1", "G2"]
    assert [s.id for s in d[("contact", "x@mail.example")].store_ids] == ["G4"]
    directory = spark.createDataFrame([("811000111", 1), ("x@mail.example", 2)], "key string, dir_row long")
    req = spark.createDataFrame([(1, "811000111"), (2, "1000111"), (3, "62811000111"), (4, "999")],
                                "request_id long, contact string")
    got = {x.request_id: (x.matched_key, x.match) for x in roster.match_contacts(req, directory).collect()}
    assert got == {1: ("811000111", "exact"), 2: ("811000111", "suffix"), 3: ("811000111", "suffix"), 4: (None, None)}


def test_update_baseline_rows_first_row_only(spark):
    sheet = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "source_row long, account string")
    upd = spark.createDataFrame([("A", 1, 10, 1), ("A", 3, 30, 3), ("Z", 1, 5, 5)],
                                "account string, month_no int, sales long, orders long")
    out, missing = baseline.update_baseline_rows(sheet, upd, "account", "source_row")
    rows = {r.source_row: r for r in out.collect()}
    assert (rows[1].sales_1, rows[1].sales_2, rows[1].sales_3, rows[1].updated) == (10, 0, 30, True)
    assert rows[2].sales_1 is None and not rows[3].updated
    assert [m.account for m in missing.collect()] == ["Z"]


def test_union_conform_and_sort(spark):
    from kedai.operators import tables
    a = spark.createDataFrame([("m2", "2026-01-02", "5")], "merchant string, time string, ` Net Sales ` string")
    b = spark.createDataFrame([("m1", None)], "merchant string, time string")
    u = tables.union_exports([a, b])
    assert sorted(u.columns) == sorted(a.columns)
    c = tables.conform_schema(u, {"net sales": "net_sales"}, ["merchant", "net_sales", "commission"],
                              defaults={"commission": 0}, keep_extra=True)
    assert c.columns == ["merchant", "net_sales", "commission", "time"]
    rows = tables.sort_report(c, time="time").collect()
    assert [(r.merchant, r.net_sales, r.commission) for r in rows] == [("m1", None, 0), ("m2", "5", 0)]

"""Reports, published sheets and CSV exports on small built rows; names and amounts are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from kedai.operators import publish, roster
from kedai.plans import grab_reports, outputs, roster_reports, shopee_reports, warehouse_jobs
from kedai.sinks import write_reports
from kedai.sources import reports

LEDGER = ("source_file string, source_row long, landed_at timestamp_ntz, merchant_name string, merchant_id string, store_name string, store_id string, "
          "updated_on string, created_on string, transfer_date string, type string, category string, subcategory string, status string, transaction_id string, "
          "long_order_id string, short_order_id string, amount string, discount_merchant_funded string, delivery_fee_discount_merchant_funded string, "
          "net_sales string, marketing_success_fee string, order_commission string, total string, description string, step_up_commission string, cancellation_reason string")
ROSTER = ("source_row long, store_id string, aplikasi string, nama_outlet string, cabang string, brand string, group_code string, owner string, merchant_id string, "
          "merchant_name string, nama_pengguna string, nama_pengguna_2 string, status string, bd string, email string, phone string")
SHOPEE = ("source_file string, source_row long, landed_at timestamp_ntz, store_id string, store_name string, transaction_type string, transaction_id string, complete_time string, "
          "status string, food_original_price string, item_discounts string, flash_sale_discount string, surcharge_fee string, merchant_voucher_subsidy string, "
          "platform_flash_sale_subsidy string, food_voucher_subsidy string, food_direct_discount string, transaction_amount string, checkout_murah_price string, notes string")


def landed(spark, folder, ledger=(), orders=(), stores=()):
    """The given rows as landed tables; columns that a row doesn't name are null."""
    for name, schema, rows in (("grab_ledger", LEDGER, ledger), ("shopee_orders", SHOPEE, orders), ("roster", ROSTER, stores)):
        columns = [c.split()[0] for c in schema.split(", ")]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def grab(file, row, **cells):
    day = dt.datetime(2026, 5, int(file[-5]))
    return {"source_file": f"grab/2026-05-04_2026-05-10/{file}", "source_row": row, "landed_at": day, "category": "Payment", "status": "Completed"} | cells


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    ledger = [grab("A1.csv", 1, transaction_id="t1", long_order_id="O-1", net_sales="90", amount="100", discount_merchant_funded="-10", total="70", created_on="7 May 2026 1:05 PM", store_id="s1"),
              grab("A1.csv", 2, transaction_id="t2", long_order_id="O-2", net_sales="x", total="5", store_id="s1", created_on="soon"),
              grab("B2.csv", 1, transaction_id="t1", status=" CANCELLED", long_order_id="O-1", total="0", store_id="s1"),
              grab("B2.csv", 2, transaction_id="t1", long_order_id="O-1", total="9", store_id="s1"),
              grab("B2.csv", 3, transaction_id="t2", long_order_id="O-2", total="5.00", store_id="s1"),
              grab("MASTER_3.csv", 1, transaction_id="t2", total="8")]
    order = {"landed_at": dt.datetime(2026, 5, 11), "store_id": "p1", "transaction_id": "77.0", "status": "Selesai", "complete_time": "07 Mei 2026 23:16", "food_original_price": "12.500",
             "item_discounts": "500", "flash_sale_discount": "100", "merchant_voucher_subsidy": "20", "food_voucher_subsidy": "3", "transaction_amount": "12000"}
    orders = [order | {"source_file": "Kopi_Transactions_04052026_10052026_ShopeeFood.xlsx", "source_row": 1},
              order | {"source_file": "Kopi_Transactions_all.xlsx", "source_row": 1, "transaction_id": "78", "complete_time": "31 Feb 2026 10:00", "notes": "no ice"}]
    stores = [{"source_row": 1, "store_id": " p1", "aplikasi": "ShopeeFood", "merchant_name": "Kopi", "status": "Live", "nama_outlet": "Kopi", "group_code": "G"},
              {"source_row": 2, "store_id": "s9", "aplikasi": "Grab Food", "status": " live "}]
    return landed(spark, tmp_path_factory.mktemp("landed"), ledger, orders, stores)


def test_csv_text_survives_and_incomplete_files_are_rejected(spark, tmp_path):
    files = {"a.csv": 'id,note,sum\r\n007," two\nlines, ""quoted"" ",nan\r\n\r\n8,,\n', "b.csv": "﻿sum,id,note,id\n1,x,y,z\n", "c.csv": "id,sum\n1,2\n", "Merged_d.csv": "id,note,sum\n1,2,3\n", "e.csv": "id,note,sum\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    exports = reports.read_csv_exports(spark, str(tmp_path))
    loaded, rejected = reports.load_csv_exports(exports, ["sum", "note", "id"], ["id", "note", "sum", "other"])
    got = sorted((os.path.basename(r[0]), *r[1:]) for r in loaded.collect())
    assert got == [("a.csv", 1, "007", ' two\nlines, "quoted" ', "nan", None), ("a.csv", 2, "8", None, None, None), ("b.csv", 1, "x", "y", "1", None)]
    assert [(os.path.basename(r.source_file), r.missing) for r in rejected.collect()] == [("c.csv", ["note"])]


def test_rejected_exports_are_listed(spark, tmp_path):
    exports = spark.createDataFrame([("a", 1, {"created_on": "x", "long_order_id": "1", "net_sales": "2", "category": "c"}), ("b", 1, {"net_sales": "2"})], "source_file string, source_row long, cells map<string,string>")
    assert [(r.source_file, r.net_sales) for r in grab_reports.load_exports(exports, f"{tmp_path}/rejected").collect()] == [("a", "2")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == [("b", ["category", "created_on", "long_order_id"])]


def test_full_runs_keep_versions_and_chosen_merchants_replace_their_own(spark, tables, tmp_path):
    out = f"{tmp_path}/reports"
    want = {("grab", "2026-05-04_2026-05-10", "A1", 2, Decimal(90)), ("shopee", "2026-05-04_2026-05-10", "Kopi", 1, Decimal(12000)), ("shopee", None, "Kopi", 1, Decimal(12000))}
    for _ in range(2):
        assert set(map(tuple, outputs.write_merchant_reports(spark, tables, out).collect())) == want
    assert {"v=00000000", "v=00000001"} <= set(os.listdir(out))
    other = f"{out}/v=00000001/platform=shopee"
    before = {f for _, _, names in os.walk(other) for f in names}
    assert set(map(tuple, outputs.write_merchant_reports(spark, tables, out, ["A1"]).collect())) == want
    assert before == {f for _, _, names in os.walk(other) for f in names} and "v=00000002" not in os.listdir(out)


def test_the_index_needs_no_report_to_be_opened(spark, tables, tmp_path):
    out = f"{tmp_path}/reports"
    index = outputs.write_merchant_reports(spark, tables, out)
    assert index.inputFiles() and all("/v=00000000/platform=" not in f for f in index.inputFiles())


def test_reports_without_an_index_stay_listed(spark, tables, tmp_path):
    rows, out = outputs.report_rows(spark, tables), f"{tmp_path}/reports"
    write_reports(spark, rows, out, outputs.REPORT_KEYS)
    index = outputs.write_merchant_reports(spark, tables, out, ["A1"])
    assert sorted(map(str, index.collect())) == sorted(map(str, outputs.report_index(rows).select("report.*", "row_count", "net_sales").collect()))


def test_orders_are_not_sent_through_the_driver_to_find_their_merchant(spark, tables):
    plan = shopee_reports.shopee_merged_master(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert plan.splitlines()[1].strip(" +-:").startswith("ShuffledHashJoin [source_file") and "BuildRight" in plan.splitlines()[1]


def test_shopee_sheet(spark, tables, tmp_path):
    rows = sorted(shopee_reports.publish_shopee_sheet(spark, tables).collect(), key=lambda r: r.transaction_id)
    assert [(r.month, r.transaction_id, r.complete_time, r.notes, r.net_sales, r.surcharge_fee, r.revenue, r.move_to_oe_op) for r in rows] == [
        ("2026-05", "77", "2026-05-07 at 23:16", "", 12000, 0, Decimal(9000), ""), ("31", "78", "31 Feb 2026 10:00", "no ice", 12000, 0, Decimal(9000), "")]
    assert outputs.publish_shopee_sheet(spark, tables, str(tmp_path)) == "overwrite"
    assert outputs.publish_shopee_sheet(spark, tables, str(tmp_path), ["Kopi"]) == "append"
    sheet = spark.read.parquet(f"{tmp_path}/shopee_sheet")
    assert sheet.columns == publish.SHOPEE_SHEET_HEADER and sheet.count() == 4


def test_grab_sheet_takes_its_month_from_the_creation_time(spark, tables):
    assert {(r.transaction_id, r.created_on, r.month) for r in grab_reports.publish_grab_sheet(spark, tables).collect()} == {("t1", "2026-05-07 at 13:05", "2026-05"), ("t2", "soon", "soon")}


def test_only_lasting_changes_are_revisions(spark, tables):
    assert [tuple(r) for r in grab_reports.order_revisions(spark, tables).collect()] == [("t1", 2, "completed", "cancelled", Decimal(70), Decimal(0), Decimal(-70))]


def test_statement_adds_what_merchants_give_away(spark, tables):
    rows = {(r.platform, r.month_start): r[5:] for r in warehouse_jobs.outlet_statement(spark, tables).collect()}
    assert rows[("ShopeeFood", dt.date(2026, 5, 1))] == (1, Decimal(12500), Decimal(623), Decimal(12000), Decimal(3000), Decimal(9000))
    assert rows[("GrabFood", None)] == (1, 0, 0, 0, 0, 0) and len(rows) == 3


def test_roster_gaps(spark):
    stores = spark.createDataFrame([("Grab Food", "a", "Live"), ("GRAB", "b", "closed"), ("Go Food", "c", "LIVE "), ("web", "d", "Live"), ("GoFood", "-", "Live")], "aplikasi string, store_id string, status string")
    orders = spark.createDataFrame([("grab", " a", "1"), ("grab", "b", "1"), ("grab", "b", " 1"), ("grab", "d", "2"), ("gofood", "c", " "), ("grab", None, "3")], "platform string, store_id string, order_id string")
    assert {tuple(r) for r in roster.roster_gaps(stores, orders).collect()} == {("grab", "b", "not live", 1), ("grab", "d", "unlisted", 1), ("gofood", "c", "no sales", 0)}


def test_wide_layout_has_all_sales_before_all_orders(spark, tmp_path):
    file = "grab/2026-02-02_2026-02-08/{}"
    rows = [{"source_file": file.format(f), "source_row": i, "landed_at": dt.datetime(2026, 5, 1), "category": "Payment", "status": "Completed", "transaction_id": f"t{i}", "long_order_id": f"A-{i}",
             "net_sales": str(n), "updated_on": f"5 {m} 2026 1:05 PM"} for i, (f, m, n) in enumerate([("X.csv", "Apr", 5), ("X.csv", "Feb", 7), ("X.csv", "Feb", 1), ("Y.csv", "Mar", 3), ("MASTER_X.csv", "Mar", 9)])]
    stores = [{"source_row": 1, "aplikasi": "GrabFood", "status": "Live", "nama_outlet": "X", "cabang": "B", "nama_pengguna": "X"}]
    root = landed(spark, tmp_path, rows, stores=stores)
    sheet = grab_reports.account_wide_sheet(spark, root)
    assert sheet.columns == ["account", *(f"{k} Month {i}" for k in ("Sales", "Orders") for i in (1, 2, 3))]
    assert {tuple(r) for r in sheet.collect()} == {("X", 8, 5, None, 2, 1, None), ("Y", 3, None, None, 1, None, None)}
    assert roster_reports.fan_out_accounts(spark, root).where("source_file like '%MASTER%'").isEmpty()


def test_master_carries_only_the_columns_asked_for(spark):
    """Made-up ledger rows; the second is a copy of the first transaction."""
    from kedai.operators.masters import grab_range_master
    rows = [("a/2026-01-05_2026-01-11/X.csv", i, "t1", o, "long text", None, None, None) for i, o in ((1, "A-1"), (2, "A-2"))]
    ledger = spark.createDataFrame(rows, "source_file string, source_row long, transaction_id string, long_order_id string, "
                                         "notes string, updated_on string, created_on string, transfer_date string")
    master = grab_range_master(ledger, keep=["long_order_id"])
    assert "notes" not in master._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert [tuple(r) for r in master.collect()] == [("A-1",)]

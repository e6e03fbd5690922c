"""Workbook scans on workbooks the test builds (all values made up for the test)."""

import os
import tempfile

from pyspark.sql import functions as F

from kedai.sources import workbooks
from xlsx_files import xlsx_bytes, zip_bytes


def _write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_scan_round_trip_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    good = [["No. Pesanan", "Nilai Transaksi", "Harga Makanan", "Status", "Status"],
            ["2026000000000000001", "12.500", "15.000", "Selesai", "x"],
            ["2026000000000000002", None, "1,000", "Batal", None]]
    _write(folder, "A_Transactions.xlsx", xlsx_bytes({"Sheet1": good, "Other": [["h"], ["v"]]}))
    _write(folder, "Empty.xlsx", xlsx_bytes({"Sheet1": [["only", "header"]]}))
    _write(folder, "Broken.xlsx", b"not a zip at all")
    _write(folder, "NoAmount.xlsx", xlsx_bytes({"Sheet1": [["No. Pesanan"], ["1"]]}))
    scan = workbooks.scan_workbooks(spark, folder, required=[("Nilai Transaksi",), ("Harga Makanan",)])
    ok = workbooks.accepted(scan).orderBy("row_number").collect()
    assert [r.row_number for r in ok] == [2, 3]
    assert ok[0].cells == {"No. Pesanan": "2026000000000000001", "Nilai Transaksi": "12.500",
                           "Harga Makanan": "15.000", "Status": "Selesai", "Status.1": "x"}
    assert ok[1].cells.get("Nilai Transaksi") is None and ok[0].sheet == "Sheet1"
    bad = {os.path.basename(r.path): r.status for r in workbooks.rejected(scan).collect()}
    assert bad == {"Empty.xlsx": "empty", "Broken.xlsx": "unreadable", "NoAmount.xlsx": "missing_columns"}


def test_named_sheets_and_zip_members(spark):
    folder = tempfile.mkdtemp(prefix="wbz-")
    book = xlsx_bytes({"Overall": [["Amount"], ["1.000"]], "Adjustment": [["Wallet Adjustment Amount"], ["-5"]]})
    _write(folder, "portal_a_20260101_20260107.zip", zip_bytes({"readme.txt": b"x", "inner.xlsx": book}))
    _write(folder, "portal_b.zip", zip_bytes({"readme.txt": b"no workbook"}))
    scan = workbooks.scan_workbooks(spark, folder, sheets=["Overall", "Adjustment"], zipped=True)
    ok = workbooks.accepted(scan).collect()
    assert sorted((r.sheet, r.member, tuple(r.cells.items())) for r in ok) == [
        ("Adjustment", "inner.xlsx", (("Wallet Adjustment Amount", "-5"),)),
        ("Overall", "inner.xlsx", (("Amount", "1.000"),))]
    assert [r.status for r in workbooks.rejected(scan).collect()] == ["no_workbook"]


def test_resolve_headers(spark):
    df = spark.createDataFrame([({" no. pesanan ": "1", "Order ID": "9", "Total Nilai Transaksi": "5"},),
                                ({"Order ID": "7"},)], "cells map<string,string>")
    cols = workbooks.resolve_headers("cells", {"transaction_id": ["No. Pesanan", "Order ID"],
                                               "amount": ["Nilai Transaksi"]})
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in cols.items()]).collect()]
    assert got == [("1", "5"), ("7", None)]
    assert workbooks.resolve_header(["Store", "Store ID"], ["store id", "store"]) == "Store ID"


def test_csv_exports_each_with_own_header(spark):
    from kedai.sources.reports import read_csv_exports
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "A_Outlet.csv"), "w") as f:
        f.write('Long Order ID,Net Sales,Category\nA-1,100,Payment\n"A-2","1,5",Adjustment\n\n')
    with open(os.path.join(folder, "B_Outlet.csv"), "w") as f:
        f.write("Category,Long Order ID\r\nPayment,B-1\r\n")
    with open(os.path.join(folder, "MASTER_all.csv"), "w") as f:
        f.write("Long Order ID\nX\n")
    rows = read_csv_exports(spark, folder).collect()
    got = sorted((os.path.basename(r.source_file), r.source_row, tuple(sorted(r.cells.items()))) for r in rows)
    assert got == [
        ("A_Outlet.csv", 1, (("Category", "Payment"), ("Long Order ID", "A-1"), ("Net Sales", "100"))),
        ("A_Outlet.csv", 2, (("Category", "Adjustment"), ("Long Order ID", "A-2"), ("Net Sales", "1,5"))),
        ("B_Outlet.csv", 1, (("Category", "Payment"), ("Long Order ID", "B-1"))),
    ]


def test_each_workbook_is_a_batch_of_its_own():
    import pyarrow as pa
    files = [xlsx_bytes({"A": [["Name", "Sum"], ["x", "1"], ["y", None]]}), b"no workbook", xlsx_bytes({"A": [["Name"], ["z"]]})]
    batch = pa.RecordBatch.from_pydict({"path": ["a", "b", "c"], "content": files})
    found = [b.to_pylist() for b in workbooks._scan_batches([batch], None, None, False)]
    assert [[(r["path"], r["row_number"], r["cells"], r["status"]) for r in rows] for rows in found] == [
        [("a", 2, [("Name", "x"), ("Sum", "1")], "ok"), ("a", 3, [("Name", "y")], "ok")],
        [("b", None, None, "unreadable")], [("c", 2, [("Name", "z")], "ok")]]


def test_headers_are_trimmed_and_folded_once(spark):
    df = spark.createDataFrame([({"Store ID": "1"},)], "cells map<string,string>")
    cols = workbooks.resolve_headers("cells", {"id": ["store id", "shop id", "outlet id"]})
    plan = df.select(cols["id"].alias("id"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("lower(") == 1


def test_csv_files_are_read_once(spark, tmp_path):
    from kedai.sources.reports import read_csv_exports
    (tmp_path / "A_Outlet.csv").write_text("Long Order ID,Sum\nA-1,5\n")
    rows = read_csv_exports(spark, str(tmp_path))
    assert not any(f.startswith(f"file://{tmp_path}") for f in rows.inputFiles())
    assert [r.cells for r in rows.collect()] == [{"Long Order ID": "A-1", "Sum": "5"}]

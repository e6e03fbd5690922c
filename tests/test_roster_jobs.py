"""Staff and roster jobs against plain-Python readings of the same tables."""

import csv
import io

import pandas as pd
import pytest

from kedai.plans import roster_reports as rr


def staff_rows(lines: pd.DataFrame):
    lines = lines.sort_values("line_no")
    header = [h.strip().lower() for h in next(csv.reader([lines.iloc[0].line]))]
    out = {}
    for r in lines.iloc[1:].itertuples():
        if r.line == "":
            continue
        fields = next(csv.reader(io.StringIO(r.line)))
        if len(fields) > 4:
            fields = fields[:3] + [", ".join(fields[3:])]
        fields += [""] * (4 - len(fields))
        out[r.line_no] = dict(zip(header, fields))
    return out


def label(s):
    if s is None:
        return None
    s = s.strip().lower()
    if s.startswith("bd "):
        s = s[3:]
    if s.startswith("bd."):
        s = s[3:]
    return s


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_ragged_csv(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = staff_rows(pd.read_parquet(f"{root}/staff_csv.parquet"))
    got = {r.line_no: {"username": r.username, "bd": r.bd, "phone": r.phone, "notes": r.notes}
           for r in rr.scan_ragged_csv(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_assign_staff(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    staff = staff_rows(pd.read_parquet(f"{root}/staff_csv.parquet"))
    first = {}
    for no in sorted(staff):
        if label(staff[no]["bd"]) is not None:
            first.setdefault(label(staff[no]["bd"]), staff[no])
    roster = pd.read_parquet(f"{root}/roster.parquet")
    want = {}
    for r in roster.itertuples():
        s = first.get(label(r.bd)) if r.bd is not None else None
        if s is None and r.aplikasi is not None and "gofood" in r.aplikasi.strip().lower():
            s = first.get("all")
        want[r.source_row] = (s["username"], s["phone"]) if s else ("-", "-")
    got = {r.source_row: (r.staff_username, r.staff_phone) for r in rr.assign_staff(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merchants_for_manager(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    staff = staff_rows(pd.read_parquet(f"{root}/staff_csv.parquet"))
    names = [staff[min(staff)]["bd"], "Nobody"]
    labels, accounts = set(), set()
    for n in names:
        k = label(n)
        hits = [s for s in staff.values() if label(s["bd"]) == k or s["username"].strip().lower() == k]
        if hits:
            labels |= {label(s["bd"]) for s in hits}
            accounts |= {s["username"].strip().lower() for s in hits}
        else:
            labels.add(k)
            accounts.add(k)
    roster = pd.read_parquet(f"{root}/roster.parquet")
    want = {r.source_row for r in roster.itertuples()
            if label(r.bd) in labels or (r.nama_pengguna or "").strip().lower() in accounts}
    got = {r.source_row for r in rr.merchants_for_manager(spark, root).collect()}
    assert got == want

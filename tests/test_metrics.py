"""GoFood metric jobs against a plain-Python reading of the saved responses."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kedai.plans import gofood_reports as g

JAKARTA = dt.timezone(dt.timedelta(hours=7))
COUNTS = ("orders", "cancellations")
NAMES = {"gross_sales": "gross", "net_sales": "net", "commission": "commission",
         "ad_spend": "ad_spend", "orders": "orders", "cancellations": "cancellations"}


def jday(ms):
    return dt.datetime.fromtimestamp(ms / 1000, JAKARTA).date()


def find_buckets(node):
    if isinstance(node, dict):
        for k, v in node.items():
            if k == "buckets" and isinstance(v, list):
                return v
            if isinstance(v, (dict, list)):
                r = find_buckets(v)
                if r is not None:
                    return r
    if isinstance(node, list):
        for v in node:
            r = find_buckets(v) if isinstance(v, (dict, list)) else None
            if r is not None:
                return r
    return None


def first_element(body):
    try:
        return json.loads(body)["responses"][0]
    except Exception:
        return None


def bucket_value(metric, b):
    if metric in COUNTS:
        return None if b.get("doc_count") is None else float(b["doc_count"])
    for v in b.values():
        if isinstance(v, dict) and "value" in v:
            return None if v["value"] is None else float(v["value"])
    return None


def brute_daily(resp: pd.DataFrame):
    ok = []
    for r in resp.itertuples():
        first = first_element(r.body)
        if isinstance(first, dict) and first.get("status") == 200:
            ok.append((r, first))
    chosen = {}
    for r, first in ok:
        k = (r.store_id, r.metric, r.range_from_ms, r.range_to_ms)
        if k not in chosen or (r.fetched_at, r.response_id) > (chosen[k][0].fetched_at, chosen[k][0].response_id):
            chosen[k] = (r, first)
    sums = defaultdict(lambda: defaultdict(Decimal))
    grid = set()
    for (store, metric, lo, hi), (r, first) in chosen.items():
        d0, d1 = jday(lo), jday(hi)
        days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
        grid.update((store, d) for d in days)
        buckets = find_buckets(first)
        if buckets is None:
            total = (first.get("hits") or {}).get("total")
            total = total.get("value") if isinstance(total, dict) else total
            if metric == "cancellations" and total is not None:
                n = len(days)
                for i, d in enumerate(days):
                    sums[(store, d)]["cancellations"] += total // n + (1 if i < total % n else 0)
            continue
        for b in buckets:
            if not isinstance(b, dict) or not b.get("key"):
                continue
            v = bucket_value(metric, b)
            if v is not None:
                sums[(store, jday(int(b["key"])))][NAMES[metric]] += Decimal(str(v))
    rows = []
    for store, d in grid:
        s = sums.get((store, d), {})
        raw = {n: s.get(n, Decimal(0)) for n in NAMES.values()}
        vals = {n: math.trunc(raw[n]) for n in raw}
        vals["deduction"] = math.trunc(raw["gross"] - raw["net"])
        vals["aov"] = math.trunc(vals["gross"] / vals["orders"]) if vals["orders"] > 0 else 0
        rows.append({"store_id": store, "day": d, **vals})
    return pd.DataFrame(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_period_metrics(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    resp = pd.read_parquet(f"{root}/histogram_responses.parquet")
    want = brute_daily(resp).sort_values(["store_id", "day"]).reset_index(drop=True)
    got = g.period_metrics(spark, root).toPandas().sort_values(["store_id", "day"]).reset_index(drop=True)
    assert len(got) == len(want)
    for c in want.columns:
        assert list(got[c]) == list(want[c]), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_totals_and_months(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    daily = brute_daily(pd.read_parquet(f"{root}/histogram_responses.parquet"))
    totals = {r.store_id: r for r in g.store_totals(spark, root).collect()}
    for store, grp in daily.groupby("store_id"):
        t = totals[store]
        days = len(grp)
        assert t.days == days and t.gross == grp.gross.sum() and t.cancellations == grp.cancellations.sum()
        assert t.avg_gross == math.trunc(Decimal(int(grp.gross.sum())) / days)
        assert t.avg_orders == int((Decimal(int(grp.orders.sum())) / days).quantize(0, ROUND_HALF_EVEN))
        assert t.avg_cancellations == float((Decimal(int(grp.cancellations.sum())) / days)
                                            .quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    months = g.monthly_metrics(spark, root).collect()
    assert sum(r.gross for r in months) == daily.gross.sum()
    assert all(r.deduction == r.gross - r.net for r in months)


def test_spread_total_law(spark, data_root):
    rows = g.spread_total(spark, f"{data_root}/odd").toPandas()
    if rows.empty:
        pytest.skip("no total-only responses")
    per_store = rows.groupby("store_id").cancellations
    assert (per_store.max() - per_store.min()).max() <= 1


def test_daily_master_drops_idle_days(spark, data_root):
    root = f"{data_root}/sf0.001"
    master = g.gofood_daily_master(spark, root).toPandas()
    measures = ["penjualan_kotor", "biaya_komisi", "pengeluaran_iklan_diskon", "order_sukses", "order_batal"]
    assert (master[measures].abs().sum(axis=1) > 0).all()
    assert master.outlet_name.notna().all()


def test_flatten_histograms_positions(spark, data_root):
    root = f"{data_root}/odd"
    resp = pd.read_parquet(f"{root}/histogram_responses.parquet")
    want = set()
    for r in resp.itertuples():
        first = first_element(r.body)
        if not (isinstance(first, dict) and first.get("status") == 200):
            continue
        for i, b in enumerate(find_buckets(first) or []):
            if isinstance(b, dict) and b.get("key"):
                want.add((r.response_id, i, int(b["key"])))
    got = {(r.response_id, r.idx, r.key) for r in g.flatten_histograms(spark, root).collect()}
    assert got == want


def test_many_responses_are_parsed_in_little_memory(spark):
    """Made-up responses of 40 buckets each; no Python worker takes part."""
    import tracemalloc

    from kedai.sources import histograms
    buckets = [{"key": k, "doc_count": k, "sum": {"value": k / 2}} for k in range(1, 41)]
    body = json.dumps({"responses": [{"status": 200, "aggregations": {"a": {"buckets": buckets}}}]})
    bodies = spark.createDataFrame(list(enumerate([body, None] * 1500)), "i int, body string")
    tracemalloc.start()
    parsed = bodies.select("i", histograms.parsed_response(F.col("body")).alias("p"))
    assert "EvalPython" not in parsed._jdf.queryExecution().executedPlan().toString()
    assert parsed.where("p.status is null or size(p.buckets) = 40").count() == 3000
    last = {r.i: r.p.asDict(recursive=True) for r in parsed.where("i >= 2998").collect()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    assert last[2998]["buckets"][39] == {"key": 40, "doc_count": 40, "value": 20.0}
    assert last[2999] == {"status": None, "total": None, "has_buckets": None, "buckets": None}


def test_first_buckets_in_written_order_count(spark):
    """Made-up responses with odd members: names within texts, buckets without an array, values of other types."""
    from kedai.sources import histograms
    odd = {"responses": [{"status": 200, "hits": {"total": 7}, "note": 'a","buckets":[1]', "z": [{"buckets": {"k": 1}}, {"buckets": [
        5, {"key": 1.5e12, "doc_count": "3", "n": '{"value":9}', "p": {"q": 1}, "s": {"value": "2.5"}, "a": {"value": 4}},
        {"key": None, "s": {"value": None}, "t": {"value": 4}}]}], "buckets": [{"key": 3}]}]}
    bodies = [json.dumps(odd, indent=2), json.dumps(odd)[:-1], '{"responses":[]}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r.p for r in rows.select("i", histograms.parsed_response(F.col("body")).alias("p")).orderBy("i").collect()]
    assert (got[0].status, got[0].total, got[0].has_buckets) == (200, 7, True)
    assert [tuple(b) for b in got[0].buckets] == [(None, None, None), (1_500_000_000_000, 3, 2.5), (None, None, None)]
    assert [tuple(p) for p in got[1:]] == [(None, None, None, None)] * 2

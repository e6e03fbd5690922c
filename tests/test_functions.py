"""Literal cases for the cleaning expressions."""

import datetime as dt

from pyspark.sql import functions as F

from kedai.functions import money, text, times


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_locale_money(spark):
    cases = {
        "12.500": 12500, "12,500": 12500, "Rp. 12.500": 12500, "Rp 1.234.567": 1234567,
        "1.234,56": 1234, "1,234.56": 1234, "12.5": 12, "12,5": 12, "12.": 12,
        "-12.500": -12500, "-12.7": -12, "14500.750": 14500750, "(5.000)": 5000,
        "1e5": 15, "1.23.4": 0, "5-": 0, "Rp. 50": 0, "-": 0, "nan": 0, "": 0, None: 0,
        "12500": 12500, "12500.0": 12500,
    }
    got = _one(spark, list(cases), money.locale_money)
    assert dict(zip(cases, got)) == cases


def test_digits_number(spark):
    cases = {"1,234,500": 1234500, "1.234.500": 1234500, "125000.0": 1250000,
             " 12 ": 12, "x": 0, None: 0, "-1,000": -1000}
    assert dict(zip(cases, _one(spark, list(cases), money.digits_number))) == cases


def test_export_time(spark):
    cases = {
        "7 May 2026 1:05 PM": dt.datetime(2026, 5, 7, 13, 5),
        "2026-01-02 11:39:00": dt.datetime(2026, 1, 2, 11, 39),
        "31 Feb 2026 10:00 AM": None, "unknown": None, "": None, None: None,
    }
    assert dict(zip(cases, _one(spark, list(cases), times.export_time))) == cases


def test_indonesian_time(spark):
    cases = {
        "07 Mei 2026 23:16": dt.datetime(2026, 5, 7, 23, 16),
        "16 mar 2026 19:03": dt.datetime(2026, 3, 16, 19, 3),
        "1 Agustus 2026 08:00": dt.datetime(2026, 8, 1, 8, 0),
        "2 Agt 2026 08:00": dt.datetime(2026, 8, 2, 8, 0),
        "3 Sept 2026 08:00": dt.datetime(2026, 9, 3, 8, 0),
        "13/03/2026 12:27": dt.datetime(2026, 3, 13, 12, 27),
        "2026-06-30 19:57:00": dt.datetime(2026, 6, 30, 19, 57),
        "31 Feb 2026 10:00": None, None: None,
    }
    assert dict(zip(cases, _one(spark, list(cases), times.indonesian_time))) == cases


def test_indonesian_text(spark):
    df = spark.createDataFrame([("07 Mei 2026 23:16",), ("31 Feb 2026 10:00",), (None,)], "complete_time string")
    got = [r.text for r in times.parse_indonesian_times(df).collect()]
    assert got == ["2026-05-07 at 23:16", "31 Feb 2026 10:00", None]


def test_round_trip_export_text(spark):
    df = spark.createDataFrame([("7 May 2026 1:05 PM", None, "junk")], "updated_on string, created_on string, transfer_date string")
    once = times.parse_export_times(df)
    back = times.parse_export_times(once.select(
        F.col("updated_on_text").alias("updated_on"), F.col("created_on_text").alias("created_on"),
        F.col("transfer_date_text").alias("transfer_date")))
    a, b = once.collect()[0], back.collect()[0]
    assert a.updated_on_ts == b.updated_on_ts == dt.datetime(2026, 5, 7, 13, 5)
    assert b.updated_on_text == "2026-05-07 at 13:05"
    assert b.transfer_date_text == "junk" and b.created_on_text is None


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 1, 1, 10, 0),)], "ts timestamp_ntz")
    r = times.add_calendar(df, "ts").collect()[0]
    assert (r.year, r.iso_week, r.month_name, r.month_start) == (2027, "2026-W53", "January  ", dt.date(2027, 1, 1))


def test_jakarta_day(spark):
    ms = int(dt.datetime(2026, 5, 1, 17, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert _one(spark, [ms], times.jakarta_day, "v long") == [dt.date(2026, 5, 2)]
    df = spark.createDataFrame([(dt.date(2026, 2, 1),)], "d date")
    back = df.select(times.jakarta_epoch_ms(F.col("d"))).collect()[0][0]
    assert back == int(dt.datetime(2026, 1, 31, 17, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_report_windows(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 10),)], "t date")
    w = times.report_windows(F.col("t"))
    r = df.select(*[c.alias(f"{k}_{i}") for k, pair in w.items() for i, c in enumerate(pair)]).collect()[0]
    assert (r.last_week_0, r.last_week_1) == (dt.date(2026, 12, 28), dt.date(2027, 1, 3))
    assert r.monday_to_monday_1 == dt.date(2027, 1, 4)
    assert (r.last_7_days_0, r.last_3_months_0, r.last_3_months_1) == (
        dt.date(2027, 1, 4), dt.date(2026, 10, 1), dt.date(2026, 12, 31))


def test_text_keys(spark):
    assert _one(spark, ["  Ayam_ ", "ayam", None], text.merchant_key) == ["ayam", "ayam", ""]
    assert _one(spark, ["A  b\t c "], text.name_key) == ["a b c"]
    assert _one(spark, ["+62 812-3456-7890", "6281234567890", "081234567890", "none", None],
                text.normalize_phone) == ["81234567890", "81234567890", "081234567890", None, None]
    assert _one(spark, ["2026000000020624164.0", "A.0.0", None], text.clean_order_id) == [
        "2026000000020624164", "A.0", None]
    assert _one(spark, ["ABC123", "A_1", "A-1", None], text.is_plain_id) == [True, False, True, False]
    assert _one(spark, ["ABC123", "A_1", "A-1", None], text.has_separator) == [False, True, True, False]


def test_indonesian_long_date(spark):
    assert _one(spark, [dt.date(2027, 1, 10)], times.indonesian_long_date, "v date") == ["10 Januari 2027"]


def test_fee_ratio_text(spark):
    from decimal import Decimal

    from kedai.operators.warehouse import fee_ratios
    rows = [(Decimal("90000"), Decimal("-18000"), Decimal("20000"), Decimal("70000")),
            (Decimal("80000"), Decimal("20500"), Decimal("20500"), Decimal("61500")),
            (Decimal("90500"), Decimal("-17100"), Decimal("17100"), Decimal("73400")),
            (Decimal("0"), Decimal("5"), None, Decimal("1")),
            (None, Decimal("5"), Decimal("5"), Decimal("1")),
            (Decimal("100"), None, Decimal("0"), Decimal("-0.001"))]
    df = spark.createDataFrame(rows, "net_sales decimal(15,2), commission decimal(15,2), "
                                     "ofd_fees decimal(15,2), revenue decimal(15,2)")
    got = [(r.gmv_vs_ofd_commission, r.gmv_vs_ofd_fees, r.gmv_vs_revenue) for r in fee_ratios(df).collect()]
    assert got == [("-20.00%", "22.22%", "77.78%"), ("25.63%", "25.63%", "76.88%"),
                   ("-18.90%", "18.90%", "81.10%"), ("0%", "0%", "0%"), ("0%", "0%", "0%"),
                   (None, "0.00%", "0.00%")]

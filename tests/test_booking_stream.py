"""Daily booking counts kept up by deltas; all bookings are made up for these tests."""

import datetime as dt

from kedai.streaming import bookings as sb

SCHEMA = "id string, event_ms long, store_id string, day date, completed long"


def test_only_newer_versions_revise_their_day(spark):
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    earlier = spark.createDataFrame([("a", 1, "s", one, 0), ("a", 5, "s", one, 1), ("b", 9, "s", one, 1), ("z", 1, "t", one, 1)], SCHEMA)
    new = spark.createDataFrame([("a", 7, "s", two, 1), ("b", 8, "s", two, 0), ("c", 1, "t", one, 0)], SCHEMA)
    deltas = sorted(map(tuple, sb.booking_deltas(new, earlier).collect()))
    assert deltas == [("s", one, -1, -1), ("s", two, 1, 1), ("t", one, 0, 1)]


def test_no_python_runs_per_booking(spark):
    new = spark.createDataFrame([("a", 7, "s", dt.date(2026, 3, 2), 1)], SCHEMA)
    plan = sb.booking_deltas(new, new.where("false"))._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan

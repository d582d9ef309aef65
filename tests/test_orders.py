"""Order reports on hand-made facts with hand-written expected rows."""

from __future__ import annotations

import datetime as dt

from helpers import as_set
from rechargewatch.operators.reports import top_provinces_by_interval


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def test_busiest_provinces_of_an_interval(spark):
    rows = [(_at(0), "A", "2026030100", 3, 1), (_at(0), "A", "2026030101", 1, 0), (_at(0), "B", "2026030100", 5, 5), (_at(1), "C", "2026030100", 1, 0)]
    volume = spark.createDataFrame(rows, "interval_start timestamp, province string, hour string, orders bigint, failures bigint")
    found = as_set(top_provinces_by_interval(volume, 1), "position", "province", "orders", "success_pct")
    assert found == [(1, "B", 5, 0.0), (1, "C", 1, 100.0)]

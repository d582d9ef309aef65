"""Reports over a few notifications whose results were worked out by hand.

All payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import shutil

import pytest

from helpers import as_set, event, messages_frame, provinces_frame, write_tables
from rechargewatch.plans import batch, streams

D = decimal.Decimal


def arrival(day: int, hour: int, minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def notification(requested: str, result: str, fee: str, province: str | None) -> str:
    fields = dict(
        orderId="o" + requested,
        serviceName="reChargeNotifyReq",
        bussinessRst=result,
        interFacRst="0000",
        chargefee=fee,
        requestId=requested + "000" + "000000000000001",
        receiveNotifyTime=requested + "500",
    )
    return event(**fields, **({} if province is None else {"provinceCode": province}))


# Request time (to the second), result, amount, province, arrival at the broker.
NOTIFICATIONS = [
    ("20260301100500", "0000", "30.00", "101", arrival(1, 10, 6)),
    ("20260301100530", "9999", "50.00", "101", arrival(1, 10, 5, 31)),
    ("20260301100700", "0000", "100.50", "204", arrival(2, 0, 0)),
    ("20260301110000", "9999", "70.00", "204", arrival(1, 11, 0)),
    ("20260302100500", "0000", "10.00", "101", arrival(2, 10, 5, 2)),
    ("20260302100600", "0000", "10.00", "999", arrival(2, 10, 6)),
    ("20260302100700", "0000", "10.00", None, arrival(2, 10, 7)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    messages = messages_frame(spark, [notification(*n[:4]) for n in NOTIFICATIONS], arrival=[n[4] for n in NOTIFICATIONS])
    return write_tables(spark, str(tmp_path_factory.mktemp("report-rows")), messages, provinces_frame(spark))


def test_minute_revenue(spark, tables):
    assert as_set(batch.minute_revenue(spark, tables), "day", "hour_of_day", "minute_of_hour", "successes", "amount") == [
        ("20260301", "10", "05", 1, D("30.00")),
        ("20260301", "10", "07", 1, D("100.50")),
        ("20260301", "11", "00", 0, D("0.00")),
        ("20260302", "10", "05", 1, D("10.00")),
    ]


def test_failures(spark, tables):
    assert as_set(batch.failures_by_province_hour(spark, tables), "province", "hour", "failures") == [
        ("Arvenmark", "2026030110", 1),
        ("Arvenmark", "2026030210", 0),
        ("Kestrin", "2026030110", 0),
        ("Kestrin", "2026030111", 1),
    ]
    assert as_set(batch.failures_by_province_hour_of_day(spark, tables), "hour_of_day", "province", "failures") == [
        ("10", "Arvenmark", 1),
        ("10", "Kestrin", 0),
        ("11", "Kestrin", 1),
    ]
    assert as_set(batch.failures_by_province(spark, tables), "province_code", "failures") == [("101", 1), ("204", 1)]


def test_success_rates(spark, tables):
    rates = as_set(batch.province_success_rate(spark, tables), "province_code", "orders", "success_pct", "all_succeeded")
    assert rates == [("101", 3, 66.7, 0), ("204", 2, 50.0, 0)]


def test_late_arrivals(spark, tables):
    assert as_set(batch.late_arrival_profile(spark, tables), "day", "orders", "late_orders", "max_delay_ms") == [
        ("20260301", 4, 1, (13 * 60 + 53) * 60_000),
        ("20260302", 1, 0, 2_000),
    ]


def test_province_code_audit(spark, tables):
    found = {r["province_code"]: r["records"] for r in batch.province_code_audit(spark, tables).collect()}
    assert found == {"999": 1, None: 1}


def test_catch_up_at_an_interval(spark, tables, tmp_path):
    write_tables(spark, str(tmp_path), provinces=provinces_frame(spark))
    (part,) = glob.glob(os.path.join(tables, "topup_messages.parquet", "part-*"))
    shutil.copy(part, tmp_path / "topup_messages.parquet")  # streams read the table as one file
    caught_up = streams.stream_bounded_catchup(spark, str(tmp_path), interval_seconds=0.5)
    assert as_set(caught_up, "day", "orders", "amount", "successes") == [
        ("20260301", 4, D("130.50"), 2),
        ("20260302", 1, D("10.00"), 1),
    ]

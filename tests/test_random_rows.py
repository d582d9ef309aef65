"""Seeded random notifications, odd values included, checked against the SQL rules.

Every payload here is generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import diff
from rechargewatch.operators import facts as facts_ops
from rechargewatch.operators import reports
from rechargewatch.plans import batch
from rechargewatch.plans import reference_sql as sql
from rechargewatch.plans.tables import Tables

CODES = ["101", "204", "372", "165"]
SERVICES = ["reChargeNotifyReq", "RECHARGENOTIFYREQ", "rechargeNotifyReq", "reChargeNotifyReq ", "otherReq",
            "reChargeNotifyReĸ", None, 7]
RESULTS = ["0000", "0000", "0000", "9999", "0", "00", "0000 ", "E301", None, 0]
FEES = ["50", "50.00", "49.995", "0.005", "abc", "", None, 50, 12.5, "-3", "+7", "1e3", ".5", "5.", " 5"]
CODES_SEEN = CODES + [" 204", "999", None, 204, "1O1"]


def _compact(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S") + f"{ts.microsecond // 1000:03d}"


def _times(rng: random.Random):
    start = dt.datetime(2026, 3, 1) + dt.timedelta(milliseconds=rng.randrange(0, 30 * 86_400_000))
    end = start + dt.timedelta(milliseconds=rng.randrange(-5_000, 600_000))
    request = _compact(start) + "".join(rng.choice("0123456789") for _ in range(15))
    notify = _compact(end)
    odd = rng.random()
    if odd < 0.03:
        request = request[:4]
    elif odd < 0.05:
        request = request[:4] + "13" + request[6:]
    elif odd < 0.07:
        request = request[:6] + "30" + request[8:] if request[4:6] == "02" else request[:12] + "61" + request[14:]
    elif odd < 0.09:
        notify = "junk"
    elif odd < 0.11:
        notify = notify[:14]
    elif odd < 0.12:
        request = None
    return request, notify


def _payload(rng: random.Random, i: int):
    roll = rng.random()
    if roll < 0.02:
        return None
    if roll < 0.04:
        return rng.choice(["heartbeat", "", "   ", '{"orderId":"x', "[1,2]", '"text"'])
    request, notify = _times(rng)
    fields = {
        "orderId": rng.choice([f"TP{i:08d}", f"TP{i:08d}", None, f"TP{i // 3:08d}"]),
        "serviceName": rng.choice(SERVICES),
        "bussinessRst": rng.choice(RESULTS),
        "interFacRst": rng.choice(["0000", "0000", "0001", None]),
        "chargefee": rng.choice(FEES),
        "provinceCode": rng.choice(CODES_SEEN),
        "requestId": request,
        "receiveNotifyTime": notify,
        "retMsg": rng.choice(["ok", "délai", "x" * 50]),
    }
    fields = {k: v for k, v in fields.items() if not (v is None and rng.random() < 0.5)}
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.05:
        text = "﻿" + text + " \r"
    return text


@pytest.fixture(scope="module")
def random_dir(small_dir, tmp_path_factory):
    rng = random.Random(20260301)
    folder = str(tmp_path_factory.mktemp("random"))
    n = 3000
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "topic": ["topup_notify"] * n,
            "kafka_partition": pa.array([i % 4 for i in range(n)], pa.int32()),
            "kafka_offset": pa.array([i // 4 for i in range(n)], pa.int64()),
            "broker_ts": pa.array([base + dt.timedelta(seconds=37 * i) for i in range(n)], pa.timestamp("us", "UTC")),
            "payload": [_payload(rng, i) for i in range(n)],
        }
    )
    pq.write_table(table, os.path.join(folder, "topup_messages.parquet"))
    codes = pa.table({"province_code": CODES, "province": ["Arvenmark", "Kestrin", "Čermin", "Galdrin"]})
    pq.write_table(codes, os.path.join(folder, "province_codes.parquet"))
    lines = [("" if p is None else p) + rng.choice(["", "", "\r"]) for p in table["payload"].to_pylist()[:800]]
    lines = lines + lines[:50]  # a stretch of lines loaded twice
    log = pa.table(
        {
            "file_name": [f"collector0{i % 3}/topup_20260301_{i % 24:02d}.log" for i in range(len(lines))],
            "line_no": pa.array([i // 72 + 1 for i in range(len(lines))], pa.int64()),
            "line": lines,
        }
    )
    pq.write_table(log, os.path.join(folder, "topup_log_lines.parquet"))
    saves = pa.table(
        {
            "group_id": [rng.choice(["grp_monitor", "grp_rawtail"]) for _ in range(200)],
            "topic_partition": [rng.choice(["topup_notify-0", "topup_notify-1", "topup-notify-bulk-1"])
                                for _ in range(200)],
            "next_offset": [str(rng.randrange(0, 5000)) for _ in range(200)],
            "saved_at": pa.array([base + dt.timedelta(minutes=rng.randrange(0, 50)) for _ in range(200)],
                                 pa.timestamp("us", "UTC")),
        }
    )
    pq.write_table(saves, os.path.join(folder, "offset_saves.parquet"))
    return folder


@pytest.mark.parametrize("profile", ["standard", "gated", "exact"])
def test_random_facts_match_sql(spark, random_dir, profile):
    tables = Tables(random_dir)
    frame = facts_ops.recharge_facts(tables.messages(spark), tables.provinces(spark), profile)
    name = "RECHARGE_FACTS_SQL" if profile == "standard" else f"RECHARGE_FACTS_{profile.upper()}_SQL"
    assert diff(frame, random_dir, getattr(sql, name)) == ""


def test_random_rejects_and_accounting_match_sql(spark, random_dir):
    tables = Tables(random_dir)
    provinces = tables.provinces(spark)
    assert diff(facts_ops.rejected_events(tables.messages(spark), provinces), random_dir, sql.REJECTED_EVENTS_SQL) == ""
    assert diff(facts_ops.ingest_accounting(tables.messages(spark), provinces), random_dir,
                sql.INGEST_ACCOUNTING_SQL) == ""


def test_random_daily_overview_matches_sql(spark, random_dir):
    tables = Tables(random_dir)
    facts = facts_ops.recharge_facts(tables.messages(spark), tables.provinces(spark))
    assert diff(reports.daily_overview(facts), random_dir, sql.DAILY_OVERVIEW_SQL) == ""


@pytest.mark.parametrize("name", ["scan_json_log", "overall_totals", "resume_offsets", "repeated_deliveries",
                                  "province_code_audit", "order_outcomes", "order_latency", "order_time_buckets",
                                  "latency_buckets_by_day", "renotified_orders", "province_outages", "peak_orders_in_progress", "failure_causes", "consumer_lag"])
def test_random_rows_other_jobs(spark, random_dir, name):
    assert diff(getattr(batch, name)(spark, random_dir), random_dir, getattr(sql, name.upper() + "_SQL")) == ""

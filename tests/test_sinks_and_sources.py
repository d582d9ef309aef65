"""Counter stores, report tables, fact table, publishing, and the small sources."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
import sys

import pytest
from pyspark import cloudpickle

from helpers import event, messages_frame, provinces_frame
from oracle import diff
from rechargewatch.operators import reports
from rechargewatch.operators.facts import recharge_facts
from rechargewatch.plans import reference_sql as sql
from rechargewatch.plans.tables import Tables
from rechargewatch.sinks import counters as cs
from rechargewatch.sinks import tables as ts
from rechargewatch.sinks.broker import log_messages
from rechargewatch.sinks.fact_store import DailyTotalsTable, read_fact_table, write_fact_table
from rechargewatch.sources.logs import read_log_files, scan_json_log
from rechargewatch.sources.messages import kafka_stream_options
from rechargewatch.sources.provinces import provinces_from_mapping, provinces_from_text, province_text_rejects


def _daily_rows(spark, small_dir):
    tables = Tables(small_dir)
    daily = reports.daily_overview(recharge_facts(tables.messages(spark), tables.provinces(spark)))
    return cs.daily_counter_rows(daily, "count")


def test_counter_store_sets_absolute_values(spark, small_dir, scratch):
    store = cs.FolderCounterStore(os.path.join(scratch, "counters"))
    rows = _daily_rows(spark, small_dir)
    store.write(rows, 0)
    store.write(rows, 0)  # the same delivery again
    store.write(rows, 1)  # and once more under a later batch
    assert diff(store.read(spark), small_dir, sql.SINK_DAILY_COUNTERS_SQL) == ""


def test_counter_store_latest_value_wins(spark, scratch):
    store = cs.FolderCounterStore(os.path.join(scratch, "counters"))
    first = spark.createDataFrame([("20260301", "count", "5"), ("m", None, "1")], "key string, field string, value string")
    second = spark.createDataFrame([("20260301", "count", "8")], "key string, field string, value string")
    store.write(first, 0)
    store.write(second, 1)
    got = sorted(tuple(r) for r in store.read(spark).collect())
    assert got == [("20260301", "count", "8"), ("m", None, "1")]


class FileClient:
    """A stand-in key-value client that logs each command to a file."""

    def __init__(self, folder: str):
        import uuid

        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.lines = []

    def hset(self, key, field, value):
        self.lines.append(["hset", key, field, value])

    def set(self, key, value):
        self.lines.append(["set", key, None, value])

    def expire(self, key, seconds):
        self.lines.append(["expire", key, None, seconds])

    def close(self):
        with open(self.path, "w") as handle:
            for line in self.lines:
                handle.write(json.dumps(line) + "\n")


class FileClientFactory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return FileClient(self.folder)


def test_client_store_writes_each_counter_and_expiry(spark, small_dir, scratch):
    # The stand-in client travels to the Python workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = os.path.join(scratch, "client")
    os.makedirs(folder)
    tables = Tables(small_dir)
    revenue = reports.minute_revenue(recharge_facts(tables.messages(spark), tables.provinces(spark), "exact"))
    rows = cs.minute_revenue_rows(revenue)
    cs.ClientCounterStore(FileClientFactory(folder), ttl_seconds=cs.DAY_HASH_TTL_SECONDS).write(rows)
    commands = [json.loads(line) for path in glob.glob(os.path.join(folder, "*.jsonl")) for line in open(path)]
    written = {(c[1], c[2]): c[3] for c in commands if c[0] == "hset"}
    expected = {(r["key"], r["field"]): r["value"] for r in rows.collect()}
    assert written == expected
    expired = {c[1] for c in commands if c[0] == "expire"}
    assert expired == {k for k, _ in expected} and all(c[3] == 172800 for c in commands if c[0] == "expire")


class PipelineClient(FileClient):
    """Writes each group of commands to a file of its own."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.folder = folder

    def pipeline(self):
        group = FileClient(self.folder)
        group.execute = group.close
        return group


def test_client_store_sends_bounded_groups(spark, scratch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = os.path.join(scratch, "groups")
    os.makedirs(folder)
    rows = spark.range(7).selectExpr("concat('k', id) as key", "'f' as field", "string(id) as value").coalesce(1)
    cs.ClientCounterStore(lambda: PipelineClient(folder), group_size=3).write(rows)
    groups = [[json.loads(line) for line in open(path)] for path in glob.glob(os.path.join(folder, "*.jsonl"))]
    assert sorted(map(len, groups)) == [0, 1, 3, 3]  # the client itself sends nothing
    assert {(c[1], c[3]) for group in groups for c in group} == {(f"k{i}", str(i)) for i in range(7)}


def test_counter_text_formats(spark):
    daily = spark.createDataFrame(
        [("20260301", 3, decimal.Decimal("1234.5"), 2, -70)],
        "day string, orders bigint, amount decimal(28,2), successes bigint, latency_ms bigint",
    )
    rows = {r["field"]: r["value"] for r in cs.daily_counter_rows(daily, "total").collect()}
    assert rows == {"total": "3", "money": "1234.50", "success": "2", "time": "-70"}


def test_report_table_replaces_rows(spark, small_dir, scratch):
    tables = Tables(small_dir)
    report = reports.failures_by_province_hour(recharge_facts(tables.messages(spark), tables.provinces(spark)))
    table = ts.FolderReportTable(os.path.join(scratch, "prohour"))
    rows = ts.apply_layout(report, ts.FAILURES_BY_HOUR_LAYOUT)
    table.replace(rows)
    table.replace(rows)
    assert diff(table.read(spark), small_dir, sql.SINK_FAILURES_TABLE_SQL) == ""


def test_fact_table_rerun_replaces(spark, small_dir, scratch):
    tables = Tables(small_dir)
    facts_path = os.path.join(scratch, "facts")
    quarantine = os.path.join(scratch, "quarantine")
    for _ in range(2):
        write_fact_table(tables.messages(spark), tables.provinces(spark), facts_path, quarantine)
    assert diff(read_fact_table(spark, facts_path), small_dir, sql.RECHARGE_FACTS_SQL) == ""
    assert diff(spark.read.parquet(quarantine), small_dir, sql.REJECTED_EVENTS_SQL) == ""
    days = {os.path.basename(p) for p in glob.glob(os.path.join(facts_path, "day=*"))}
    assert days and all(len(d) == len("day=20260301") for d in days)


def test_daily_totals_merge_is_idempotent_and_corrects_late_days(spark, scratch):
    provinces = provinces_frame(spark)

    def rec(day, order):
        # Made-up notification of 10.00 on the given March day.
        return event(orderId=order, serviceName="reChargeNotifyReq", bussinessRst="0000", interFacRst="0000",
                     chargefee="10", provinceCode="101", requestId=f"2026030{day}1000000000000000000000001",
                     receiveNotifyTime=f"2026030{day}100000100")

    table = DailyTotalsTable(os.path.join(scratch, "daily"))
    first = recharge_facts(messages_frame(spark, [rec(1, "a"), rec(2, "b")]), provinces)
    late = recharge_facts(messages_frame(spark, [rec(1, "c"), rec(3, "d")], start_offset=2), provinces)
    table.merge(first, 0)
    table.merge(late, 1)
    table.merge(late, 1)  # a slice loaded twice
    got = {r["day"]: (r["orders"], str(r["amount"])) for r in table.read(spark).collect()}
    assert got == {"20260301": (2, "20.00"), "20260302": (1, "10.00"), "20260303": (1, "10.00")}


def test_published_messages_keep_everything_but_a_trailing_cr(spark):
    lines = spark.createDataFrame([(1, "﻿{\"a\":1}\r"), (2, ""), (3, "x\r\r")], "line_no long, line string")
    got = [r["value"] for r in log_messages(lines, "t").orderBy("value").collect()]
    assert sorted(got) == sorted(["﻿{\"a\":1}", "", "x\r"])


def test_province_mapping_fails_on_a_repeated_code(spark):
    mapping = spark.createDataFrame([("101", "A"), ("101", "B"), ("204", "C")], "province_code string, province string")
    with pytest.raises(Exception, match="province code repeated"):
        provinces_from_mapping(mapping).collect()


def test_province_text_skips_blank_lines_and_repeated_codes(spark):
    lines = spark.createDataFrame(
        [(1, "101 Arvenmark"), (2, ""), (3, "225  Marrowdale"), (4, "303 Umberlee "), (5, "372 Čermin\r"),
         (6, "165 Galdrin"), (7, "165 Galdrin-Nord")],
        "line_no int, line string",
    )
    got = sorted(tuple(r) for r in provinces_from_text(lines).collect())
    assert got == [("101", "Arvenmark"), ("225", "Marrowdale"), ("303", "Umberlee"), ("372", "Čermin")]
    rejected = sorted(r["line_no"] for r in province_text_rejects(lines).collect())
    assert rejected == [6, 7]


def test_kafka_options():
    options = kafka_stream_options(
        "broker:9092", ["topup_notify", "topup-notify-bulk"], {"topup_notify": {0: 5}},
        max_records_per_partition_per_second=100, trigger_seconds=3, partitions=8,
    )
    assert options["subscribe"] == "topup_notify,topup-notify-bulk"
    assert json.loads(options["startingOffsets"]) == {"topup_notify": {"0": 5}}
    assert options["maxOffsetsPerTrigger"] == "2400"
    assert kafka_stream_options("b:1", ["t"])["startingOffsets"] == "earliest"


def test_log_files_are_read_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "topup_20260301_08.log"), "w", encoding="utf-8", newline="") as handle:
        # Made-up log file: byte-order mark, CRLF line ends, an empty line, a broken line.
        handle.write("﻿" + event(orderId="a", bussinessRst="0000") + "\r\n\r\n{\"orderId\":\r\n")
    lines = read_log_files(spark, folder, numbered=True)
    rows = {r["line_no"]: r for r in scan_json_log(lines).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1]["orderId"] == "a" and rows[1]["corrupt_record"] is None
    assert rows[3]["orderId"] is None and rows[3]["corrupt_record"] == "{\"orderId\":\r"


def test_upsert_table_keeps_few_snapshots_over_many_batches(spark, scratch):
    from rechargewatch.sinks.folders import LatestByKeyTable

    table = LatestByKeyTable(os.path.join(scratch, "latest"), ("key", "field"))
    for batch_id in [*range(7), 6]:  # the last batch is replayed
        rows = [("every", None, batch_id), (f"k{batch_id}", "f", batch_id)]
        table.write(spark.createDataFrame(rows, "key string, field string, value int"), batch_id)
    found = {(r["key"], r["field"], r["value"]) for r in table.read(spark).collect()}
    assert found == {("every", None, 6)} | {(f"k{i}", "f", i) for i in range(7)}
    assert table.read(spark).count() == 8
    assert len(os.listdir(os.path.join(scratch, "latest"))) == 3
    with pytest.raises(RuntimeError, match="already holds batch 6"):
        table.write(spark.createDataFrame([("a", "b", 1)], "key string, field string, value int"), 0)


def test_province_dictionary_file(spark, scratch):
    from rechargewatch.sources.provinces import read_province_file

    path = os.path.join(scratch, "city.txt")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        # Made-up dictionary: a blank line, a double space, CRLF ends and a repeated code.
        handle.write("101 Arvenmark\r\n\r\n225  Marrowdale\r\n165 Galdrin\r\n165 Galdrin-Nord\r\n372 Čermin\r\n")
    lines = read_province_file(spark, path)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5, 6]
    got = sorted(tuple(r) for r in provinces_from_text(lines).collect())
    assert got == [("101", "Arvenmark"), ("225", "Marrowdale"), ("372", "Čermin")]


def test_large_log_files_can_be_read_without_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "topup_20260301_09.log"), "w", encoding="utf-8", newline="") as handle:
        # Made-up log file with CRLF line ends.
        handle.write(event(orderId="a") + "\r\n" + event(orderId="b") + "\r\n")
    rows = scan_json_log(read_log_files(spark, folder, numbered=False)).collect()
    assert sorted(r["orderId"] for r in rows) == ["a", "b"]
    assert all(r["line_no"] is None for r in rows)


def test_ring_snapshots_keep_the_last_few_batches(spark, scratch):
    from rechargewatch.sinks.folders import RingSnapshots

    ring = RingSnapshots(os.path.join(scratch, "ring"), slots=3)
    for batch_id in range(5):
        ring.write(spark.createDataFrame([(batch_id,)], "value int"), batch_id)
    assert ring.read(spark, 4).first()["value"] == 4
    assert ring.read(spark, 3).first()["value"] == 3
    assert ring.read(spark, 1) is None  # its slot now holds batch 4
    assert ring.latest(spark).first()["value"] == 4
    assert len(os.listdir(os.path.join(scratch, "ring"))) == 3


def test_latest_value_wins_past_ten_batches(spark, scratch):
    store = cs.FolderCounterStore(os.path.join(scratch, "counters"))
    for batch_id in range(12):
        store.write(spark.createDataFrame([("k", "f", str(batch_id))], "key string, field string, value string"),
                    batch_id)
    assert [tuple(r) for r in store.read(spark).collect()] == [("k", "f", "11")]


def test_report_table_layouts(spark, small_dir):
    tables = Tables(small_dir)
    gated = recharge_facts(tables.messages(spark), tables.provinces(spark), "gated")
    rows = ts.failures_by_hour_of_day_rows(reports.failures_by_province_hour_of_day(gated))
    first = rows.orderBy("protime").first()
    assert rows.columns == ["protime", "failures"]
    assert first["protime"].startswith("(") and first["protime"].endswith(")") and "," in first["protime"]
    top = ts.apply_layout(reports.top_provinces(recharge_facts(tables.messages(spark), tables.provinces(spark))),
                          ts.TOP_PROVINCES_SUCCESS_LAYOUT)
    assert top.columns == ["province", "pv", "uv"] and top.count() == 10


def test_trigger_and_partition_options():
    from rechargewatch.streaming import trigger_kwargs

    assert trigger_kwargs(available_now=True) == {"availableNow": True}
    assert trigger_kwargs(interval_seconds=3) == {"processingTime": "3 seconds"}
    options = kafka_stream_options("b:1", ["topup_notify"], "latest", min_partitions=64)
    assert options["minPartitions"] == "64" and options["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_stream_options("b:1", [])
    with pytest.raises(ValueError):
        kafka_stream_options("b:1", ["t"], max_records_per_partition_per_second=10)

"""Log jobs on hand-made lines; every line is made up for the test."""

from __future__ import annotations

import os

from helpers import event, provinces_frame, write_tables
from rechargewatch.operators.audits import success_summary
from rechargewatch.plans import streams
from rechargewatch.sources.logs import inferred_fields, register_log
from rechargewatch import streaming as st
from rechargewatch.streaming import monitor
from rechargewatch.sources.logs import read_log_line_stream


def _lines(spark, *texts):
    rows = [("a.log", i + 1, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _summary(spark, *texts):
    register_log(_lines(spark, *texts), "log_under_test")
    row = success_summary(spark, "log_under_test").first()
    return row["orders"], None if row["amount"] is None else str(row["amount"]), row["successes"]


def test_types_follow_all_values_of_a_field(spark):
    lines = _lines(
        spark,
        '{"orderId": "a", "attempt": 1, "share": 1, "fee": "50", "none": null, "flag": true}',
        '﻿{"orderid": 7, "attempt": 2, "share": 0.5, "fee": 50, "none": null, "flag": false} \r',
        '[{"in_a_list": 1}]',
        '{"cut": 1',
        '{"one": 1} {"two": 2}',
    )
    found = {row["field"]: row["data_type"] for row in inferred_fields(lines).collect()}
    assert found == {
        "orderId": "string", "orderid": "bigint", "attempt": "bigint", "share": "double",
        "fee": "string", "none": "string", "flag": "boolean",
    }


def test_repeated_fields_and_large_integers_are_typed_too(spark):
    lines = _lines(
        spark,
        '{"twice": 1, "twice": "a", "once": 1, "long": 1}',
        '{"long": 123456789012345678901234567890, "half": 2.50}',
    )
    found = {row["field"]: row["data_type"] for row in inferred_fields(lines).collect()}
    assert found == {"twice": "string", "once": "bigint", "long": "bigint", "half": "double"}


def test_summary_of_a_log_without_rows(spark):
    assert _summary(spark) == (0, None, 0)
    assert _summary(spark, "", "heartbeat", '{"other": 1}') == (0, None, 0)


def test_summary_takes_single_objects_with_a_zero_result(spark):
    texts = [
        '{"orderId": "a", "orderid": "b", "bussinessRst": "0000 ", "chargefee": 12345678.5}',
        '{"bussinessRst": "00", "chargefee": "0.25"}',
        '[{"orderId": "c", "bussinessRst": "0", "chargefee": "1"}]',
        '{"orderId": "d", "bussinessRst": "0", "chargefee": "1"} text',
        '{"orderId": "e", "bussinessRst": "0.0", "chargefee": "1"}',
        '{"orderId": "f", "bussinessRst": "E301", "chargefee": "1"}',
    ]
    assert _summary(spark, *texts) == (1, "12345678.75", 2)


def test_quarantine_keeps_the_place_of_a_bad_line(spark, scratch):
    lines = _lines(spark, event(serviceName="other"), "not json", event(orderId="x"))
    write_tables(spark, scratch, lines=lines)
    outputs = st.MonitorOutputs(os.path.join(scratch, "out"))
    stream = read_log_line_stream(spark, os.path.join(scratch, "lines.parquet"))
    query = st.start_monitor(
        stream, provinces_frame(spark), outputs, os.path.join(scratch, "checkpoint"), group_id=None,
        key=("file_name", "line_no"), text_col="line",
    )
    query.awaitTermination()
    rows = {(r["file_name"], r["line_no"], r["line"], r["reason"]) for r in outputs.quarantine.read(spark).collect()}
    assert rows == {("a.log", 2, "not json", "malformed_json"), ("a.log", 3, event(orderId="x"), "missing_service")}


def test_all_cores_parse_a_few_log_files(spark, small_dir, monkeypatch):
    tasks, classify = [], monitor.classify

    def counted(lines, *rest, **options):
        tasks.append(lines.rdd.getNumPartitions())
        return classify(lines, *rest, **options)

    monkeypatch.setattr(monitor, "classify", counted)
    streams.stream_log_files(spark, small_dir)
    assert set(tasks) == {spark.sparkContext.defaultParallelism}

"""Streams equal the batch results, whatever the micro-batch split, restarts or replays."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F_sql

from helpers import event, messages_frame, provinces_frame
from oracle import diff
from rechargewatch import streaming as st
from rechargewatch.operators import facts as facts_ops
from rechargewatch.operators import reports
from rechargewatch.plans import reference_sql as sql
from rechargewatch.plans import streams
from rechargewatch.plans.tables import Tables
from rechargewatch.sinks.folders import LatestByKeyTable, SnapshotTable
from rechargewatch.sources.messages import read_message_stream


def split_by_arrival(source: str, folder: str, parts: int) -> list[str]:
    """Write the records as ``parts`` files in arrival order, oldest first."""
    table = pq.read_table(source).sort_by("broker_ts")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


@pytest.fixture
def stream_folder(small_dir, scratch):
    folder = os.path.join(scratch, "incoming")
    split_by_arrival(os.path.join(small_dir, "topup_messages.parquet"), folder, 3)
    return folder


def _run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_daily_overview_over_three_batches_equals_batch(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    table = LatestByKeyTable(os.path.join(scratch, "daily"), ("day",))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    query = _run(st.start_upsert(st.daily_overview_updates(st.facts_stream(stream, provinces)), table,
                                 os.path.join(scratch, "ck")))
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert diff(table.read(spark), small_dir, sql.DAILY_OVERVIEW_SQL) == ""


def test_restart_continues_after_the_last_committed_batch(spark, small_dir, scratch):
    folder = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    paths = split_by_arrival(os.path.join(small_dir, "topup_messages.parquet"), staged, 3)
    os.makedirs(folder)
    provinces = Tables(small_dir).provinces(spark)
    table = LatestByKeyTable(os.path.join(scratch, "daily"), ("day",))
    checkpoint = os.path.join(scratch, "ck")
    for path in paths:
        # Files arrive one at a time; the job is stopped and started for each.
        os.link(path, os.path.join(folder, os.path.basename(path)))
        stream = read_message_stream(spark, folder=folder)
        _run(st.start_upsert(st.daily_overview_updates(st.facts_stream(stream, provinces)), table, checkpoint))
    # A last start with nothing new changes nothing.
    stream = read_message_stream(spark, folder=folder)
    _run(st.start_upsert(st.daily_overview_updates(st.facts_stream(stream, provinces)), table, checkpoint))
    assert diff(table.read(spark), small_dir, sql.DAILY_OVERVIEW_SQL) == ""


def test_monitor_counters_equal_batch_and_survive_a_replayed_batch(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    outputs = st.MonitorOutputs(os.path.join(scratch, "out"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    _run(st.start_monitor(stream, provinces, outputs, os.path.join(scratch, "ck")))
    assert diff(outputs.counters.read(spark), small_dir, sql.STREAM_MONITOR_SQL) == ""

    # Deliver the last batch again, as after a failure before its commit.
    last = spark.read.parquet(os.path.join(stream_folder, "part-002.parquet"))
    st.MonitorBatch(provinces, outputs)(last, 2)
    assert diff(outputs.counters.read(spark), small_dir, sql.STREAM_MONITOR_SQL) == ""
    ledger = outputs.offsets_read(spark)
    assert diff(ledger, small_dir, sql.OFFSET_LEDGER_SQL) == ""


def test_gated_and_exact_monitors(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    for profile, expected in (("gated", sql.STREAM_MONITOR_GATED_SQL), ("exact", sql.STREAM_MONITOR_EXACT_SQL)):
        outputs = st.MonitorOutputs(os.path.join(scratch, profile))
        stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
        _run(st.start_monitor(stream, provinces, outputs, os.path.join(scratch, profile + "-ck"), profile=profile))
        assert diff(outputs.counters.read(spark), small_dir, expected) == ""
    current = st.current_report(spark, st.MonitorOutputs(os.path.join(scratch, "exact")), "hourly_trend")
    assert diff(current, small_dir, sql.HOURLY_TREND_SQL) == ""


def test_per_batch_reports_are_replaced_on_replay(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    outputs = st.MonitorOutputs(os.path.join(scratch, "out"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    _run(st.start_monitor(stream, provinces, outputs, os.path.join(scratch, "ck")))
    report = outputs.batch_report("failures_by_province_hour")
    before = report.read(spark).count()
    st.MonitorBatch(provinces, outputs)(spark.read.parquet(os.path.join(stream_folder, "part-001.parquet")), 1)
    assert report.read(spark).count() == before
    # Summed over batches, the per-batch failures equal the whole-table report.
    summed = report.read(spark).groupBy("province", "hour").sum("failures").withColumnRenamed(
        "sum(failures)", "failures")
    assert diff(summed, small_dir, sql.FAILURES_BY_PROVINCE_HOUR_SQL) == ""


def test_fact_table_stream_is_exactly_once(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    handler = st.FactTableBatch(provinces, os.path.join(scratch, "facts"), os.path.join(scratch, "quarantine"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    _run(st.start_batches(stream, handler, os.path.join(scratch, "ck")))
    handler(spark.read.parquet(os.path.join(stream_folder, "part-000.parquet")), 0)
    from rechargewatch.sinks.fact_store import read_fact_table

    assert diff(read_fact_table(spark, handler.facts.path, with_batch=True), small_dir, sql.RECHARGE_FACTS_SQL) == ""
    quarantine = handler.quarantine.read(spark).select("topic", "kafka_partition", "kafka_offset", "payload", "reason")
    assert diff(quarantine, small_dir, sql.REJECTED_EVENTS_SQL) == ""


def test_complete_mode_reports(spark, small_dir, stream_folder, scratch):
    provinces = Tables(small_dir).provinces(spark)
    top = SnapshotTable(os.path.join(scratch, "top"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    facts = st.facts_stream(stream, provinces)
    _run(st.start_snapshot(st.province_counts(facts), top, os.path.join(scratch, "ck1"),
                           shape=st.top_provinces_shape(10)))
    assert diff(top.read(spark), small_dir, sql.TOP_PROVINCES_SQL) == ""

    totals = SnapshotTable(os.path.join(scratch, "totals"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    _run(st.start_snapshot(st.running_totals_stream(stream), totals, os.path.join(scratch, "ck2")))
    assert diff(totals.read(spark), small_dir, sql.STREAM_RUNNING_TOTALS_SQL) == ""


def test_topic_subscription(spark, small_dir, stream_folder):
    stream = read_message_stream(spark, folder=stream_folder, topics=["topup_notify"])
    query = stream.writeStream.format("memory").queryName("only_notify").trigger(availableNow=True).start()
    _run(query)
    topics = {r[0] for r in spark.sql("SELECT DISTINCT topic FROM only_notify").collect()}
    assert topics == {"topup_notify"}


def test_retention_drops_records_of_closed_days(spark, small_dir, scratch):
    from helpers import event, messages_frame, provinces_frame

    # Made-up records: day 1, then day 5 twice (moves event time on), then a
    # late day-1 record.  Spark drops late rows by the watermark of the
    # previous micro-batch, so the late record comes two batches after day 5.
    def rec(day, order):
        return event(orderId=order, serviceName="reChargeNotifyReq", bussinessRst="0000", interFacRst="0000",
                     chargefee="10", provinceCode="101", requestId=f"2026030{day}1000000000000000000000001",
                     receiveNotifyTime=f"2026030{day}100000100")

    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    now = time.time() - 100
    for i, payloads in enumerate([[rec(1, "a")], [rec(5, "b")], [rec(5, "c")], [rec(1, "late")]]):
        path = os.path.join(scratch, f"batch{i}")
        messages_frame(spark, payloads, start_offset=i).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"part-{i}.parquet")
        os.link(os.path.join(path, part), target)
        os.utime(target, (now + i, now + i))
    table = LatestByKeyTable(os.path.join(scratch, "daily"), ("day",))
    stream = read_message_stream(spark, folder=folder, max_files_per_trigger=1)
    facts = st.facts_stream(stream, provinces_frame(spark))
    query = _run(st.start_upsert(st.retained_daily_overview(facts, "48 hours"), table, os.path.join(scratch, "ck")))
    days = {r["day"]: r["orders"] for r in table.read(spark).collect()}
    assert days == {"20260301": 1, "20260305": 2}
    dropped = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    assert dropped == 1


def test_stream_and_batch_share_the_fact_builder(spark, small_dir):
    tables = Tables(small_dir)
    batch_facts = facts_ops.recharge_facts(tables.messages(spark), tables.provinces(spark))
    assert reports.daily_overview(batch_facts).count() > 0


def test_first_start_from_saved_positions(spark, small_dir, stream_folder):
    import pyarrow.parquet as pq_

    table = pq_.read_table(os.path.join(small_dir, "topup_messages.parquet"))
    first = {}
    for topic, partition, offset in zip(table["topic"].to_pylist(), table["kafka_partition"].to_pylist(),
                                        table["kafka_offset"].to_pylist()):
        first[(topic, partition)] = min(offset, first.get((topic, partition), offset))
    (topic, partition), start = sorted(first.items())[0]
    positions = {topic: {partition: start + 5}}
    stream = read_message_stream(spark, folder=stream_folder, starting_offsets=positions)
    query = stream.writeStream.format("memory").queryName("from_positions").trigger(availableNow=True).start()
    _run(query)
    seen = spark.sql("SELECT topic, kafka_partition, kafka_offset FROM from_positions").collect()
    assert len(seen) == table.num_rows - 5
    assert all(r["kafka_offset"] >= start + 5 for r in seen if (r["topic"], r["kafka_partition"]) == (topic, partition))


def test_kafka_source_is_requested_by_name(spark):
    from rechargewatch.sources.messages import kafka_stream_options

    options = kafka_stream_options("localhost:9", ["topup_notify"])
    try:
        stream = read_message_stream(spark, kafka=options)
    except Exception as error:  # the connector jar is not on this classpath
        assert "kafka" in str(error).lower()
    else:
        assert stream.isStreaming and stream.columns == ["topic", "kafka_partition", "kafka_offset", "broker_ts",
                                                         "payload"]


def test_reversed_arrival_order_gives_the_same_counters(spark, small_dir, scratch):
    folder = os.path.join(scratch, "incoming")
    paths = split_by_arrival(os.path.join(small_dir, "topup_messages.parquet"), folder, 4)
    now = time.time() - 500
    for i, path in enumerate(reversed(paths)):
        os.utime(path, (now + i, now + i))  # newest records are read first
    provinces = Tables(small_dir).provinces(spark)
    outputs = st.MonitorOutputs(os.path.join(scratch, "out"))
    stream = read_message_stream(spark, folder=folder, max_files_per_trigger=1)
    _run(st.start_monitor(stream, provinces, outputs, os.path.join(scratch, "ck")))
    assert diff(outputs.counters.read(spark), small_dir, sql.STREAM_MONITOR_SQL) == ""


def test_raw_tail_saves_its_own_positions(spark, small_dir, stream_folder, scratch):
    handler = st.RawTailBatch(os.path.join(scratch, "records"), os.path.join(scratch, "offsets"))
    stream = read_message_stream(spark, folder=stream_folder, max_files_per_trigger=1)
    _run(st.start_batches(stream, handler, os.path.join(scratch, "ck")))
    ledger = handler.offsets.latest(spark).withColumn("group_id", F_sql.lit("grp_monitor"))
    assert diff(ledger.select("group_id", "topic", "kafka_partition", "next_offset"), small_dir,
                sql.OFFSET_LEDGER_SQL) == ""
    assert {r["group_id"] for r in handler.offsets.latest(spark).collect()} == {"grp_rawtail"}


def test_monitor_command_line(spark, small_dir, stream_folder, scratch):
    from rechargewatch.streaming.__main__ import main

    out = os.path.join(scratch, "out")
    code = main(["--folder", stream_folder, "--provinces", os.path.join(small_dir, "province_codes.parquet"),
                 "--out", out, "--checkpoint", os.path.join(scratch, "ck"), "--once", "--max-files-per-trigger", "1"])
    assert code == 0
    assert diff(st.MonitorOutputs(out).counters.read(spark), small_dir, sql.STREAM_MONITOR_SQL) == ""


def test_tables_of_several_part_files_are_streamed_whole(spark, small_dir, scratch):
    split_by_arrival(os.path.join(small_dir, "topup_messages.parquet"), os.path.join(scratch, "topup_messages.parquet"), 3)
    for name in ("province_codes", "topup_log_lines"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.repartition(5 if name == "topup_log_lines" else 1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert diff(streams.stream_daily_overview(spark, scratch), small_dir, sql.STREAM_DAILY_OVERVIEW_SQL) == ""
    assert diff(streams.stream_log_files(spark, scratch), small_dir, sql.STREAM_LOG_FILES_SQL) == ""


def test_payloads_pass_through_with_their_line_feeds(spark, scratch):
    """Made-up payloads, two of them over several lines."""
    payloads = ['{"a": 1}', '{"a":\n 1}', "", None, "\n\r\n"]
    messages_frame(spark, payloads).write.parquet(os.path.join(scratch, "in"))
    stream = read_message_stream(spark, folder=os.path.join(scratch, "in"))
    _run(st.start_passthrough(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out")))
    found = [r.value for r in st.read_passthrough(spark, os.path.join(scratch, "out")).collect()]
    assert sorted(found) == sorted(p or "" for p in payloads)


def test_a_running_monitor_knows_provinces_added_to_the_mapping(spark, scratch):
    """Two made-up orders of one province that joins the mapping between their batches."""
    order = event(serviceName="reChargeNotifyReq", bussinessRst="0000", chargefee="10", provinceCode="372",
                  requestId="20260301101500000" + "0" * 15, receiveNotifyTime="20260301101502000")
    mapping = [provinces_frame(spark, [("101", "Arvenmark")]), provinces_frame(spark)]
    outputs = st.MonitorOutputs(os.path.join(scratch, "out"))
    handle = st.MonitorBatch(lambda: mapping.pop(0), outputs)
    for batch_id in range(2):
        handle(messages_frame(spark, [order], start_offset=batch_id), batch_id)
    assert [r.reason for r in outputs.quarantine.read(spark).collect()] == ["unknown_province"]
    assert [r.orders for r in st.current_report(spark, outputs, "daily_overview").collect()] == [1]

"""Every job accepts an input with no records."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from rechargewatch.plans import batch, outputs, streams


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    messages = pq.read_table(os.path.join(small_dir, "topup_messages.parquet")).slice(0, 0)
    pq.write_table(messages, os.path.join(folder, "topup_messages.parquet"))
    lines = pq.read_table(os.path.join(small_dir, "topup_log_lines.parquet")).slice(0, 0)
    pq.write_table(lines, os.path.join(folder, "topup_log_lines.parquet"))
    for name in ("province_codes", "province_lines", "offset_saves"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["daily_overview", "top_provinces", "measures_rollup_by_time", "rejected_events",
                                  "ingest_accounting", "repeated_deliveries", "daily_overview_by_profile"])
def test_batch_reports_are_empty(spark, empty_dir, name):
    assert getattr(batch, name)(spark, empty_dir).count() == 0


def test_totals_of_an_empty_log_are_zero(spark, empty_dir):
    rows = batch.overall_totals(spark, empty_dir).collect()
    assert len(rows) == 1
    assert (rows[0]["orders"], str(rows[0]["amount"]), rows[0]["successes"]) == (0, "0.00", 0)


@pytest.mark.parametrize("name", ["stream_daily_overview", "stream_top_provinces", "stream_ingest", "raw_tail_stream",
                                  "stream_fact_table", "stream_monitor", "stream_resume"])
def test_streams_over_no_records(spark, empty_dir, name):
    assert getattr(streams, name)(spark, empty_dir).count() == 0


def test_running_totals_of_no_records(spark, empty_dir):
    rows = [tuple(r) for r in streams.stream_running_totals(spark, empty_dir).collect()]
    assert len(rows) == 1 and rows[0][0] == 0 and rows[0][2] == 0


def test_outputs_over_no_records(spark, empty_dir):
    assert outputs.sink_daily_counters(spark, empty_dir).count() == 0
    assert outputs.upsert_daily_totals(spark, empty_dir).count() == 0

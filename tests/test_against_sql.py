"""Every job with reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables, so the parsing,
validation and aggregation rules are checked against an independent
statement of them, on the small tables and on the copy with odd rows.
"""

from __future__ import annotations

import pytest

from oracle import diff
from rechargewatch.plans import batch, outputs, streams
from rechargewatch.plans import reference_sql as sql

BATCH_JOBS = [
    "parse_events",
    "rejected_events",
    "filter_service",
    "filter_interface_ok",
    "order_outcomes",
    "order_time_buckets",
    "order_latency",
    "join_province",
    "recharge_facts",
    "recharge_facts_gated",
    "recharge_facts_exact",
    "daily_overview",
    "daily_overview_by_profile",
    "daily_overview_text_dimension",
    "orders_per_minute",
    "orders_per_minute_of_hour",
    "minute_revenue",
    "failures_by_province_hour",
    "failures_by_province_hour_of_day",
    "province_totals",
    "province_success_rate",
    "province_hour_success_rate",
    "measures_by_keys",
    "hour_of_day_volume",
    "hourly_volume",
    "hourly_trend",
    "failures_by_province",
    "provinces_by_volume",
    "top_provinces",
    "overall_totals",
    "measures_rollup_by_time",
    "scan_json_log",
    "scan_province_text",
    "scan_province_mapping",
    "province_text_rejects",
    "offset_ledger",
    "resume_offsets",
    "province_code_audit",
    "late_arrival_profile",
    "repeated_deliveries",
    "reject_reasons_by_day",
    "latency_buckets_by_day",
    "renotified_orders",
    "ingest_accounting",
    "sql_success_summary",
    "consumer_lag",
    "province_outages",
    "failure_causes",
    "peak_orders_in_progress",
    "volume_against_usual",
]

OUTPUT_JOBS = [
    "sink_daily_counters",
    "sink_minute_hash",
    "sink_minute_keys",
    "sink_minute_revenue",
    "sink_failures_table",
    "sink_top_provinces_table",
    "sink_hourly_table",
    "build_fact_table",
    "upsert_daily_totals",
    "publish_log",
    "settle_orders",
    "backfill_from_logs",
    "report_summary",
]

STREAM_JOBS = [
    "stream_ingest",
    "raw_tail_stream",
    "stream_passthrough",
    "stream_running_totals",
    "stream_daily_overview",
    "stream_minute_trend",
    "stream_top_provinces",
    "stream_failures_by_province_hour",
    "stream_fact_table",
    "stream_monitor",
    "stream_monitor_gated",
    "stream_monitor_exact",
    "stream_resume",
    "stream_bounded_catchup",
    "monitor_quarantine",
    "monitor_report_history",
    "stream_log_files",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql(spark, small_dir, name):
    assert diff(getattr(batch, name)(spark, small_dir), small_dir, getattr(sql, name.upper() + "_SQL")) == ""


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert diff(getattr(batch, name)(spark, odd_dir), odd_dir, getattr(sql, name.upper() + "_SQL")) == ""


@pytest.mark.parametrize("name", OUTPUT_JOBS)
def test_output_job_matches_sql(spark, small_dir, name):
    assert diff(getattr(outputs, name)(spark, small_dir), small_dir, getattr(sql, name.upper() + "_SQL")) == ""


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_matches_sql(spark, odd_dir, name):
    assert diff(getattr(streams, name)(spark, odd_dir), odd_dir, getattr(sql, name.upper() + "_SQL")) == ""

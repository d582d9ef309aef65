"""Jobs that write a report to its store and return what the store holds.

Stores live in a fresh folder under the shared checkpoint folder of the
cluster (``spark.checkpoint.dir``), one per run.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.operators import reports
from rechargewatch.operators.facts import (
    build_facts,
    classify,
    kept_facts,
    recharge_facts,
    rejects_of,
    text_for_rejects_only,
)
from rechargewatch.operators.orders import settled_orders, undelivered_lines
from rechargewatch.plans.tables import Tables
from rechargewatch.session import run_folder
from rechargewatch.sinks import counters as cs
from rechargewatch.sinks import tables as ts
from rechargewatch.sinks.broker import log_messages, publish_to_folder
from rechargewatch.sinks.fact_store import DailyTotalsTable, read_fact_table, write_fact_table
from rechargewatch.sinks.folders import SnapshotTable
from rechargewatch.sinks.summary import SummaryStore


def _facts(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    tables = Tables(data_dir)
    return recharge_facts(tables.messages(spark), tables.provinces(spark), profile)


def _store(spark: SparkSession, label: str, rows: DataFrame) -> DataFrame:
    store = cs.FolderCounterStore(os.path.join(run_folder(spark, label), "counters"))
    store.write(rows, 0)
    return store.read(spark)


def sink_daily_counters(spark: SparkSession, data_dir: str, layout: str = "standard") -> DataFrame:
    """Daily overview set into one counter hash per day."""
    field = "total" if layout == "gated" else "count"
    daily = reports.daily_overview(_facts(spark, data_dir, "standard"))
    return _store(spark, "daily-counters", cs.daily_counter_rows(daily, field))


def sink_minute_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated orders per minute of the hour set into the single minute hash."""
    per_mm = reports.orders_per_minute_of_hour(_facts(spark, data_dir, "gated"))
    return _store(spark, "minute-hash", cs.minute_hash_rows(per_mm))


def sink_minute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard orders per calendar minute set as plain counters."""
    per_minute = reports.orders_per_minute(_facts(spark, data_dir, "standard"))
    return _store(spark, "minute-keys", cs.minute_key_rows(per_minute))


def sink_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-profile successes and amount per minute set into per-day hashes."""
    revenue = reports.minute_revenue(_facts(spark, data_dir, "exact"))
    return _store(spark, "minute-revenue", cs.minute_revenue_rows(revenue))


def _table(spark: SparkSession, label: str, rows: DataFrame) -> DataFrame:
    table = ts.FolderReportTable(os.path.join(run_folder(spark, label), "table"))
    table.replace(rows)
    return table.read(spark)


def sink_failures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per province and hour written to the ``ProHour`` layout."""
    report = reports.failures_by_province_hour(_facts(spark, data_dir, "standard"))
    return _table(spark, "prohour", ts.apply_layout(report, ts.FAILURES_BY_HOUR_LAYOUT))


def sink_top_provinces_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest provinces written to the ``tb_access_status`` layout."""
    report = reports.top_provinces(_facts(spark, data_dir, "standard"), 10)
    return _table(spark, "access-status", ts.apply_layout(report, ts.TOP_PROVINCES_LAYOUT))


def sink_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated orders and amount per hour of day written to the ``realHour`` layout."""
    report = reports.hour_of_day_volume(_facts(spark, data_dir, "gated"))
    return _table(spark, "real-hour", ts.apply_layout(report, ts.HOURLY_LAYOUT))


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standard facts partitioned by day, rejects quarantined; read back."""
    tables = Tables(data_dir)
    base = run_folder(spark, "fact-table")
    facts_path = os.path.join(base, "facts")
    write_fact_table(tables.messages(spark), tables.provinces(spark), facts_path, os.path.join(base, "quarantine"))
    return read_fact_table(spark, facts_path)


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals merged slice by slice, one slice per arrival day (UTC).

    Every arrival day's records are merged as their own slice in one job;
    the table's rows are the sums over the slices.
    """
    tables = Tables(data_dir)
    facts = build_facts(tables.messages(spark), tables.provinces(spark), "standard", extra=("broker_ts",))
    arrival_day = F.floor(F.unix_millis(F.col("broker_ts")) / F.lit(86_400_000)).cast("long")
    table = DailyTotalsTable(os.path.join(run_folder(spark, "daily-totals"), "table"))
    table.merge_many(facts.withColumn("slice_id", arrival_day), "slice_id")
    return table.read(spark)


def publish_log(spark: SparkSession, data_dir: str, topic: str = "topup_notify") -> DataFrame:
    """Every log line published as an unkeyed message to a folder topic; read back."""
    path = os.path.join(run_folder(spark, "publish"), "topic")
    publish_to_folder(log_messages(Tables(data_dir).log_lines(spark), topic), path)
    return spark.read.parquet(path).select("topic", "value")


def settle_orders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Orders with their settled outcome, stored as a table that a rerun replaces."""
    tables = Tables(data_dir)
    facts = build_facts(tables.messages(spark), tables.provinces(spark), "standard", extra=("broker_ts",))
    table = SnapshotTable(path or os.path.join(run_folder(spark, "settled-orders"), "orders"))
    table.write(settled_orders(facts))
    return table.read(spark)


def backfill_from_logs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Facts that the log files hold but the broker never delivered, stored as a table.

    Undelivered lines that are rejected go to the folder ``quarantine`` beside
    it, with their reason.  A rerun replaces both.
    """
    tables = Tables(data_dir)
    base, key = path or run_folder(spark, "backfill"), ("file_name", "line_no")
    missing = undelivered_lines(tables.log_lines(spark), tables.messages(spark, for_parsing=False))
    classified = classify(missing, tables.provinces(spark), extra=("line",), key=key, text_col="line")
    classified = text_for_rejects_only(classified, "line").persist(StorageLevel.DISK_ONLY)
    try:
        recovered, quarantine = SnapshotTable(os.path.join(base, "facts")), SnapshotTable(os.path.join(base, "quarantine"))
        recovered.write(kept_facts(classified, key=key))
        quarantine.write(rejects_of(classified, key, "line"))
    finally:
        classified.unpersist()
    return recovered.read(spark)


def report_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Measures by profile, minute and province, stored in slices, one per arrival day (UTC).

    Give the ``path`` of an earlier run and new records only to extend it.
    """
    tables = Tables(data_dir)
    summary = SummaryStore(path or os.path.join(run_folder(spark, "summary"), "slices"))
    arrival_day = F.floor(F.unix_millis("broker_ts") / F.lit(86_400_000))
    summary.add(tables.messages(spark), tables.provinces(spark), arrival_day)
    return summary.read(spark)

"""Outputs: counter stores, report tables, the fact table, broker publishing."""

from rechargewatch.sinks.broker import log_messages, publish_to_folder, publish_to_kafka
from rechargewatch.sinks.counters import (
    ClientCounterStore,
    FolderCounterStore,
    daily_counter_rows,
    minute_hash_rows,
    minute_key_rows,
    minute_revenue_rows,
)
from rechargewatch.sinks.fact_store import DailyTotalsTable, read_fact_table, write_fact_table
from rechargewatch.sinks.folders import BatchPartitionedTable, LatestByKeyTable, SnapshotTable
from rechargewatch.sinks.tables import FolderReportTable, JdbcReportTable, apply_layout

__all__ = [
    "BatchPartitionedTable",
    "ClientCounterStore",
    "DailyTotalsTable",
    "FolderCounterStore",
    "FolderReportTable",
    "JdbcReportTable",
    "LatestByKeyTable",
    "SnapshotTable",
    "apply_layout",
    "daily_counter_rows",
    "log_messages",
    "minute_hash_rows",
    "minute_key_rows",
    "minute_revenue_rows",
    "publish_to_folder",
    "publish_to_kafka",
    "read_fact_table",
    "write_fact_table",
]

"""Structured Streaming jobs: the monitors, stateful reports and record streams.

All of them consume broker records (Kafka, or a folder of captured records)
through ``sources.read_message_stream`` and reuse the batch operators, so a
stream and a batch over the same records give the same numbers.
"""
from rechargewatch.streaming.monitor import MonitorBatch, MonitorOutputs, current_report, start_monitor
from rechargewatch.streaming.records import (
    FactTableBatch,
    RawTailBatch,
    read_passthrough,
    retained_daily_overview,
    start_batches,
    start_passthrough,
)
from rechargewatch.streaming.stateful import (
    daily_overview_updates,
    facts_stream,
    failures_by_province_hour_updates,
    minute_trend_updates,
    province_counts,
    running_totals_stream,
    start_snapshot,
    start_upsert,
    top_provinces_shape,
    trigger_kwargs,
)

__all__ = [
    "FactTableBatch",
    "MonitorBatch",
    "MonitorOutputs",
    "RawTailBatch",
    "current_report",
    "daily_overview_updates",
    "facts_stream",
    "failures_by_province_hour_updates",
    "minute_trend_updates",
    "province_counts",
    "read_passthrough",
    "retained_daily_overview",
    "running_totals_stream",
    "start_batches",
    "start_monitor",
    "start_passthrough",
    "start_snapshot",
    "start_upsert",
    "top_provinces_shape",
    "trigger_kwargs",
]

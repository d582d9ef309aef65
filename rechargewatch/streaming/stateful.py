"""Stateful streaming reports.

Each report is one Structured Streaming aggregation whose state lives in the
query's checkpoint, so it survives restarts and counts every committed
record once.  There is no watermark: the time keys are plain columns, so a
record arriving days late still updates its original bucket (state grows by
one row per new day, minute or province-hour, which is small).

Update-mode results go to a :class:`LatestByKeyTable`, or to a
:class:`ChangedRowsTable` where keys have no end, and complete-mode results
to a :class:`SnapshotTable`; all writes are keyed by the micro-batch id, so a replayed batch rewrites instead of adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.operators import reports
from rechargewatch.operators.audits import running_totals
from rechargewatch.operators.facts import build_facts
from rechargewatch.operators.parse import parse_events
from rechargewatch.schema import Profile
from rechargewatch.sinks.folders import ChangedRowsTable, LatestByKeyTable, SnapshotTable


def trigger_kwargs(available_now: bool = False, interval_seconds: float | None = None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    if available_now:
        return {"availableNow": True}
    if interval_seconds:
        return {"processingTime": f"{interval_seconds} seconds"}
    return {"processingTime": "0 seconds"}


def facts_stream(messages: DataFrame, provinces: DataFrame, profile: Profile | str = "standard") -> DataFrame:
    """Streaming fact rows: the batch fact builder applied to a stream."""
    return build_facts(messages, provinces, profile)


def daily_overview_updates(facts: DataFrame) -> DataFrame:
    """Cumulative daily measures; each trigger emits the days that changed."""
    return reports.daily_overview(facts)


def minute_trend_updates(facts: DataFrame) -> DataFrame:
    """Cumulative orders per calendar minute."""
    return reports.orders_per_minute(facts)


def failures_by_province_hour_updates(facts: DataFrame) -> DataFrame:
    """Cumulative failures per province and calendar hour."""
    return reports.failures_by_province_hour(facts)


def province_counts(facts: DataFrame) -> DataFrame:
    """Cumulative orders and successes per province (one row per province)."""
    return facts.groupBy("province_code", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("long").alias("successes")
    )


def start_upsert(
    updates: DataFrame,
    table: LatestByKeyTable | ChangedRowsTable,
    checkpoint: str,
    query_name: str | None = None,
    **trigger,
) -> StreamingQuery:
    """Run an aggregation in update mode, upserting changed rows into ``table``."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda frame, batch_id: table.write(frame, batch_id))
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_snapshot(
    result: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    shape=None,
    query_name: str | None = None,
    **trigger,
) -> StreamingQuery:
    """Run an aggregation in complete mode; each trigger replaces ``table``.

    ``shape`` (optional) turns the complete result into the stored rows --
    for instance a ranking, which Spark allows only on a complete result.
    """

    def write(frame: DataFrame, batch_id: int) -> None:
        table.write(shape(frame) if shape else frame, batch_id)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def running_totals_stream(messages: DataFrame) -> DataFrame:
    """Records seen, successful amount and successes, over all parsed records."""
    return running_totals(parse_events(messages))


def top_provinces_shape(n: int = 10):
    """Ranking applied to each complete per-province result."""

    def shape(counts: DataFrame) -> DataFrame:
        return reports.rank_top_provinces(counts, n)

    return shape

"""Streaming jobs over captured broker records in a data folder.

Each job treats ``<data_dir>/topup_messages.parquet``, one file or a folder of
part files, as a stream source, runs the streaming query to the
end of the available data with its own checkpoint under the shared folder,
and returns what the query's sink holds.  On a live system the same
functions in ``rechargewatch.streaming`` run against Kafka with a
processing-time trigger instead.
"""

from __future__ import annotations

import decimal
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch import streaming as st
from rechargewatch.operators.reports import top_provinces_by_interval
from rechargewatch.plans.tables import Tables
from rechargewatch.schema import FACT_SCHEMA, MESSAGE_SCHEMA
from rechargewatch.session import parse_partitions, run_folder
from rechargewatch.sinks.fact_store import read_fact_table
from rechargewatch.sinks import summary as summary_reports
from rechargewatch.sinks.folders import BatchPartitionedTable, ChangedRowsTable, LatestByKeyTable, SnapshotTable
from rechargewatch.sinks.summary import SummaryStore
from rechargewatch.sources.logs import read_log_line_stream
from rechargewatch.sources.messages import read_message_stream, stream_location


def message_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, topics=None,
    for_parsing: bool = True,
) -> DataFrame:
    """The captured broker records of ``data_dir`` as a stream."""
    folder, name = stream_location(spark, Tables(data_dir).messages_path)
    return read_message_stream(
        spark,
        folder=folder,
        file_glob=name,
        max_files_per_trigger=max_files_per_trigger,
        topics=topics,
        spread_partitions=parse_partitions(spark) if for_parsing else None,
    )


def _spread(records: DataFrame) -> DataFrame:
    """The records of a small micro-batch over all cores.

    They lie close together in one or two files, which as many tasks would parse.
    """
    spark = records.sparkSession
    return records.repartition(parse_partitions(spark) or spark.sparkContext.defaultParallelism)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _empty(spark: SparkSession, schema, rows=()) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def _or_empty(frame: DataFrame | None, spark: SparkSession, schema, rows=()) -> DataFrame:
    """The stored result, or an empty one when the stream never ran a batch."""
    return frame if frame is not None else _empty(spark, schema, rows)


_TOP = "position int, province_code string, province string, orders bigint, success_pct double, all_succeeded int"


#: Records of a partition that one micro-batch of ``stream_ingest`` takes at most.
INGEST_RECORDS = 1_000_000

_DAILY = "day string, orders bigint, amount decimal(28,2), successes bigint, latency_ms bigint"


def _upsert_job(spark: SparkSession, data_dir: str, label: str, report, keys, schema: str, table_type=ChangedRowsTable):
    base = run_folder(spark, label)
    table = table_type(os.path.join(base, "result"), keys)
    facts = st.facts_stream(message_stream(spark, data_dir), Tables(data_dir).provinces(spark))
    _run(st.start_upsert(report(facts), table, os.path.join(base, "checkpoint")))
    result = table.read(spark)
    return result if result is not None else _empty(spark, schema)


def stream_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures accumulated across micro-batches (standard profile)."""
    return _upsert_job(spark, data_dir, "stream-daily", st.daily_overview_updates, ("day",), _DAILY, LatestByKeyTable)


def stream_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar minute accumulated across micro-batches, late records included."""
    return _upsert_job(
        spark, data_dir, "stream-minute", st.minute_trend_updates, ("minute",), "minute string, orders bigint"
    )


def stream_failures_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per province and hour accumulated across micro-batches."""
    return _upsert_job(
        spark,
        data_dir,
        "stream-failures",
        st.failures_by_province_hour_updates,
        ("province", "hour"),
        "province string, hour string, failures bigint",
    )


def _catch_up(spark: SparkSession, data_dir: str, base: str, rate: int, interval_seconds: float, **options) -> SummaryStore:
    """Adds the backlog to a stored summary, at most ``rate`` records per partition and second."""
    tables = Tables(data_dir)
    summary, provinces = SummaryStore(os.path.join(base, "summary"), ["standard"]), tables.provinces(spark)
    max_batches = options.pop("max_batches", None)
    backlog = st.Backlog(spark, lambda: tables.messages(spark, for_parsing=False), base, int(rate * interval_seconds), **options)
    st.run_backlog(
        backlog,
        lambda records, batch_id: summary.add(_spread(records), provinces, F.lit(batch_id)),
        os.path.join(base, "checkpoint"),
        interval_seconds,
        max_batches,
    )
    return summary


def stream_bounded_catchup(spark: SparkSession, data_dir: str, rate: int = 1000, interval_seconds: float = 3) -> DataFrame:
    """Daily measures built from a backlog read in batches bounded per partition.

    Batches start ``interval_seconds`` apart and read at most ``rate`` records per
    second of any partition.
    """
    summary = _catch_up(spark, data_dir, run_folder(spark, "stream-catchup"), rate, interval_seconds)
    return summary_reports.daily_overview(summary.read(spark))


def stream_resume(spark: SparkSession, data_dir: str, rate: int = 1000, start="earliest") -> DataFrame:
    """Daily measures of a job stopped after its first batch and started again on the same checkpoint.

    ``start`` may give first offsets by topic and partition; the second run has
    records left to read and doesn't look at it.
    """
    base = run_folder(spark, "stream-resume")
    _catch_up(spark, data_dir, base, rate, 1, start=start, max_batches=1)
    return summary_reports.daily_overview(_catch_up(spark, data_dir, base, 10 * rate, 1, start=start).read(spark))


def stream_retention(spark: SparkSession, data_dir: str, retention: str = "48 hours") -> DataFrame:
    """Daily measures whose windows close 48 hours (event time) after the day."""
    base = run_folder(spark, "stream-retention")
    table = LatestByKeyTable(os.path.join(base, "result"), ("day",))
    facts = st.facts_stream(message_stream(spark, data_dir), Tables(data_dir).provinces(spark))
    _run(st.start_upsert(st.retained_daily_overview(facts, retention), table, os.path.join(base, "checkpoint")))
    result = table.read(spark)
    return result if result is not None else _empty(spark, _DAILY)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, successful amount and successes over the whole stream."""
    base = run_folder(spark, "stream-totals")
    table = SnapshotTable(os.path.join(base, "result"))
    totals = st.running_totals_stream(message_stream(spark, data_dir))
    _run(st.start_snapshot(totals, table, os.path.join(base, "checkpoint")))
    zero = [(0, decimal.Decimal("0.00"), 0)]
    return _or_empty(table.read(spark), spark, "orders bigint, amount decimal(28,2), successes bigint", zero)


def stream_top_provinces(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten busiest provinces over the whole stream, re-ranked every trigger."""
    base = run_folder(spark, "stream-top")
    table = SnapshotTable(os.path.join(base, "result"))
    facts = st.facts_stream(message_stream(spark, data_dir), Tables(data_dir).provinces(spark))
    _run(st.start_snapshot(st.province_counts(facts), table, os.path.join(base, "checkpoint"),
                           shape=st.top_provinces_shape(n)))
    return _or_empty(table.read(spark), spark, _TOP)


def stream_ingest(
    spark: SparkSession, data_dir: str, topics=("topup_notify", "topup-notify-bulk"), start="earliest", base: str | None = None
) -> DataFrame:
    """Every record of the subscribed topics, each once, with its envelope.

    ``start`` counts on the first run in the folder ``base``: ``latest`` takes the
    records that arrive after it, offsets by topic and partition those from there on.
    """
    base = base or run_folder(spark, "stream-ingest")
    table, topics = BatchPartitionedTable(os.path.join(base, "records")), list(topics)
    checkpoint = os.path.join(base, "ck")
    if start == "earliest":
        stream = message_stream(spark, data_dir, topics=topics, for_parsing=False)
        _run(st.start_batches(stream, lambda frame, batch_id: table.write(frame, batch_id), checkpoint))
    else:
        tables = Tables(data_dir)
        backlog = st.Backlog(
            spark, lambda: tables.messages(spark, for_parsing=False).where(F.col("topic").isin(topics)), base, INGEST_RECORDS, start
        )
        st.run_backlog(backlog, table.write, checkpoint)
    stored = _or_empty(table.read(spark), spark, MESSAGE_SCHEMA)
    return stored.select("topic", "kafka_partition", "kafka_offset", "broker_ts", "payload")


def raw_tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record passed through unchanged, positions saved for the tail's group."""
    base = run_folder(spark, "raw-tail")
    handler = st.RawTailBatch(os.path.join(base, "records"), os.path.join(base, "offsets"))
    _run(st.start_batches(message_stream(spark, data_dir, for_parsing=False), handler, os.path.join(base, "checkpoint")))
    return handler.records.read(spark)


def stream_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload passed through unchanged to a text folder, one line each."""
    base = run_folder(spark, "passthrough")
    path = os.path.join(base, "text")
    _run(st.start_passthrough(message_stream(spark, data_dir, for_parsing=False), os.path.join(base, "checkpoint"), path))
    return st.read_passthrough(spark, path)


def stream_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts appended exactly once to a day-partitioned folder table."""
    base = run_folder(spark, "stream-facts")
    handler = st.FactTableBatch(
        Tables(data_dir).provinces(spark), os.path.join(base, "facts"), os.path.join(base, "quarantine")
    )
    _run(st.start_batches(message_stream(spark, data_dir), handler, os.path.join(base, "checkpoint")))
    if handler.facts.read(spark) is None:
        return _empty(spark, FACT_SCHEMA)
    return read_fact_table(spark, handler.facts.path, with_batch=True)


def _monitor(spark: SparkSession, data_dir: str, profile: str, label: str, **options) -> st.MonitorOutputs:
    base = run_folder(spark, label)
    outputs = st.MonitorOutputs(os.path.join(base, "out"))
    _run(
        st.start_monitor(
            message_stream(spark, data_dir),
            lambda: Tables(data_dir).provinces(spark),
            outputs,
            os.path.join(base, "checkpoint"),
            profile=profile,
            **options,
        )
    )
    return outputs


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard monitor's counter store: daily hashes and per-minute counters."""
    return _monitor(spark, data_dir, "standard", "monitor").counters.read(spark)


def stream_monitor_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated monitor's counter store: daily hashes (total field) and the minute hash."""
    return _monitor(spark, data_dir, "gated", "monitor-gated").counters.read(spark)


def stream_monitor_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact monitor's counter store: per-day minute revenue hashes."""
    return _monitor(spark, data_dir, "exact", "monitor-exact").counters.read(spark)


def monitor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the standard monitor quarantined, with their reason (all batches)."""
    stored = _monitor(spark, data_dir, "standard", "monitor-quarantine").quarantine.read(spark)
    if stored is None:
        return _empty(spark, "topic string, kafka_partition int, kafka_offset bigint, payload string, reason string")
    return stored.select("topic", "kafka_partition", "kafka_offset", "payload", "reason")


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard monitor's three per-batch reports, told apart by ``report``."""
    outputs = _monitor(spark, data_dir, "standard", "monitor-batches")
    result = _empty(spark, _BATCH_REPORTS)
    for name in ("failures_by_province_hour", "hourly_volume", "top_provinces"):
        stored = outputs.batch_report(name).read(spark)
        if stored is not None:
            stored = stored.withColumns({"report": F.lit(name), "batch_id": F.col("batch_id").cast("long")})
            result = result.unionByName(stored, allowMissingColumns=True)
    return result


_BATCH_REPORTS = (
    "report string, batch_id bigint, province string, hour string, failures bigint, orders bigint, "
    "amount decimal(28,2), position int, province_code string, success_pct double, all_succeeded int"
)


def monitor_report_history(spark: SparkSession, data_dir: str, interval_seconds: int = 3) -> DataFrame:
    """Orders and failures by arrival interval, province and request hour, from the live monitor.

    Each micro-batch adds its part of an interval and a replayed one replaces
    it, so the sums don't depend on where the batches were cut.  The busiest
    provinces of each interval go to the table ``top_provinces_by_interval``.
    """
    outputs = _monitor(spark, data_dir, "standard", "monitor-history", interval_seconds=interval_seconds)
    parts = outputs.batch_report("interval_volume").read(spark)
    keys = ("interval_start", "province", "hour")
    if parts is None:
        return _empty(spark, "interval_start timestamp, province string, hour string, orders bigint, failures bigint")
    table = SnapshotTable(outputs.path("interval_volume"))
    table.write(parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in ("orders", "failures")]))
    SnapshotTable(outputs.path("top_provinces_by_interval")).write(top_provinces_by_interval(table.read(spark)))
    return table.read(spark)


def stream_log_files(spark: SparkSession, data_dir: str, files_per_trigger: int = 4) -> DataFrame:
    """Standard daily overview kept current from collected log lines, a few files per trigger.

    Bad lines go to the monitor's quarantine with their file name and line number.
    """
    base = run_folder(spark, "log-monitor")
    outputs = st.MonitorOutputs(os.path.join(base, "out"))
    folder, name = stream_location(spark, Tables(data_dir).log_lines_path)
    _run(
        st.start_monitor(
            _spread(read_log_line_stream(spark, folder, name, files_per_trigger)),
            Tables(data_dir).provinces(spark),
            outputs,
            os.path.join(base, "checkpoint"),
            group_id=None,
            key=("file_name", "line_no"),
            text_col="line",
        )
    )
    return _or_empty(st.current_report(spark, outputs, "daily_overview"), spark, _DAILY)

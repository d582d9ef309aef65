"""Streams that pass records through: raw tail, fact table, bounded retention."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.functions.times import epoch_millis_ntz
from rechargewatch.operators import reports
from rechargewatch.operators.audits import advance_ledger, offset_ledger
from rechargewatch.operators.facts import classify, kept_facts, rejects_of, text_for_rejects_only
from rechargewatch.schema import Profile
from rechargewatch.sinks.folders import BatchPartitionedTable, RecordTextTable, RingSnapshots


RAW_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, payload string"


class RawTailBatch:
    """Pass every record through unchanged, then save positions.

    ``text_path`` receives one line of text per record (topic, partition,
    offset, payload) under its batch id.
    Positions go to an offset ledger of the tail's own consumer group, so
    tailing never moves another job's position.
    """

    def __init__(self, text_path: str, offsets_path: str, group_id: str = "grp_rawtail"):
        self.records = RecordTextTable(text_path, RAW_SCHEMA)
        self.offsets = RingSnapshots(offsets_path)
        self.group_id = group_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("topic", "kafka_partition", "kafka_offset", "payload").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.records.write(rows, batch_id)
            ledger = advance_ledger(self.offsets.previous(spark, batch_id), offset_ledger(rows, self.group_id))
            self.offsets.write(ledger, batch_id)
        finally:
            rows.unpersist()


class FactTableBatch:
    """Append a micro-batch's facts to a day-partitioned table, exactly once.

    Facts land in ``day=<d>/batch_id=<n>`` partitions and rejects in
    ``batch_id=<n>`` partitions of the quarantine; an overwrite replaces only
    the partitions of that batch, so a replay after a failure rewrites the
    same partitions instead of adding copies.  Readers see the table by day.
    """

    def __init__(self, provinces: DataFrame, facts_path: str, quarantine_path: str, profile: Profile | str = "standard"):
        self.provinces = provinces
        self.facts = BatchPartitionedTable(facts_path, partition_by=("day",))
        self.quarantine = BatchPartitionedTable(quarantine_path)
        self.profile = profile

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = text_for_rejects_only(classify(batch, self.provinces, self.profile))
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.facts.write(kept_facts(classified), batch_id)
            self.quarantine.write(rejects_of(classified), batch_id)
        finally:
            classified.unpersist()


def start_batches(messages: DataFrame, handler, checkpoint: str, **trigger) -> StreamingQuery:
    """Run a ``foreachBatch`` handler over a stream of broker records."""
    return (
        messages.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def retained_daily_overview(facts: DataFrame, retention: str = "48 hours") -> DataFrame:
    """Daily measures whose windows close ``retention`` after their day.

    Request time drives a watermark: once the stream has seen event time
    past a day's end plus ``retention``, that day's window is final, its
    state is dropped, and later records for it are ignored.  Run it in
    ``update`` mode to see open days change, or ``append`` mode to emit
    each day once, when its window closes.
    """
    # The wall-clock request time read as a UTC instant, so day windows (which
    # Spark aligns to UTC midnight) are exactly the request days, whatever
    # the session time zone.
    event_time = F.timestamp_millis(epoch_millis_ntz(F.col("request_ts")))
    timed = facts.withColumn("_event_time", event_time)
    windowed = (
        timed.withWatermark("_event_time", retention)
        .groupBy(F.window("_event_time", "1 day").alias("_window"))
        .agg(*reports.measure_columns())
    )
    epoch_day = F.floor(F.unix_seconds(F.col("_window.start")) / F.lit(86_400)).cast("int")
    return windowed.select(
        F.date_format(F.date_from_unix_date(epoch_day), "yyyyMMdd").alias("day"),
        "orders",
        "amount",
        "successes",
        "latency_ms",
    )


#: Ends a record in a text folder.  JSON text never holds the first character, so a
#: line feed inside a payload doesn't end it.
RECORD_END = "\x1e\n"


def read_passthrough(spark: SparkSession, path: str) -> DataFrame:
    """The payloads in a folder that ``start_passthrough`` wrote, as ``value``."""
    return spark.read.option("lineSep", RECORD_END).text(path)


def start_passthrough(messages: DataFrame, checkpoint: str, path: str, **trigger) -> StreamingQuery:
    """Emit each record's payload unchanged, one line per record, to a text folder.

    Spark's file sink keeps a commit log, so the output is exactly-once across
    restarts.  NULL payloads (broker tombstones) become empty lines.  Records end
    with ``RECORD_END``.
    """
    lines = messages.select(F.coalesce(F.col("payload"), F.lit("")).alias("value"))
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.format("text").option("lineSep", RECORD_END).start(path)

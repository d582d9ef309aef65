"""The monitoring job: one streaming query, facts built once per micro-batch.

For every micro-batch the records are parsed and classified once and kept
on disk while all outputs are written from them:

* rejected records go to a quarantine table, with their reason;
* per-batch reports (failures by province and hour, the top provinces, and
  for the gated layout the hour-of-day volume) go to tables keyed by
  ``batch_id``;
* the next offset per topic partition is recorded for the consumer group;
* cumulative totals (and the offset ledger) are carried forward as a
  snapshot per batch: snapshot ``n`` is snapshot ``n-1`` plus batch ``n``.
  Micro-batch ids are consecutive, so the previous snapshot is found by id
  alone; a replayed batch recomputes the same snapshot from the same
  inputs, and a ring of three slots bounds the storage;
* the counters whose totals changed are set (never incremented) in the
  counter store.

Every write replaces what the same batch id wrote before, so the job is
safe to restart from its checkpoint at any point.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.operators import reports
from rechargewatch.operators.audits import advance_ledger, offset_ledger
from rechargewatch.operators.facts import classify, kept_facts, rejects_of, text_for_rejects_only
from rechargewatch.schema import RECORD_KEY, Profile, profile_named
from rechargewatch.sinks.counters import (
    FolderCounterStore,
    daily_counter_rows,
    minute_hash_rows,
    minute_key_rows,
    minute_revenue_rows,
)
from rechargewatch.sinks.folders import BatchPartitionedTable, RingSnapshots
from rechargewatch.sinks.tables import FolderReportTable

#: The province mapping, or a function that reads it.
Provinces = DataFrame | Callable[[], DataFrame]

_SUMS = ("orders", "amount", "successes", "latency_ms")
_TOUCHED = "touched_by_batch"


@dataclass
class MonitorOutputs:
    """Where the monitor writes: a folder, and stores of the caller's choice.

    ``counter_store`` takes the place of the folder's counters; it needs
    ``write(rows, batch_id)``, like ``ClientCounterStore``.  ``report_table``
    is called with a report's name and returns the table for its per-batch
    rows, which needs ``replace_batch(rows, batch_id)``, like
    ``JdbcReportTable``.
    """

    folder: str
    counter_store: object | None = None
    report_table: Callable[[str], object] | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    @property
    def counters(self):
        return self.counter_store or FolderCounterStore(self.path("counters"))

    @property
    def quarantine(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.path("quarantine"))

    @property
    def offset_snapshots(self) -> RingSnapshots:
        return RingSnapshots(self.path("offsets"))

    @property
    def totals(self) -> RingSnapshots:
        return RingSnapshots(self.path("totals"))

    def offsets_read(self, spark: SparkSession) -> DataFrame | None:
        """The next offset per topic partition after the latest batch."""
        return self.offset_snapshots.latest(spark)

    def batch_report(self, name: str):
        """The table of one per-batch report."""
        if self.report_table is not None:
            return self.report_table(name)
        return FolderReportTable(self.path(os.path.join("batch_reports", name)))

    def current_totals(self, spark: SparkSession, grain: str) -> DataFrame | None:
        """The latest cumulative totals of one grain (``bucket`` and the sums)."""
        latest = self.totals.latest(spark)
        if latest is None:
            return None
        return latest.where(F.col("grain") == grain).select("bucket", *_SUMS)


def _grain_totals(facts: DataFrame, profile: Profile) -> DataFrame:
    """Partial sums per counter grain of this profile: ``grain, bucket, ...``.

    One aggregation covers every grain: each fact is emitted once per grain
    (a fixed, small fan-out) and grouped by ``(grain, bucket)``.
    """
    if profile.name == "exact":
        grains = [
            ("minute_revenue", F.concat_ws("|", "day", "hour_of_day", "minute_of_hour")),
            ("day", F.col("day")),
            ("hourly_trend", F.concat_ws("|", "day", "hour_of_day")),
            ("province", F.concat_ws("|", "province_code", "province")),
        ]
    elif profile.name == "gated":
        grains = [("day", F.col("day")), ("minute_of_hour", F.col("minute_of_hour"))]
    else:
        grains = [("day", F.col("day")), ("minute", F.col("minute"))]
    fan = F.array(*[F.struct(F.lit(g).alias("grain"), b.alias("bucket")) for g, b in grains])
    rows = facts.select(F.inline(fan), "success", "amount", "latency_ms")
    return rows.groupBy("grain", "bucket").agg(*reports.measure_columns())


def current_report(spark: SparkSession, outputs: MonitorOutputs, report: str) -> DataFrame | None:
    """A cumulative report of the monitor, from its latest totals.

    ``report`` is ``daily_overview`` (every profile), or ``hourly_trend`` or
    ``failures_by_province`` (exact profile).
    """
    grain = {"daily_overview": "day", "hourly_trend": "hourly_trend", "failures_by_province": "province"}[report]
    totals = outputs.current_totals(spark, grain)
    if totals is None:
        return None
    parts = F.split(F.col("bucket"), r"\|", 2)  # a province name may hold the separator itself
    if report == "daily_overview":
        return totals.select(F.col("bucket").alias("day"), *_SUMS)
    if report == "hourly_trend":
        return totals.select(F.get(parts, 0).alias("day"), F.get(parts, 1).alias("hour_of_day"), *_SUMS)
    return totals.select(
        F.get(parts, 0).alias("province_code"),
        F.get(parts, 1).alias("province"),
        (F.col("orders") - F.col("successes")).alias("failures"),
    )


def _counter_rows(totals: DataFrame, profile: Profile) -> DataFrame:
    """Counter rows for a set of ``grain, bucket`` totals."""
    if profile.name == "exact":
        parts = F.split(F.col("bucket"), r"\|")
        minutes = totals.where(F.col("grain") == "minute_revenue").select(
            F.get(parts, 0).alias("day"),
            F.get(parts, 1).alias("hour_of_day"),
            F.get(parts, 2).alias("minute_of_hour"),
            "successes",
            "amount",
        )
        return minute_revenue_rows(minutes)
    daily = totals.where(F.col("grain") == "day").select(F.col("bucket").alias("day"), *_SUMS)
    rows = daily_counter_rows(daily, profile.daily_count_field)
    if profile.name == "gated":
        per_mm = totals.where(F.col("grain") == "minute_of_hour").select(
            F.col("bucket").alias("minute_of_hour"), "orders"
        )
        return rows.unionByName(minute_hash_rows(per_mm))
    per_minute = totals.where(F.col("grain") == "minute").select(F.col("bucket").alias("minute"), "orders")
    return rows.unionByName(minute_key_rows(per_minute))


class MonitorBatch:
    """The per-micro-batch work of the monitor (a ``foreachBatch`` function)."""

    def __init__(
        self,
        provinces: Provinces,
        outputs: MonitorOutputs,
        profile: Profile | str = "standard",
        group_id: str | None = "grp_monitor",
        top_n: int = 10,
        key: Sequence[str] = RECORD_KEY,
        text_col: str = "payload",
        interval_seconds: int | None = None,
    ):
        """``provinces`` may be a function; it is asked anew for every micro-batch, so a
        running monitor knows a province as soon as the mapping has it.

        ``group_id`` None skips the offset ledger (for sources without offsets).

        ``interval_seconds`` adds the report ``interval_volume``: orders and
        failures by arrival interval, province and request hour.

        ``key`` and ``text_col`` name the record identity and text columns:
        the broker position and payload by default, or file name, line
        number and line for log files.
        """
        self.provinces = provinces
        self.outputs = outputs
        self.profile = profile_named(profile)
        self.group_id = group_id
        self.top_n = top_n
        self.key = tuple(key)
        self.text_col = text_col
        self.interval_seconds = interval_seconds
        self.extra = (text_col,) if interval_seconds is None else (text_col, "broker_ts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        outputs = self.outputs
        provinces = self.provinces() if callable(self.provinces) else self.provinces
        classified = classify(
            batch, provinces, self.profile, extra=self.extra, key=self.key, text_col=self.text_col
        )
        classified = text_for_rejects_only(classified, self.text_col).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The quarantine write parses the batch once and fills the cache;
            # the other outputs then read the cached rows.
            outputs.quarantine.write(rejects_of(classified, self.key, self.text_col), batch_id)
            facts = kept_facts(classified, self.extra[1:], self.key)
            partial = _grain_totals(facts, self.profile)

            # Independent outputs run as concurrent Spark jobs, so their
            # fixed per-job costs overlap instead of adding up.
            writes = [lambda: self._write_totals(spark, partial, batch_id)]
            writes += [lambda w=w: w() for w in self._batch_report_writes(facts, batch_id)]
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                for future in [pool.submit(w) for w in writes]:
                    future.result()

            # Only the counters this batch touched are set again.
            changed = outputs.totals.read(spark, batch_id).where(F.col(_TOUCHED))
            outputs.counters.write(_counter_rows(changed, self.profile), batch_id)

            # Offsets last: a position is recorded only after the batch's outputs.
            if self.group_id is not None:
                self._write_offsets(spark, classified, batch_id)
        finally:
            classified.unpersist()

    def _write_offsets(self, spark: SparkSession, classified: DataFrame, batch_id: int) -> None:
        """Next offset per topic partition: the previous ledger moved on by this batch."""
        ring = self.outputs.offset_snapshots
        ledger = advance_ledger(ring.previous(spark, batch_id), offset_ledger(classified, self.group_id))
        ring.write(ledger, batch_id)

    def _write_totals(self, spark: SparkSession, partial: DataFrame, batch_id: int) -> None:
        """Snapshot ``batch_id`` = snapshot ``batch_id - 1`` plus this batch's sums.

        Each row also records whether this batch touched it, so the counters
        to set again are read from the snapshot without recomputing the sums.
        """
        previous = self.outputs.totals.previous(spark, batch_id)
        touched = partial.withColumn(_TOUCHED, F.lit(True))
        combined = touched if previous is None else previous.withColumn(_TOUCHED, F.lit(False)).unionByName(touched)
        sums = [F.sum(c).alias(c) for c in _SUMS] + [F.max(_TOUCHED).alias(_TOUCHED)]
        totals = combined.groupBy("grain", "bucket").agg(*sums).select(
            "grain",
            "bucket",
            F.col("orders").cast("long").alias("orders"),
            F.col("amount").cast("decimal(28,2)").alias("amount"),
            F.col("successes").cast("long").alias("successes"),
            F.col("latency_ms").cast("long").alias("latency_ms"),
            _TOUCHED,
        )
        self.outputs.totals.write(totals, batch_id)

    def _batch_report_writes(self, facts: DataFrame, batch_id: int) -> list:
        """The per-batch report writes of this profile, as callables."""
        if self.profile.name == "exact":
            chosen = {
                "daily_overview": reports.daily_overview(facts),
                "hourly_trend": reports.hourly_trend(facts),
                "failures_by_province": reports.failures_by_province(facts),
            }
        elif self.profile.name == "gated":
            chosen = {
                "failures_by_province_hour_of_day": reports.failures_by_province_hour_of_day(facts),
                "hour_of_day_volume": reports.hour_of_day_volume(facts),
                "top_provinces": reports.top_provinces(facts, self.top_n),
            }
        else:
            chosen = {
                "failures_by_province_hour": reports.failures_by_province_hour(facts),
                "hourly_volume": reports.hourly_volume(facts),
                "top_provinces": reports.top_provinces(facts, self.top_n),
            }
        if self.interval_seconds is not None:
            chosen["interval_volume"] = reports.interval_volume(facts, self.interval_seconds)
        table = self.outputs.batch_report
        return [lambda name=name, frame=frame: table(name).replace_batch(frame, batch_id) for name, frame in chosen.items()]


def start_monitor(
    messages: DataFrame,
    provinces: Provinces,
    outputs: MonitorOutputs,
    checkpoint: str,
    profile: Profile | str = "standard",
    group_id: str | None = "grp_monitor",
    query_name: str | None = None,
    key: Sequence[str] = RECORD_KEY,
    text_col: str = "payload",
    interval_seconds: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start the monitor on a stream of broker records (or of log lines)."""
    handler = MonitorBatch(
        provinces, outputs, profile, group_id, key=key, text_col=text_col, interval_seconds=interval_seconds
    )
    writer = (
        messages.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()

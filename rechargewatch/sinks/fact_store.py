"""The stored fact table, its quarantine, and the day-keyed totals table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.operators.facts import classify, kept_facts, rejects_of, text_for_rejects_only
from rechargewatch.operators.reports import measure_columns
from rechargewatch.schema import FACT_COLUMNS, FACT_SCHEMA, Profile
from rechargewatch.sinks.folders import BatchPartitionedTable, read_or_none


def write_fact_table(
    records: DataFrame,
    provinces: DataFrame,
    facts_path: str,
    quarantine_path: str,
    profile: Profile | str = "standard",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Build facts and rejects in one pass and store both.

    The records are parsed and classified once and kept on disk for the two
    writes.  The fact table is partitioned by request day; both outputs are
    overwritten, so running the job again leaves the same content.
    """
    classified = text_for_rejects_only(classify(records, provinces, profile)).persist(StorageLevel.DISK_ONLY)
    try:
        facts = kept_facts(classified)
        # No shuffle before the write: each task writes its rows into the day
        # folders it touches.  Records arrive roughly in time order, so a task
        # touches few days and a hot day is spread over many tasks' files.
        # ``maxRecordsPerFile`` keeps files of a hot day at a bounded size.
        (
            facts.write.mode("overwrite")
            .option("maxRecordsPerFile", int(max_records_per_file))
            .partitionBy("day")
            .parquet(facts_path)
        )
        rejects_of(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


def read_fact_table(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """The stored facts with the fact columns in their usual order.

    The schema is given, so the ``day`` partition stays text (partition
    discovery would otherwise read ``20260301`` as a number).
    """
    fields = list(FACT_SCHEMA.fields)
    if with_batch:
        fields.append(T.StructField("batch_id", T.LongType(), True))
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(path).select(*FACT_COLUMNS)


class DailyTotalsTable:
    """Per-day measures maintained by merging slices of newly arrived facts.

    Each slice's contribution per day is stored under its slice id; loading a
    slice again replaces that contribution, so replays change nothing.  The
    table's rows are the sums over all slices: late records correct their
    old day, new days appear, other days stay as they were.
    """

    def __init__(self, path: str):
        self.path = path
        self._slices = BatchPartitionedTable(path)

    @staticmethod
    def slice_contribution(facts: DataFrame, slice_col: str | None = None) -> DataFrame:
        keys = ["day"] if slice_col is None else [slice_col, "day"]
        return facts.groupBy(*keys).agg(*measure_columns())

    def merge(self, facts: DataFrame, slice_id: int) -> None:
        """Merge one slice of facts."""
        self._slices.write(self.slice_contribution(facts), slice_id)

    def merge_many(self, facts: DataFrame, slice_col: str) -> None:
        """Merge several slices at once; ``slice_col`` holds each fact's slice id.

        One aggregation and one write: each slice's partition is replaced.
        """
        contribution = self.slice_contribution(facts, slice_col).withColumnRenamed(slice_col, "batch_id")
        (
            contribution.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        stored = read_or_none(spark, self.path)
        if stored is None:
            return spark.createDataFrame(
                [], "day string, orders bigint, amount decimal(28,2), successes bigint, latency_ms bigint"
            )
        return stored.groupBy("day").agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.sum("successes").cast("long").alias("successes"),
            F.sum("latency_ms").cast("long").alias("latency_ms"),
        )

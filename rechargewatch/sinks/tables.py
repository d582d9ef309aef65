"""Relational report tables.

A report is written as rows bound as data, never spliced into statement
text, so names in any script are stored unchanged.  Rewriting a report
replaces the table's rows (or, for per-batch reports, that batch's rows), so
a repeated write never duplicates them.

Two backends share this contract: a folder table (Parquet) and a JDBC table
written by Spark's JDBC writer in batches (``batchsize``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.sinks.folders import BatchPartitionedTable, read_or_none

# Column layouts of the existing report tables: report column -> table column.
FAILURES_BY_HOUR_LAYOUT = {"province": "pro", "hour": "Hour", "failures": "Counts"}
FAILURES_BY_HOUR_OF_DAY_LAYOUT = {"protime": "protime", "failures": "count"}
TOP_PROVINCES_LAYOUT = {"province": "logDate", "orders": "pv", "success_pct": "uv"}
TOP_PROVINCES_SUCCESS_LAYOUT = {"province": "province", "orders": "pv", "success_pct": "uv"}
HOURLY_LAYOUT = {"hour_of_day": "logHour", "orders": "pv", "amount": "uv"}


def apply_layout(report: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select and rename report columns into a table layout."""
    return report.select(*[F.col(src).alias(dst) for src, dst in layout.items()])


def failures_by_hour_of_day_rows(report: DataFrame) -> DataFrame:
    """The hour-of-day failure report with its combined ``(HH,province)`` key."""
    key = F.format_string("(%s,%s)", F.col("hour_of_day"), F.col("province"))
    return report.select(key.alias("protime"), "failures")


class FolderReportTable:
    """A report table kept as Parquet under ``path``."""

    def __init__(self, path: str):
        self.path = path
        self._batches = BatchPartitionedTable(path)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``."""
        rows.write.mode("overwrite").parquet(self.path)

    def replace_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Replace only the rows of one micro-batch (``batch_id`` column)."""
        self._batches.write(rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_or_none(spark, self.path)


class JdbcReportTable:
    """A report table in a relational database, written through JDBC.

    ``replace`` truncates and reloads the table in one overwrite.
    ``replace_batch`` loads one micro-batch's rows, tagged with their
    ``batch_id``, into the staging table ``<table>_staging`` (truncated and
    reloaded, so a replay loads the same rows again); a database-side merge
    -- delete that batch's rows from the table, insert the staged ones --
    then makes the table replay-safe without splicing values into SQL.
    """

    def __init__(self, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 1000):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def _writer(self, rows: DataFrame):
        return rows.write.format("jdbc").option("url", self.url).option("batchsize", self.batch_size).options(
            **self.properties
        )

    def replace(self, rows: DataFrame) -> None:
        self._writer(rows).option("dbtable", self.table).option("truncate", "true").mode("overwrite").save()

    def replace_batch(self, rows: DataFrame, batch_id: int) -> None:
        stamped = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        writer = self._writer(stamped).option("dbtable", f"{self.table}_staging").option("truncate", "true")
        writer.mode("overwrite").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table).options(
            **self.properties
        ).load()

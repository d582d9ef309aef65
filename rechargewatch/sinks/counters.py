"""Counter stores: reports reshaped into ``key, field, value`` rows.

A report is turned into counter rows inside Spark (cast to text, unpivot),
then written as *absolute* values: a counter is set, never incremented, so
writing the same totals twice leaves the store unchanged.  Two stores share
that contract:

* :class:`FolderCounterStore` keeps counters in a folder table (the latest
  write per ``(key, field)`` wins); it needs nothing beyond Spark.
* :class:`ClientCounterStore` writes each partition through a key-value
  client (``hset`` / ``set`` / ``expire``), one connection per partition,
  pipelined when the client supports it.  The client comes from a factory,
  so any Redis-compatible library can be plugged in.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.functions.money import amount_text
from rechargewatch.functions.text import count_text
from rechargewatch.sinks.folders import LatestByKeyTable

# Key of the single minute-of-hour hash (spelling kept for existing readers).
MINUTE_HASH_KEY = "Minutre"

# Retention of per-day revenue hashes when switched on: 48 hours.
DAY_HASH_TTL_SECONDS = 48 * 60 * 60


def _rows(key, field, value) -> list:
    return [key.alias("key"), field.alias("field"), value.alias("value")]


def daily_counter_rows(daily: DataFrame, count_field: str = "count") -> DataFrame:
    """Four counters per day hash: orders, money, success and time.

    ``count_field`` names the orders counter (``count``, or ``total`` in the
    gated layout).
    """
    fields = F.array(
        F.struct(F.lit(count_field).alias("f"), count_text(F.col("orders")).alias("v")),
        F.struct(F.lit("money").alias("f"), amount_text(F.col("amount")).alias("v")),
        F.struct(F.lit("success").alias("f"), count_text(F.col("successes")).alias("v")),
        F.struct(F.lit("time").alias("f"), count_text(F.col("latency_ms")).alias("v")),
    )
    exploded = daily.select(F.col("day"), F.inline(fields))
    return exploded.select(*_rows(F.col("day"), F.col("f"), F.col("v")))


def minute_hash_rows(per_minute_of_hour: DataFrame) -> DataFrame:
    """One field per minute of the hour in the single minute hash."""
    return per_minute_of_hour.select(
        *_rows(F.lit(MINUTE_HASH_KEY), F.col("minute_of_hour"), count_text(F.col("orders")))
    )


def minute_key_rows(per_minute: DataFrame) -> DataFrame:
    """One plain counter per calendar minute (no field)."""
    return per_minute.select(*_rows(F.col("minute"), F.lit(None).cast("string"), count_text(F.col("orders"))))


def minute_revenue_rows(minute_revenue: DataFrame) -> DataFrame:
    """Per-day hashes ``D-<day>`` with ``Num-HHmm`` and ``Money-HHmm`` fields."""
    hhmm = F.concat(F.col("hour_of_day"), F.col("minute_of_hour"))
    fields = F.array(
        F.struct(F.concat(F.lit("Num-"), hhmm).alias("f"), count_text(F.col("successes")).alias("v")),
        F.struct(F.concat(F.lit("Money-"), hhmm).alias("f"), amount_text(F.col("amount")).alias("v")),
    )
    exploded = minute_revenue.select(F.concat(F.lit("D-"), F.col("day")).alias("k"), F.inline(fields))
    return exploded.select(*_rows(F.col("k"), F.col("f"), F.col("v")))


class FolderCounterStore:
    """Counters kept in a folder table; the latest write per counter wins."""

    def __init__(self, path: str):
        self.table = LatestByKeyTable(path, ("key", "field"))

    def write(self, counters: DataFrame, sequence: int = 0) -> None:
        """Set the given counters to their values (absolute, replay-safe)."""
        self.table.write(counters.select("key", "field", "value"), sequence)

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self.table.read(spark)
        if stored is None:
            return spark.createDataFrame([], "key string, field string, value string")
        return stored.select("key", "field", "value")


class ClientCounterStore:
    """Counters written through a key-value client, one connection per partition.

    ``client_factory()`` is called on the executors and must return an
    object with ``hset(key, field, value)``, ``set(key, value)`` and
    ``expire(key, seconds)``; ``pipeline()`` is used when present and
    ``close()`` when present.  ``ttl_seconds`` sets an expiry on every key
    written (off by default).  A pipeline holds the commands of at most
    ``group_size`` counters, however many a partition has.
    """

    def __init__(self, client_factory: Callable[[], object], ttl_seconds: int | None = None, group_size: int = 10_000):
        self.client_factory = client_factory
        self.ttl_seconds = ttl_seconds
        self.group_size = group_size

    def write(self, counters: DataFrame, sequence: int = 0) -> None:
        factory, ttl, group_size = self.client_factory, self.ttl_seconds, self.group_size

        def write_partition(rows) -> None:
            client = factory()
            for group in batched(rows, group_size):
                target = client.pipeline() if hasattr(client, "pipeline") else client
                for row in group:
                    if row["field"] is None:
                        target.set(row["key"], row["value"])
                    else:
                        target.hset(row["key"], row["field"], row["value"])
                if ttl:
                    for key in {row["key"] for row in group}:
                        target.expire(key, int(ttl))
                if target is not client:
                    target.execute()
            if hasattr(client, "close"):
                client.close()

        counters.select("key", "field", "value").foreachPartition(write_partition)

"""Publishing log lines to a message broker topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_messages(lines: DataFrame, topic: str) -> DataFrame:
    """One unkeyed message per log line: ``topic, value``.

    Nothing is parsed or validated; empty and repeated lines are sent too.
    Only a trailing carriage return is removed (a byte-order mark stays).
    """
    line = F.col("line")
    value = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return lines.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, options: Mapping[str, str] | None = None) -> None:
    """Write ``topic, value`` rows to Kafka with NULL keys (at least once)."""
    (
        messages.select("topic", F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**dict(options or {}))
        .save()
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write ``topic, value`` rows to a folder topic (Parquet), replacing it."""
    messages.write.mode("overwrite").parquet(path)

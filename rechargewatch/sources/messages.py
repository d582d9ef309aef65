"""Broker records: ``topic, kafka_partition, kafka_offset, broker_ts, payload``.

A record is read either from a table of captured records (batch), from a
folder of such files as a stream, or live from Kafka.  All three give the
same columns, so everything downstream is shared.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.schema import MESSAGE_SCHEMA

ENVELOPE = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, path: str, parse_partitions: int | None = None) -> DataFrame:
    """Captured broker records as a batch DataFrame (Parquet).

    Parsing JSON is the main cost of every job, and a Parquet row group is
    read by one task.  For an input of few large row groups, give
    ``parse_partitions`` to spread the records round-robin over that many
    tasks first; otherwise nothing is shuffled.
    """
    frame = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*ENVELOPE)
    return frame.repartition(int(parse_partitions)) if parse_partitions else frame


def kafka_stream_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest",
    max_records_per_partition_per_second: int | None = None,
    trigger_seconds: float | None = None,
    partitions: int | None = None,
    min_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``.

    Topics are subscribed by name, so partitions added later are picked up.
    ``starting_offsets`` is ``'earliest'``, ``'latest'`` or explicit offsets
    per topic and partition; Kafka uses it only on a first start, after
    which the checkpoint decides.  A per-partition rate and trigger interval
    become a cap on offsets per trigger (rate x seconds x partitions).
    ``min_partitions`` splits each topic partition's offset range over
    several tasks, so parsing uses the whole cluster without a shuffle.
    """
    topics = list(topics)
    if not topics:
        raise ValueError("at least one topic is needed")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
    }
    if isinstance(starting_offsets, str):
        options["startingOffsets"] = starting_offsets
    else:
        options["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()}
        )
    if max_records_per_partition_per_second is not None:
        if trigger_seconds is None or partitions is None:
            raise ValueError("a rate cap needs trigger_seconds and partitions")
        cap = int(max_records_per_partition_per_second * trigger_seconds * partitions)
        options["maxOffsetsPerTrigger"] = str(max(cap, 1))
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    options.update(extra or {})
    return options


def read_message_stream(
    spark: SparkSession,
    *,
    kafka: Mapping[str, str] | None = None,
    folder: str | None = None,
    file_glob: str | None = None,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: Mapping[str, Mapping[int, int]] | None = None,
    spread_partitions: int | None = None,
) -> DataFrame:
    """Broker records as a streaming DataFrame.

    Give ``kafka`` options (see :func:`kafka_stream_options`) for a live
    broker, or a ``folder`` of Parquet files of captured records; new files
    in the folder are read once each, in modification order, at most
    ``max_files_per_trigger`` per micro-batch.  ``topics`` keeps only
    records of those topics.  For a folder, ``starting_offsets`` (per topic
    and partition, as saved by a consumer) skips the records before those
    positions; partitions not listed start at their first record.  On Kafka
    the same positions go into the ``startingOffsets`` option instead.
    ``spread_partitions`` spreads each micro-batch of a folder source over
    that many tasks before parsing, for folders of few large files (Kafka
    does the same without a shuffle through ``minPartitions``).
    """
    if (kafka is None) == (folder is None):
        raise ValueError("give exactly one of kafka or folder")
    if kafka is not None:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        stream = raw.select(
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("value").cast("string").alias("payload"),
        )
    else:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        stream = reader.parquet(folder).select(*ENVELOPE)
        if spread_partitions:
            stream = stream.repartition(int(spread_partitions))
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    if starting_offsets and folder is not None:
        stream = stream.where(from_positions(starting_offsets))
    return stream


def from_positions(starting_offsets: Mapping[str, Mapping[int, int]]):
    """True for records at or after the given position of their partition."""
    listed = F.lit(False)
    after = F.lit(False)
    for topic, partitions in starting_offsets.items():
        for partition, offset in partitions.items():
            here = (F.col("topic") == F.lit(topic)) & (F.col("kafka_partition") == F.lit(int(partition)))
            listed = listed | here
            after = after | (here & (F.col("kafka_offset") >= F.lit(int(offset))))
    return after | ~listed


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file name pattern with which a folder stream reads the table at ``path``.

    A table of part files is a folder and streamed whole; a table that is one
    file is picked by its name from the folder around it.  Spark's own file
    systems are asked, as only they may reach the table.
    """
    path = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).isDirectory(place):
        return path, None
    return os.path.dirname(path) or ".", os.path.basename(path)

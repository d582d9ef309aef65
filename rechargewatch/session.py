"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times inside payloads are zone-free, but
# broker arrival instants are shown in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Skip recording the Python call site of every DataFrame function: it
    # costs a few JVM round trips per column expression while plans are built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Set this to spread inputs of few large row groups over more tasks; unset, no
# record is moved before it is parsed.
PARSE_PARTITIONS = "spark.rechargewatch.parsePartitions"


def build_session(master: str | None = None, app_name: str = "rechargewatch", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def parse_partitions(spark: SparkSession) -> int | None:
    """Tasks that records are spread over before parsing, if the session sets ``PARSE_PARTITIONS``."""
    value = spark.conf.get(PARSE_PARTITIONS, None)
    return int(value) if value else None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Every executor can read what is written there, so jobs keep their
    checkpoints, stores and staged tables under it.  When the setting is
    absent, a local session (as in tests) gets a fresh folder, registered as
    the checkpoint folder; on a cluster that is an error, because a folder of
    one machine is lost to the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rechargewatch-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    path = os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path

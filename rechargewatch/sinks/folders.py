"""Folder-backed tables with replay-safe writes.

Streaming sinks are called at least once per micro-batch, so every write
here is keyed by a sequence number (the micro-batch id) and *replaces* what
that sequence wrote before.  With
``spark.sql.sources.partitionOverwriteMode=dynamic`` an overwrite touches
only the partitions present in the new data, so a replayed batch rewrites
its own partition and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SEQUENCE = "batch_id"


def _dynamic_overwrite(frame: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet") -> None:
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(file_format)
        .save(path)
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


class BatchPartitionedTable:
    """Rows stored per sequence number; rewriting a sequence replaces its rows.

    Used for per-batch reports and quarantines: each micro-batch owns the
    partition ``batch_id=<n>``.
    """

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path
        self.partition_by = tuple(partition_by)

    def write(self, frame: DataFrame, sequence: int) -> None:
        stamped = frame.withColumn(SEQUENCE, F.lit(int(sequence)).cast("long"))
        _dynamic_overwrite(stamped, self.path, (*self.partition_by, SEQUENCE))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_or_none(spark, self.path)


class RecordTextTable:
    """Records written as text, one JSON line each, per sequence number.

    JSON escapes line feeds and leaves out NULLs, so every value comes back as it was.
    """

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def write(self, frame: DataFrame, sequence: int) -> None:
        lines = frame.select(F.to_json(F.struct(*frame.columns)).alias("value"), F.lit(int(sequence)).cast("long").alias(SEQUENCE))
        _dynamic_overwrite(lines, self.path, (SEQUENCE,), "text")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            lines = spark.read.text(self.path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return spark.createDataFrame([], self.schema)
        return lines.select(F.from_json("value", self.schema).alias("record")).select("record.*")


class ChangedRowsTable:
    """Upsert table that stores what each batch changed; readers take each key's last row.

    A batch writes its own rows only, however long the history is.  Suited to
    keys without end, such as minutes; ``LatestByKeyTable`` suits a few keys
    that change in every batch.  Keys may be NULL.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.changes = BatchPartitionedTable(path)
        self.keys = tuple(keys)

    def write(self, frame: DataFrame, batch_id: int) -> None:
        self.changes.write(frame, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        stored = self.changes.read(spark)
        if stored is None:
            return None
        values = [c for c in stored.columns if c not in (*self.keys, SEQUENCE)]
        latest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*values), SEQUENCE).alias("_latest"))
        return latest.select(*self.keys, "_latest.*")


class SnapshotTable:
    """A whole-table result replaced on every write (complete-mode output)."""

    def __init__(self, path: str):
        self.path = path

    def write(self, frame: DataFrame, sequence: int | None = None) -> None:
        frame.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_or_none(spark, self.path)


class RingSnapshots:
    """Whole-state snapshots per micro-batch kept in a small ring of slots.

    Snapshot ``n`` goes to slot ``n % slots``, so storage stays bounded by
    ``slots`` snapshots however long a stream runs, and no file is ever
    deleted: a slot is simply overwritten a few batches later.  Each write
    stores the rows together with one marker row naming the batch, in a
    single job; a snapshot counts only when its marker names the batch asked
    for, so a slot left half-written by a failed batch is never mistaken for
    a finished one (the failed batch is replayed and rewrites it).
    """

    MARKER = "_snapshot_marker"

    def __init__(self, path: str, slots: int = 3):
        if slots < 2:
            raise ValueError("a ring needs at least two slots")
        self.path = path
        self.slots = slots

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot={int(batch_id) % self.slots}"

    def write(self, frame: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and (held := self._latest_id(frame.sparkSession)):
            raise RuntimeError(f"{self.path} already holds batch {held}; give a stream with a new checkpoint a new folder")
        rows = frame.withColumn(self.MARKER, F.lit(False))
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in frame.schema.fields]
        marker = frame.sparkSession.range(1).select(*nulls, F.lit(True).alias(self.MARKER))
        stamped = rows.unionByName(marker).withColumn(SEQUENCE, F.lit(int(batch_id)).cast("long"))
        stamped.write.mode("overwrite").parquet(self._slot(batch_id))

    def _stored_batch(self, stored: DataFrame) -> int | None:
        found = stored.where(F.col(self.MARKER)).select(SEQUENCE).first()
        return None if found is None else int(found[SEQUENCE])

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Snapshot ``batch_id``, or None when that slot holds another batch."""
        stored = read_or_none(spark, self._slot(batch_id))
        if stored is None or self._stored_batch(stored) != int(batch_id):
            return None
        return stored.where(~F.col(self.MARKER)).drop(self.MARKER, SEQUENCE)

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Snapshot ``batch_id - 1``, which batch ``batch_id`` builds on.

        None before the first batch.  Micro-batch ids are consecutive, so a
        missing snapshot means the checkpoint and this folder do not belong
        together, which is an error.
        """
        if batch_id == 0:
            return None
        found = self.read(spark, batch_id - 1)
        if found is None:
            raise RuntimeError(
                f"snapshot of batch {batch_id - 1} is missing under {self.path}; "
                "the checkpoint and the output folder do not belong together"
            )
        return found

    def _latest_id(self, spark: SparkSession) -> int | None:
        slots = [read_or_none(spark, f"{self.path}/slot={slot}") for slot in range(self.slots)]
        found = [self._stored_batch(stored) for stored in slots if stored is not None]
        return max((batch for batch in found if batch is not None), default=None)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The most recent complete snapshot."""
        batch_id = self._latest_id(spark)
        return None if batch_id is None else self.read(spark, batch_id)


class LatestByKeyTable:
    """Upsert table: per key, the row written last.

    This is how absolute counter values (``SET`` / ``HSET`` semantics) and
    update-mode streaming results are kept.  Each batch writes the current rows
    as a new snapshot, the last one with the batch's keys replaced, so storage
    grows with the keys and not with the number of batches.  Keys may be NULL.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.keys = tuple(keys)
        self.snapshots = RingSnapshots(path)

    def write(self, frame: DataFrame, batch_id: int) -> None:
        previous = self.snapshots.previous(frame.sparkSession, batch_id)
        if previous is not None:
            both = previous.withColumn("_new", F.lit(False)).unionByName(frame.withColumn("_new", F.lit(True)))
            values = [c for c in frame.columns if c not in self.keys]
            latest = both.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("_latest"))
            frame = latest.select(*self.keys, "_latest.*").select(*frame.columns)
        self.snapshots.write(frame, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.snapshots.latest(spark)

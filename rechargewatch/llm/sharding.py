"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no
ring or table of ranges to keep.  The key walks through the shard numbers in
jumps: from shard b it goes to floor((b + 1) / r), r being a hash of the key and
b spread evenly over (0, 1], until that lies past the last shard.  Appending a
shard only lengthens the walk, so a key stays where it is or moves to the new
shard, and 1 in n + 1 keys moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.llm.tables import documents, id_and_text

SHARDS = 16
#: Parts of a shard that are numbered on their own; their counts fit in any join.
SLOT_PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. ``shards`` - 1 of ``key``; a null key has a shard like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def leap(at: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / float(1 << 53)
        return F.least(F.floor((at + 1) / even), F.lit(shards).cast("long"))

    # Each leap goes up by one at least, so as many leaps as shards always suffice.
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")),
        lambda state, _: F.when(state["next"] >= shards, state).otherwise(F.struct(state["next"].alias("shard"), leap(state["next"]).alias("next"))),
    )
    return walk["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers a shard's rows from 0 without gaps, in an order that the
    ids decide; rows that repeat an id stand behind each other.  Rows are
    numbered inside ``SLOT_PARTS`` parts of each shard, and each part starts
    where the earlier parts' counts end, so no task sorts a whole shard.
    A null text has size 1 and the checksum of an empty text.
    """
    rows = id_and_text(docs, id_col, text_col)
    place = [jump_shard(F.col("doc_id"), shards).alias("shard"), F.pmod(F.xxhash64(F.col("doc_id"), F.lit("slot")), F.lit(SLOT_PARTS)).alias("part")]
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.select(*place)
        .groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    sized = rows.select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        *place,
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    numbered = sized.withColumn("place", F.row_number().over(within) - 1)
    # At most shards * SLOT_PARTS rows of three numbers: a fixed bound.
    return numbered.join(F.broadcast(starts), ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is appended."""
    return assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )

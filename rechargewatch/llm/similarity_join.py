"""Groups documents whose sets of 5-word shingles overlap by three quarters.

Two sets with that Jaccard similarity share a shingle among the first quarter
of each, in any common order.  That is used twice.  First in order of hash,
which needs no counts: most documents share too little with any other and drop
out.  Then, among the rest, rarest first: sets meet only where they share a rare
shingle, and length, positional and suffix filters sort out pairs that cannot
reach the threshold before the sets themselves are compared, once for each pair.

Only groups are wanted, so sets that are known to be connected are not compared
with each other: for each rare shingle, all sets that have it are compared with
the most typical one, and afterwards only pairs from different groups are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import Block, blocks, mix, row_of
from rechargewatch.llm.components import components
from rechargewatch.llm.key_filter import KeyFilter
from rechargewatch.llm.tables import MEASURED_BYTES, documents, free_name, id_and_text, measured, stored

SHINGLE = 5
#: Shingles that a task gathers before it hands them on.
CHUNK = 1 << 19
#: Sets that a task remembers, so as not to hand on equal ones again.
SETS_KEPT = 1 << 16
#: Bytes of a shingle's hash, and of a set's key, that the search for candidate sets compares inside a shard.
PART_BYTES = 5
#: Groups of shingles for each shuffle partition.
SHARDS = 4
#: Classes of shingles whose counts bound how much two sets differ.
CLASSES = 16


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order of hash, and the bounds of the texts.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words, ends = block.words()
    row, n_words = row_of(ends), np.diff(ends)
    hashed = np.zeros(len(words), dtype=np.uint64)
    left = ends[1:][row] - np.arange(len(words))
    for i in range(SHINGLE):
        there = np.flatnonzero(left > i)
        hashed[there] = hashed[there] * np.uint64(0x9E3779B97F4A7C15) + words[there + i]
    opens = (left >= SHINGLE) | ((n_words[row] < SHINGLE) & (left == n_words[row]))
    hashed, row = mix(hashed[opens]), row[opens]
    order = np.lexsort((hashed, row))
    hashed, row = hashed[order], row[order]
    fresh = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(hashed) != 0)])[: len(row)]
    hashed, row = hashed[fresh], row[fresh]
    return hashed, np.searchsorted(row, np.arange(len(block) + 1))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def needed(n):
    """How many of its ``n`` shingles a set must share at least: three quarters."""
    return (3 * n + 3) // 4


def measure_sets(block: Block) -> list[np.ndarray]:
    shingles, bounds = shingle_sets(block)
    return [np.diff(bounds), set_keys(shingles, bounds)]


def _deal(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], shards: int, names: list[str], width: int) -> pa.RecordBatch:
    """Packs (shingle, set, number) columns into one row for each shard, with ``width`` bytes of each shingle and set."""
    shingle = np.concatenate([r[0] for r in rows])
    shard = ((shingle >> np.uint64(8)) % np.uint64(shards)).astype(np.uint32)
    order = np.argsort(shard, kind="stable").astype(np.uint32)
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    filled = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
    del shingle, shard
    packed = []
    for i, part in enumerate((slice(8 - width, 8), slice(width), slice(None))):  # one column at a time, to take less memory
        column = np.concatenate([r[i] for r in rows])[order]
        column = column.view(np.uint8).reshape(len(order), -1)[:, part]
        packed.append(pa.array([column[cuts[s] : cuts[s + 1]].tobytes() for s in filled], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *packed], names=names)


def _shared(table: pa.Table, width: int, number: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, set, number) of a shard whose shingle several sets have, and how many."""
    part, key_part, size = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("shingle", "u1"), ("key", "u1"), ("number", number)))
    shingle, key = np.zeros((2, len(size), 8), np.uint8)
    shingle[:, 8 - width :] = part.reshape(-1, width)
    key[:, :width] = key_part.reshape(-1, width)
    shingle, key = shingle.view(np.uint64).ravel(), key.view(np.int64).ravel()
    order = np.lexsort((key, shingle))
    shingle, key, size = shingle[order], key[order], size[order]
    fresh = np.concatenate([[True], (np.diff(shingle) != 0) | (np.diff(key) != 0)])[: len(key)]
    shingle, key, size = shingle[fresh], key[fresh], size[fresh]
    edge = np.flatnonzero(np.concatenate([[True], np.diff(shingle) != 0, [True]]))
    holders = np.repeat(np.diff(edge), np.diff(edge))
    several = holders > 1
    return shingle[several], key[several], size[several], holders[several]


def _packed(texts: DataFrame, shards: int, wanted: KeyFilter | None = None) -> DataFrame:
    """Shingles by shard: the part in which similar sets must meet, or all of ``wanted`` sets.

    With c more shingles than the quarter, similar sets share c of that part;
    c is a tenth of the smaller set.  There a set comes with the c it has to reach
    and with ``PART_BYTES`` of each shingle and of its key: others that agree in those by
    chance add a candidate.  ``wanted`` sets come with their size, whole shingles and keys.
    """
    names = ["shard", "shingle", "key", "number"]
    width = PART_BYTES if wanted is None else 8
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seen, held = [], set(), 0
        for batch in batches:
            for block in blocks(batch.column("text"), MEASURED_BYTES):
                shingles, bounds = shingle_sets(block)
                size, keys = np.diff(bounds), set_keys(shingles, bounds)
                whole = shared.value is not None
                new = shared.value(keys) if whole else np.ones(len(size), dtype=bool)
                for i in np.flatnonzero(new).tolist():
                    new[i] = keys[i] not in seen
                    seen.add(keys[i])
                row = row_of(bounds)
                place = np.arange(len(shingles)) - bounds[row]
                taken = new[row] & (place < (size if whole else size - needed(size) + size // 10 + 1)[row])
                number = size.astype(np.int32) if whole else np.minimum(needed(size) // 10 + 1, 65535).astype(np.uint16)
                waiting.append((shingles[taken], keys[row[taken]], number[row[taken]]))
                held += int(taken.sum())
                if held >= CHUNK:
                    yield _deal(waiting, shards, names, width)
                    waiting, held = [], 0
                if len(seen) >= SETS_KEPT:
                    seen = set()
        if held:
            yield _deal(waiting, shards, names, width)
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return texts.select("text").mapInArrow(run, "shard int, shingle binary, key binary, number binary")


def _count_shared(table: pa.Table) -> pa.Table:
    _, key, least, _ = _shared(table, PART_BYTES, "u2")
    order = np.lexsort((least, key))  # sets with one key count together and need what the smallest does
    found, first, count = np.unique(key[order], return_index=True, return_counts=True)
    return pa.table({"key": found, "least": least[order][first].astype(np.int32), "n_shared": count})


def _list_shared(table: pa.Table) -> pa.Table:
    """Shingles as numbers whose order is rarest first: how often holders double, then 58 bits of the hash."""
    shingle, key, size, holders = _shared(table, 8, "i4")
    doublings = np.minimum(np.log2(holders), 31).astype(np.uint64)
    return pa.table({"key": key, "size": size, "shingle": (doublings << np.uint64(58) | shingle >> np.uint64(6)).view(np.int64)})


def candidates(texts: DataFrame, shards: int) -> DataFrame:
    """The last bytes of the ``key`` of sets that share enough with others in the part where similar sets meet."""
    counts = _packed(texts, shards).groupBy("shard").applyInArrow(_count_shared, "key long, least int, n_shared long")
    return counts.groupBy("key").agg(F.min("least").alias("least"), F.sum("n_shared").alias("n_shared")).where("n_shared >= least").select("key")


def rare_first(texts: DataFrame, shards: int, wanted: KeyFilter) -> DataFrame:
    """Sets with their shared shingles, rarest first: ``key``, ``size``, ``own``, ``shared``, ``classes``.

    ``own`` counts the shingles that no other set has; they come before all others.
    """
    listed = _packed(texts, shards, wanted).groupBy("shard").applyInArrow(_list_shared, "key long, size int, shingle long")
    sets = listed.groupBy("key", "size").agg(F.sort_array(F.collect_list("shingle")).alias("shared"))
    sets = sets.where(F.size("shared") >= F.floor((3 * F.col("size") + 3) / 4))
    of_class = [F.least(F.size(F.filter("shared", _in_class(i))), F.lit(32767)).cast("smallint") for i in range(CLASSES)]
    return sets.select("key", "size", (F.col("size") - F.size("shared")).alias("own"), "shared", F.array(*of_class).alias("classes"))


def _in_class(number: int):
    return lambda shingle: F.pmod(shingle, F.lit(CLASSES)) == number


def postings(sets: DataFrame) -> DataFrame:
    """The rarest quarter of each set, a row for each shingle with its place in the set."""
    reach = F.col("size") - F.floor((3 * F.col("size") + 3) / 4) + 1 - F.col("own")
    part = F.slice("shared", 1, F.greatest(reach, F.lit(0)).cast("int"))
    listed = sets.select("key", "size", "own", "classes", F.posexplode(part).alias("place", "shingle"))
    return listed.withColumn("place", F.col("place") + F.col("own"))


def may_be_similar(a: str, b: str) -> Column:
    """Length, positional and suffix filters on two postings of one shingle.

    Three quarters of the union is 3/7 of both sizes together.  A pair only has
    to pass at the first shingle that both sets have: from there on the shorter
    tail must hold everything they share.  They differ at least by their own
    shingles and by what their counts in each class of shingles differ.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    least = F.ceil(3 * (size_a + size_b) / 7)
    length = (4 * size_a >= 3 * size_b) & (4 * size_b >= 3 * size_a)
    tail = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    apart = F.aggregate(F.zip_with(f"{a}.classes", f"{b}.classes", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    return length & (tail >= least) & (F.col(f"{a}.own") + F.col(f"{b}.own") + apart <= size_a + size_b - 2 * least)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs ``a``, ``b`` whose sets overlap by three quarters of their union."""
    sides = [sets.select(F.col("key").alias(s), F.col("size").alias(f"size_{s}"), F.col("shared").alias(f"shared_{s}")) for s in "ab"]
    both = pairs.distinct().join(sides[0], "a").join(sides[1], "b")
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(100 * overlap >= 75 * (F.col("size_a") + F.col("size_b") - overlap)).select("a", "b")


def similar_groups(texts: DataFrame) -> DataFrame:
    """``node`` (a set's key) and ``root`` for all sets that are similar to another one."""
    shards = SHARDS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = KeyFilter(stored(candidates(texts, shards), "candidate-sets"))
    sets = stored(rare_first(texts, shards, wanted), "rare-first-sets")
    listed = stored(postings(sets), "postings")

    # All sets of a shingle against the one with the fewest shingles of its own.
    typical = listed.groupBy("shingle").agg(F.min(F.struct("own", "key", "size", "place", "classes")).alias("b"))
    first = listed.select("shingle", F.struct(*[c for c in listed.columns if c != "shingle"]).alias("a")).join(typical, "shingle")
    first = first.where((F.col("a.key") != F.col("b.key")) & may_be_similar("a", "b"))
    links = stored(similar(first.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), sets), "links-to-typical")
    groups = components(links)

    # What is left: pairs from different groups, one of them outside the shingle's largest group.
    grouped = listed.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    grouped = stored(grouped, "grouped-postings")
    sizes = grouped.groupBy("shingle", "root").count().groupBy("shingle")
    largest = sizes.agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("n")).where("n > 1")
    mixed = grouped.join(largest, "shingle").select("shingle", "largest", F.struct(*[c for c in grouped.columns if c != "shingle"]).alias("b"))
    outside = mixed.where(F.col("b.root") != F.col("largest")).select("shingle", F.col("b").alias("a"))
    rest = outside.join(mixed, "shingle").where((F.col("a.root") != F.col("b.root")) & may_be_similar("a", "b"))
    ordered = rest.select(F.greatest("a.key", "b.key").alias("a"), F.least("a.key", "b.key").alias("b"))
    return components(links.union(similar(ordered, sets)))


def group_documents(docs: DataFrame) -> DataFrame:
    """Every row's ``n_shingles`` and ``component_id``, the least id among its similar documents.

    Documents with equal sets are linked by that alone.  A document without
    words is linked with nothing and has its own id.  A null id is never the
    least one, and rows that only null ids are linked with have a null there.
    """
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    sets = stored(measured(texts, measure_sets, "n_shingles long, key long", keep=["doc_id", "text_key"]), "shingle-sets")
    groups = similar_groups(texts)
    rooted = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    rooted = rooted.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    rooted = stored(rooted, "rooted-sets")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("key", "component_id")
    empty = F.col("n_shingles") == 0
    joined = sets.join(named, "key", "left")
    return joined.select("doc_id", "text_key", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the similar copies of documents with smaller ids.

    Rows without words, and rows in whose group no row has an id, stay.  Rows
    that share both id and text are one document, of which one row stays.
    """
    text = free_name(docs, "text_key")
    keyed = docs.withColumn(text, F.xxhash64(F.coalesce(docs["text"], F.lit(""))))
    groups = stored(group_documents(docs).withColumnRenamed("text_key", text), "document-groups")
    copies = stored(groups.where("component_id is not null and (doc_id is null or doc_id <> component_id)").select("doc_id", text), "copies")
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id", text).count().where("count > 1").select("doc_id", text), "repeated-rows")
    # Texts are moved for the rows in question only; all others stay where they are read.
    key = F.xxhash64("doc_id", text)
    unsure, single = KeyFilter(copies.union(repeated).select(key.alias("key"))).split(keyed, key)
    same = unsure["doc_id"].eqNullSafe(copies["doc_id"]) & (unsure[text] == copies[text])
    left = unsure.join(copies, same, "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, ["doc_id", text], "left_semi").dropDuplicates(["doc_id", text])
        left = left.join(repeated, ["doc_id", text], "left_anti").select(once.columns).union(once)
    return single.unionByName(left).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return group_documents(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")

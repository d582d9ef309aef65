"""Finds near copies by MinHash: groups of documents whose word shingles mostly agree.

A signature keeps the least value of each of ``HASHES`` universal hash functions
over a text's shingles; two texts agree in a value as often as their sets overlap.
Bands of ``ROWS`` values put similar sets into common buckets: one link in twenty
million at the threshold is missed.  Signatures sort out most chance meetings, and
whole sets confirm the rest.

A bucket may hold a large share of all sets, so its sets aren't compared with each
other at once.  First each is compared with the one that shares most buckets with
others, usually what the others were copied from.  Then only sets that are still in
different groups are left.  They meet at their rarest shingles, as most of a large
bucket's sets share too little for a link but more than enough for a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import Block, blocks, mix, row_of
from rechargewatch.llm.key_filter import KeyFilter
from rechargewatch.llm.similarity_join import set_keys
from rechargewatch.llm.tables import documents, id_and_text, measured, stored

SHINGLE = 4
#: Least similarity of linked sets, in percent.
SIMILAR = 80
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Equal values a linked pair's signatures have at least: six deviations below the mean.
LEAST_EQUAL = int(HASHES * SIMILAR / 100 - 6 * (HASHES * 0.8 * 0.2) ** 0.5)
#: Remainders by which the shingles of a set are counted, to tell unlike sets apart early.
CLASSES = 16
#: Shingles that are hashed at once, so that work arrays stay in the processor's cache.
STRIPE = 1 << 14

_rng = np.random.default_rng(77)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order of hash, and the bounds of the texts.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words, ends = block.words()
    n_words = np.diff(ends)
    row = row_of(ends)
    ahead = ends[1:][row] - np.arange(len(words))  # words from here to the text's end
    hashed = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE):
        there = np.flatnonzero(ahead > i)
        hashed[there] = hashed[there] * np.uint64(0xD1342543DE82EF95) + words[there + i]
    begins = (ahead >= SHINGLE) | ((ahead == n_words[row]) & (ahead < SHINGLE))
    row, hashed = row[begins], mix(hashed[begins])
    order = np.lexsort((hashed, row))
    row, hashed = row[order], hashed[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[first], np.searchsorted(row[first], np.arange(len(block) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of every hash function over each set, all ones for an empty set."""
    least = np.full((HASHES, len(bounds) - 1), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), STRIPE):
        stripe = shingles[start : start + STRIPE]
        first = np.searchsorted(bounds, start, side="right") - 1
        last = np.searchsorted(bounds, start + len(stripe))
        rows = np.flatnonzero(np.diff(bounds[first : last + 1])) + first  # sets with a shingle here
        cuts = np.maximum(bounds[rows] - start, 0)
        for i in range(HASHES):
            found = np.minimum.reduceat(stripe * _FACTORS[i] + _SHIFTS[i], cuts)
            least[i, rows] = np.minimum(least[i, rows], found)
    return least.T


def _measure(block: Block) -> list:
    """Size, key, bucket of each band, and a byte of each value of the signature."""
    shingles, bounds = shingle_sets(block)
    signature = signatures(shingles, bounds)
    bucket = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(block), 1))
    for i in range(ROWS):
        bucket = mix(bucket * np.uint64(0xD1342543DE82EF95) + signature[:, i::ROWS])
    buckets = pa.FixedSizeListArray.from_arrays(pa.array(bucket.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
    values = (signature >> np.uint64(56)).astype(np.uint8)
    return [np.diff(bounds), set_keys(shingles, bounds), buckets, [v.tobytes() for v in values]]


def _whole_sets(texts: DataFrame, wanted: KeyFilter) -> DataFrame:
    """``key`` and all ``shingles`` of the wanted sets, once each."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block)
                keys = set_keys(shingles, bounds)
                new = [i for i in np.flatnonzero(shared.value(keys)).tolist() if keys[i] not in seen and not seen.add(keys[i])]
                packed = [shingles[bounds[i] : bounds[i + 1]].view(np.int64) for i in new]
                columns = [pa.array(keys[new]), pa.array(packed, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "shingles"])

    return texts.select("text").mapInArrow(run, "key long, shingles array<long>").dropDuplicates(["key"])


def grow_stars(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for links ``a``, ``b``.

    Large-star hangs each node's larger neighbours under the least node around it,
    small-star the smaller ones; they take turns until nothing moves.  Each row a
    node sends is a link it has, so a node with very many links is no heavier.
    """

    def star(links: DataFrame, both_ways: bool) -> DataFrame:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if both_ways:
            around = around.union(around.select(F.col("b"), F.col("a")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.where("b > a") if both_ways else around
        hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (hung if both_ways else hung.union(least)).where("a <> b").distinct()

    links, before = stored(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        links = stored(star(star(links, both_ways=True), both_ways=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state


def _sizes_fit(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return (100 * F.col(a) >= SIMILAR * F.col(b)) & (100 * F.col(b) >= SIMILAR * F.col(a))


def _agree(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs ``a``, ``b`` whose signatures agree in ``LEAST_EQUAL`` values or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            kept = pa.array((a == b).sum(axis=1) >= LEAST_EQUAL)
            yield batch.select(["a", "b"]).filter(kept)

    joined = pairs.distinct()
    for side in "ab":
        joined = joined.join(sets.select(F.col("key").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    return joined.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    joined = pairs
    for side in "ab":
        joined = joined.join(whole.select(F.col("key").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return joined.where(100 * common >= SIMILAR * union).select("a", "b")


def _size_class(size: Column) -> Column:
    """Sizes that differ by a twentieth or so share a class."""
    return F.floor(F.log(size) / F.log(F.lit(1.05)))


def _least_common(size_a: str, size_b: str) -> Column:
    """How many shingles linked sets of these sizes share at least."""
    return F.ceil(SIMILAR * (F.col(size_a) + F.col(size_b)) / (100 + SIMILAR))


def rarest_shingles(sets: DataFrame, whole: DataFrame) -> DataFrame:
    """The part of each set in which it must meet a linked one, rarest shingles first.

    ``place`` counts the shingles of a set before this one, those that no other set
    has included.  Sets that meet here for the first time have no more in common than
    what follows, which bounds the partner's size: ``most``.  ``classes`` counts the
    shingles that others have by remainder; sets differ at least by what these differ.
    """
    rows = whole.join(sets.select("key", "size"), "key").select("key", "size", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    counts = [F.count_if(F.pmod("shingle", F.lit(CLASSES)) == c).cast("int") for c in range(CLASSES)]
    shared = rows.join(holders, "shingle").groupBy("key", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"), F.array(*counts).alias("classes")
    )
    described = stored(shared.withColumn("own", F.col("size") - F.size("shared")), "shared-shingles")
    reach = F.col("size") - F.ceil(SIMILAR * F.col("size") / 100) + 1 - F.col("own")
    listed = described.where(reach > 0).select("key", "size", "own", "classes", F.posexplode(F.slice("shared", F.lit(1), reach.cast("int"))))
    placed = listed.select("key", "size", "own", "classes", "col.shingle", (F.col("pos") + F.col("own")).alias("place"))
    most = F.floor((100 + SIMILAR) * (F.col("size") - F.col("place")) / SIMILAR) - F.col("size")
    return placed.withColumn("most", most)


def pairs_between_groups(met: DataFrame, groups: DataFrame, whole: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that could be linked though they are in different groups.

    Takes part who shares a bucket with another group.  In a large bucket most of
    these sets are similar, but not enough, so they don't meet there again but at
    their rarest shingles, and only with sets of a size that still allows a link.
    """
    grouped = met.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    grouped = stored(grouped.select("bucket", "root", "key", "size"), "grouped-buckets")
    several = grouped.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    sets = stored(grouped.join(several, "bucket", "left_semi").select("root", "key", "size").distinct(), "sets-between-groups")

    listed = stored(rarest_shingles(sets, whole).join(sets.select("key", "root"), "key"), "rarest-shingles")
    counted = listed.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = counted.agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = stored(listed.join(largest.drop("groups"), "shingle"), "mixed-shingles")

    # One of each pair is outside the shingle's largest group.
    least_class = _size_class(F.ceil(SIMILAR * F.col("size") / 100))
    most_class = _size_class(F.greatest("most", F.lit(1)))
    outside = mixed.where((F.col("root") != F.col("largest")) & (least_class <= most_class))
    outside = outside.withColumn("class", F.explode(F.sequence(least_class, most_class)))
    outside = outside.select("shingle", "class", *[F.col(c).alias(f"{c}_a") for c in ("root", "key", "size", "place", "most", "own", "classes")])
    once = (F.col("root") == F.col("largest")) | (F.col("key_a") > F.col("key"))
    unlike = F.aggregate(F.zip_with("classes_a", "classes", lambda x, y: F.abs(x - y).cast("int")), F.lit(0), lambda total, x: total + x)
    differ = F.greatest(F.col("place_a") + F.col("place"), F.col("own_a") + F.col("own") + unlike)
    apart = differ <= F.col("size_a") + F.col("size") - 2 * _least_common("size_a", "size")
    fit = _sizes_fit("size_a", "size") & (F.col("size_a") <= F.col("most")) & (F.col("size") <= F.col("most_a")) & apart
    rest = outside.join(mixed.withColumn("class", _size_class(F.col("size"))), ["shingle", "class"])
    rest = rest.where((F.col("root_a") != F.col("root")) & once & fit)
    return rest.select(F.greatest("key_a", "key").alias("a"), F.least("key_a", "key").alias("b"))


def linked_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all distinct sets that are linked with another one."""
    listed = sets.select("key", "size", F.explode("buckets").alias("bucket"))
    crowded = listed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(listed.join(crowded, "bucket"), "buckets")
    whole = stored(_whole_sets(texts, KeyFilter(met.select("key").distinct())), "whole-sets")

    central = met.join(met.groupBy("key").agg(F.sum("n").alias("meets")), "key")
    central = central.groupBy("bucket").agg(F.max(F.struct("meets", "key", "size")).alias("centre"))
    spokes = met.join(central, "bucket").where((F.col("key") != F.col("centre.key")) & _sizes_fit("size", "centre.size"))
    links = stored(confirmed(_agree(spokes.select(F.col("key").alias("a"), F.col("centre.key").alias("b")), sets), whole), "links")

    rest = _agree(pairs_between_groups(met.drop("n"), grow_stars(links), whole), sets)
    return grow_stars(links.union(stored(confirmed(rest, whole), "links")))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Every row's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked when their sets of 4-word shingles overlap by four fifths;
    ``component_id`` is the least id that links lead to, and that document is kept.

    Equal sets are linked without a comparison, so repeated rows and exact copies of
    any number cost one row.  A null, empty or blank text has no words: such a row is
    linked with nothing and kept.  A null id is never the least one; rows linked with
    null ids only have a null ``component_id`` and are kept.
    """
    texts = id_and_text(docs)
    fields = "n_shingles long, key long, buckets array<long>, signature binary"
    rows = stored(measured(texts, _measure, fields, keep=["doc_id"]), "signatures")
    filled = rows.where("n_shingles > 0")
    by_key = stored(filled.groupBy("key").agg(F.min("doc_id").alias("least")), "least-ids")
    sets = filled.select("key", F.col("n_shingles").alias("size"), "buckets", "signature").dropDuplicates(["key"])
    groups = linked_sets(stored(sets, "distinct-sets"), texts)
    rooted = by_key.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    rooted = stored(rooted, "rooted-sets")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("key", "component_id")
    joined = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(named, "key", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = joined.select("doc_id", "n_shingles", group.alias("component_id"))
    return result.withColumn("kept", F.col("component_id").isNull() | F.col("component_id").eqNullSafe(F.col("doc_id")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_near_copies(documents(spark, data_dir))

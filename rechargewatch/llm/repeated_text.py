"""Removes text that stands earlier in the corpus, down to the byte.

A byte goes when a string of ``LENGTH`` bytes covers it that also starts
earlier.  Suffix arrays find such strings, and only strings that can be equal
need to share one: every string has an anchor, the 24 bytes in it with the
least hash, so equal strings have equal anchors.  Neighbouring strings with one
anchor form a stretch of text.  Stretches are dealt into shards by anchor;
equal stretches are settled by order alone, and where an anchor has different
ones, a suffix array of the shard's stretches tells which strings they share.

Of equal stretches a task hands on the earliest only, so text that a third of
all documents hold reaches a shard once for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import Block, blocks
from rechargewatch.llm.suffix_arrays import common_prefixes, suffix_array
from rechargewatch.llm.tables import documents, id_and_text, stored

LENGTH = 100
ANCHOR = 24
#: Stretches that a task compares among themselves before it hands them on.
CHUNK = 1 << 20
#: Shards for each shuffle partition.
SHARDS = 8

STRETCH = np.dtype([("anchor", "u8"), ("content", "u8"), ("doc", "i8"), ("key", "i8"), ("start", "i4"), ("end", "i4")])
SPANS = "doc long, key long, start int, end int"


def with_order(docs: DataFrame) -> DataFrame:
    """``doc``, ``key`` and ``text``: documents stand in order of id, then of a hash of the text.

    Rows equal in both are one document.  Null ids come first.
    """
    first = F.lit(-(1 << 63))
    return id_and_text(docs).select("doc_id", F.coalesce(F.col("doc_id").cast("long"), first).alias("doc"), F.xxhash64("text").alias("key"), "text")


def stretches(block: Block, doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The stretches of a block's texts, as an array of ``STRETCH``."""
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(0, STRETCH)
    sums = block.prefix(lower=False)
    at = np.arange(n - ANCHOR + 1)
    grams = block.hashes(sums, at, at + ANCHOR)
    least = ((grams * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: n - LENGTH + 1], least[width - reach : width - reach + n - LENGTH + 1])
    # Strings must lie inside one text.
    row = np.searchsorted(block.bounds, np.arange(n - LENGTH + 1), side="right") - 1
    inside = np.flatnonzero(np.arange(n - LENGTH + 1) + LENGTH <= block.bounds[row + 1])
    if not len(inside):
        return np.zeros(0, STRETCH)
    anchor, row = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64), row[inside]
    opens = np.concatenate([[0], np.flatnonzero((np.diff(anchor) != 0) | (np.diff(row) != 0)) + 1])
    first, last = inside[opens], inside[np.append(opens[1:], len(inside)) - 1]
    out = np.zeros(len(opens), STRETCH)
    out["anchor"] = grams[anchor[opens]]
    out["content"] = block.hashes(sums, first, last + LENGTH)
    out["doc"], out["key"] = doc[row[opens]], key[row[opens]]
    out["start"], out["end"] = first - block.bounds[row[opens]], last + LENGTH - block.bounds[row[opens]]
    return out


def split_repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of equal stretches, sorted by anchor and content, and all later ones."""
    order = np.lexsort((found["start"], found["key"], found["doc"], found["content"], found["anchor"]))
    found = found[order]
    later = np.zeros(len(found), dtype=bool)
    later[1:] = (found["anchor"][1:] == found["anchor"][:-1]) & (found["content"][1:] == found["content"][:-1])
    # A repeated row is the same document: what stands at the same place is no earlier text.
    group = np.maximum.accumulate(np.where(later, 0, np.arange(len(found))))
    same = later & np.all([found[c] == found[c][group] for c in ("doc", "key", "start")], axis=0)
    return found[~later], found[later & ~same]


def _rows(found: np.ndarray, shard: int = -1) -> tuple:
    return (shard, *[np.ascontiguousarray(found[c]).tobytes() for c in STRETCH.names])


_PACKED = "shard int, " + ", ".join(f"{c} binary" for c in STRETCH.names)
_PACKED_NAMES = ["shard", *STRETCH.names]


def deal_stretches(texts: DataFrame, shards: int) -> DataFrame:
    """Packed stretches by shard; shard -1 has those known to repeat earlier text."""

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        first, later = split_repeats(np.concatenate(found))
        shard = (first["anchor"] >> np.uint64(20)) % np.uint64(shards)
        order = np.lexsort((first["start"], first["doc"], shard))  # runs of one document compress well
        first, shard = first[order], shard[order]
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        rows = [_rows(first[a:b], s) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        rows.append(_rows(later))
        types = [pa.int32(), *[pa.binary()] * len(STRETCH.names)]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=_PACKED_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            doc, key = (batch.column(c).to_numpy() for c in ("doc", "key"))
            for block in blocks(batch.column("text")):
                waiting.append(stretches(block, doc[block.rows], key[block.rows]))
                if sum(map(len, waiting)) >= CHUNK:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    return texts.select("doc", "key", "text").mapInArrow(run, _PACKED)


def _unpack(table: pa.Table) -> np.ndarray:
    columns = {c: np.frombuffer(b"".join(table[c].to_pylist()), STRETCH[c]) for c in STRETCH.names}
    out = np.zeros(len(columns["doc"]), STRETCH)
    for name, values in columns.items():
        out[name] = values
    return out


def _span_table(found: np.ndarray, anchor: np.ndarray | None) -> dict[str, pa.Array]:
    spans = {c: pa.array(np.ascontiguousarray(found[c])) for c in ("doc", "key", "start", "end")}
    return spans | {"anchor": pa.nulls(len(found), pa.int64()) if anchor is None else pa.array(anchor.view(np.int64))}


def settle_equal(table: pa.Table) -> pa.Table:
    """Spans to remove (``anchor`` null) and, for anchors with different contents, stretches to compare."""
    found = _unpack(table)
    if table["shard"][0].as_py() < 0:
        return pa.table(_span_table(found, None))
    first, later = split_repeats(found)
    edge = np.flatnonzero(np.concatenate([[True], np.diff(first["anchor"]) != 0, [True]]))
    several = first[np.repeat(np.diff(edge) > 1, np.diff(edge))]
    return pa.concat_tables([pa.table(_span_table(later, None)), pa.table(_span_table(several, np.ascontiguousarray(several["anchor"])))])


def cut_out(rows: DataFrame, shards: int) -> DataFrame:
    """The bytes of each text's stretches in ``spans``, with the shard of their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, spans = row["text"].encode(), row["spans"]
                columns = {
                    "shard": pa.array([(s["anchor"] >> 20) % shards for s in spans], pa.int32()),
                    "doc": pa.array([row["doc"]] * len(spans), pa.int64()),
                    "key": pa.array([row["key"]] * len(spans), pa.int64()),
                    "start": pa.array([s["start"] for s in spans], pa.int32()),
                    "piece": pa.array([text[s["start"] : s["end"]] for s in spans], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.select("doc", "key", "text", "spans").mapInArrow(run, "shard int, doc long, key long, start int, piece binary")


def shared_strings(table: pa.Table) -> pa.Table:
    """Spans of strings that an earlier stretch of the shard holds, by a suffix array of all of them."""
    pieces = table["piece"].to_pylist()
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    text[begin + sizes - 1] = 0  # between pieces stands what no text holds
    suffixes = suffix_array(text)
    shared = common_prefixes(text, suffixes)[suffixes]
    piece = np.searchsorted(begin, suffixes, side="right") - 1
    whole = suffixes + LENGTH < (begin + sizes)[piece]
    group = np.cumsum(shared < LENGTH)
    suffixes, piece, group = suffixes[whole], piece[whole], group[whole]
    doc, key, start = (table[c].to_numpy()[piece] for c in ("doc", "key", "start"))
    start = start + suffixes - begin[piece]
    order = np.lexsort((start, key, doc, group))
    later = order[1:][np.diff(group[order]) == 0]
    doc, key, start = doc[later], key[later], start[later]
    order = np.lexsort((start, key, doc))
    doc, key, start = doc[order], key[order], start[order]
    opens = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(key) != 0) | (np.diff(start) > 1)])[: len(doc)]
    closes = np.append(opens[1:], True)[: len(doc)]
    spans = {"doc": doc[opens], "key": key[opens], "start": start[opens], "end": start[closes] + LENGTH}
    return pa.table({c: pa.array(v, pa.int64() if c in ("doc", "key") else pa.int32()) for c, v in spans.items()})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of bytes that repeat earlier text; ``texts`` comes from ``with_order``."""
    shards = SHARDS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = deal_stretches(texts, shards)
    # Rows of shard -1 need no company; a random group keeps them apart.
    group = F.when(F.col("shard") >= 0, F.col("shard")).otherwise(-1 - F.pmod(F.xxhash64("start"), F.lit(shards)).cast("int"))
    settled = stored(dealt.groupBy(group.alias("group")).applyInArrow(settle_equal, SPANS + ", anchor long"), "equal-stretches")
    compare = settled.where("anchor is not null").groupBy("doc", "key").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("spans"))
    once = texts.join(compare, ["doc", "key"]).dropDuplicates(["doc", "key"])
    found = cut_out(once, shards).groupBy("shard").applyInArrow(shared_strings, SPANS)
    return settled.where("anchor is null").select("doc", "key", "start", "end").unionByName(found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its text as bytes, ``kept`` and the merged ``spans`` removed.

    A null text is empty and loses nothing, like every text under ``LENGTH``
    bytes.  A cut may fall inside a character, so ``kept`` is binary.
    """
    texts = with_order(docs)
    spans = repeated_spans(texts).groupBy("doc", "key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    rows = texts.join(stored(spans, "repeated-spans"), ["doc", "key"], "left").select("doc_id", "text", "found")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, merged, sizes = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                data, spans = text.encode(), []
                for span in found or ():
                    if spans and span["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                edges = [0, *[x for s in spans for x in (s["start"], s["end"])], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append(spans)
                sizes.append(len(data))
            arrays = [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", "n_bytes", "kept", "spans"])

    return rows.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once text that stands earlier in the corpus is gone."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

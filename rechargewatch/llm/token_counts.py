"""How many tokens each text has, without keeping the tokens.

Texts are encoded where they are scanned, in batches that hold about the same
number of bytes, and only lengths leave the Arrow function.  Texts are cut
where the tokenizer would cut them anyway, so their pieces' counts add up
exactly, and what stands between two spaces is encoded once for all its places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.llm.tables import documents, id_and_text

#: Characters after which a text is cut at the next safe boundary.
PIECE_CHARS = 1 << 14
#: Characters given to the tokenizer in one call.
BATCH_CHARS = 1 << 19
#: Bytes of the texts that are split and counted together, but for a longer text.
BATCH_BYTES = 1 << 23
#: Stretches between spaces whose counts a task remembers, and the longest of them in characters.
STRETCHES_KEPT, LONGEST_KEPT = 1 << 18, 64
TOKEN_LIMIT = 512

#: White space before a space.  Any other space starts a new word.
DOUBLED_SPACE = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}] "
SINGLE_SPACE = re.compile(r"(?<=\S) ")

#: Places where byte-level pre-tokenizers always start a new word: before white
#: space that follows a visible ASCII character, and before a full stop or comma
#: that follows a letter.  Neither occurs inside a special token's string.
SAFE_BOUNDARY = re.compile("[!-~](?=[ \n])|[A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[,.、。，])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` characters at safe boundaries only."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size - 1)):
        yield text[start : cut.end()]
        start = cut.end()
    if start < len(text) or not start:
        yield text[start:]


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def lengths(texts: list[str], definition: str) -> np.ndarray:
    """Token counts of ``texts``, encoded in batches of about ``BATCH_CHARS`` characters."""
    tokenizer, counts = _tokenizer(definition), np.zeros(len(texts), dtype=np.int64)
    parts: list[str] = []
    owners: list[int] = []
    waiting = 0

    def flush() -> None:
        found = [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        np.add.at(counts, owners, found)
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text):
            parts.append(piece)
            owners.append(i)
            waiting += len(piece)
            if waiting >= BATCH_CHARS:
                flush()
                waiting = 0
    if parts:
        flush()
    return counts


def stretches(text: pa.Array) -> pa.Array:
    """Lists of what stands between the spaces that start a new word."""
    split, doubled = pc.split_pattern(text, " "), pc.match_substring_regex(text, DOUBLED_SPACE)
    if not doubled.true_count:
        return split
    apart = pa.array(map(SINGLE_SPACE.split, text.filter(doubled).to_pylist()), split.type)
    order = np.argsort(doubled.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([split.filter(pc.invert(doubled)), apart]).take(pa.array(np.argsort(order)))


class StretchCounter:
    """Counts tokens, remembering the counts of short stretches."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        new = list({t for t in texts if t not in self.known})
        found = dict(zip(new, lengths(new, self.definition).tolist()))
        counts = np.array([found[t] if t in found else self.known[t] for t in texts], dtype=np.int64)
        if len(self.known) + len(found) > STRETCHES_KEPT:
            self.known.clear()
        self.known.update((t, n) for t, n in found.items() if len(t) <= LONGEST_KEPT)
        return counts

    def lengths(self, text: pa.Array) -> np.ndarray:
        """The number of tokens of each text (at least one text)."""
        lists = stretches(text)
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]])
        words = lists.flatten().dictionary_encode()
        distinct, at = words.dictionary.to_pylist(), words.indices.to_numpy()
        counts = self.count([" " + w for w in distinct])[at]
        counts[first] = self.count([distinct[i] for i in at[first]])
        return np.add.reduceat(counts, first)


def balanced(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``size`` bytes together."""
    part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row.

    A null text counts as an empty one: no bytes, no tokens.  Repeated rows are
    counted each on their own.  The tokenizer's definition, a file of fixed
    size, is read once and sent to the workers.
    """
    rows = id_and_text(docs, id_col, text_col)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = StretchCounter(definition.value)
        for batch in chain.from_iterable(map(balanced, batches)):
            text = batch.column("text")
            counts = counter.lengths(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), pa.array(counts)], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and whether it passes the context limit."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, data_dir), tokenizer_file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

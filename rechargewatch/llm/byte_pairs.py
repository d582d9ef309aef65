"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one token can stand last in the
prefix's encoding.  Those last tokens are found from left to right: a token
fits after the encoding of what precedes it when the two neighbours stay apart
as BPE merges their joined bytes.  Walking back from the end gives the encoding.
Appending bytes extends the list without touching it, and after an edit only
prefixes near it change: once as many last tokens as the longest token has
bytes agree with the old ones, all later ones do.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.llm.tables import documents, id_and_text

#: Splits a text into the parts that are encoded separately: contractions,
#: runs of letters, digits or other signs with one leading space, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

DOUBLED_SPACE = re.compile(r"\s ")
SINGLE_SPACE = re.compile(r"(?<=\S) ")

#: Entries that a task keeps of encoded parts, and of judged pairs, before it starts anew.
PARTS_KEPT, PAIRS_KEPT = 500_000, 1_500_000
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 text and number per line."""
    with Path(path).open("rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Finds last tokens of prefixes for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._apart: dict[int, bool] = {}
        self._edges: dict[int, tuple[list, list]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that the last merge joins when BPE builds ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """What stands first, and what last, in a token while BPE builds it up.

        Each part comes with the rank of the merge that uses it up.
        """
        found = self._edges.get(token)
        if found is None:
            whole = self.tokens[token]
            found = ([(whole, NEVER)], [(whole, NEVER)])
            if len(whole) > 1:
                for side, half in enumerate(self._halves(whole)):
                    found[side].append((half, token))
                    found[side].extend(self.edges(self.ranks[half])[side][1:])
            self._edges[token] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        They merge when a part at the end of the left one and a part at the
        start of the right one join before either is used up.  Of equal merges
        the leftmost comes first.
        """
        ranks, starts = self.ranks, self.edges(right)[0]
        for a, a_until in self.edges(left)[1]:
            for b, b_until in starts:
                if a + b in ranks and (joined := ranks[a + b]) < a_until and joined <= b_until:
                    return False
        return True

    def last_token(self, data: bytes, last: list[int | None], end: int) -> int:
        """The last token of the encoding of ``data[:end]``; ``last`` remembers it for each prefix."""
        ranks, apart = self.ranks, self._apart
        for start in range(end - self.longest if end > self.longest else 0, end):
            if (part := data[start:end]) in ranks:
                token = ranks[part]
                if not start:
                    break
                before = last[start]
                if before is None:
                    before = self.last_token(data, last, start)
                pair = before << 20 | token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= PAIRS_KEPT:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(before, token)
                if fits:
                    break
        else:
            raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
        last[end] = token
        return token

    def last_tokens(self, data: bytes, known: list[int | None] = ()) -> list[int | None]:
        """Entry i is the last token of the encoding of ``data[:i]``, for every i over 0.

        ``known`` holds the first entries, from data with the same leading bytes.
        """
        last = [*(known or [None]), *[None] * (len(data) + 1 - max(len(known), 1))]
        for end in range(1, len(last)):
            if last[end] is None:
                self.last_token(data, last, end)
        return last

    def edited(self, old: bytes, last: list[int | None], start: int, end: int, new: bytes) -> tuple[bytes, list[int | None]]:
        """The bytes and last tokens after ``old[start:end]`` is replaced by ``new``."""
        data = old[:start] + new + old[end:]
        shift, agreed = len(new) - (end - start), 0
        fresh = last[: start + 1] + [None] * (len(data) - start)
        for at in range(start + 1, len(fresh)):
            token = self.last_token(data, fresh, at)
            agreed = agreed + 1 if at > start + len(new) and token == last[at - shift] else 0
            if agreed >= self.longest:
                return data, fresh[: at + 1] + last[at + 1 - shift :]
        return data, fresh

    def encode(self, data: bytes) -> list[int]:
        """Token ids of ``data``, read from the last tokens backwards.

        Only prefixes that end where a token could end are looked at; long data
        are taken from the left, so that no look-up waits for many others.
        """
        end, ids = len(data), []
        last = self.last_tokens(data) if end > 256 else [None] * (end + 1)
        while end:
            token = last[end]
            ids.append(self.last_token(data, last, end) if token is None else token)
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


class _Parts(dict):
    """Encodings, as 32-bit numbers, of the stretches between spaces seen so far with the text before them."""

    def __init__(self, encoder: PrefixEncoder, split_pattern: str, before: str) -> None:
        super().__init__()
        self.encoder, self.split, self.before = encoder, regex.compile(split_pattern).findall, before

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= PARTS_KEPT:
            self.clear()
        ids, text = [], self.before + stretch
        for part in (text,) if stretch.isascii() and stretch.isalpha() else self.split(text):
            data = part.encode()
            rank = self.encoder.ranks.get(data)
            ids += self.encoder.encode(data) if rank is None else [rank]
        packed = array("i", ids).tobytes()
        if len(stretch) <= 64:
            self[stretch] = packed
        return packed


class TextEncoder:
    """Encodes whole texts, remembering what stands between single spaces.

    A part of the split pattern never reaches over a space that follows
    something visible, so a text without doubled white space falls apart there.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> None:
        self.prefixes = PrefixEncoder(ranks)
        self.first, self.later = (_Parts(self.prefixes, split_pattern, before) for before in ("", " "))

    def packed(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit numbers."""
        if not text:
            return b""
        first, *later = SINGLE_SPACE.split(text) if DOUBLED_SPACE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()


def _in_parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def encode_texts(docs: DataFrame, ranks_file: str, split_pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each row's whole text.

    A null or empty text has no ids.  Repeated rows are encoded each on their
    own.  Ranks, a table of fixed size, are sent to the workers once.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(shared.value, split_pattern).packed  # what it remembers goes with the task
        for batch in chain.from_iterable(map(_in_parts, batches)):
            ids = list(map(encode, batch.column("text").to_pylist()))
            bounds = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=schema.names)

    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    rows = encoded.select("doc_id", "ids")
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        sizes = np.array(list(map(len, tokens)))
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in chain.from_iterable(map(_in_parts, batches)):
            ids = batch.column("ids").fill_null([])
            flat, bounds = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            size = sizes[flat]
            ends = np.concatenate([[0], np.cumsum(size)])
            data = letters[np.repeat(starts[flat] - ends[:-1], size) + np.arange(ends[-1])]
            offsets = pa.py_buffer(ends[bounds].astype(np.int32))
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.names)

    return rows.mapInArrow(run, schema)


def digests(decoded: DataFrame) -> DataFrame:
    """Short proofs of an encoding and its round trip, one row for each text."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    return digests(decode_ids(encode_texts(docs, ranks_file), ranks_file))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encode_and_decode(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

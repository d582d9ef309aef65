"""Finds phrases whose words stand together far more often than by chance.

A phrase can only be frequent if the phrase without its last word is.  So phrases
are counted by length: a trie of the frequent phrases so far goes to all tasks,
every position of every text walks down it at the same time, and where a frequent
phrase ends, the next word makes a candidate.  Tasks count their candidates and deal
them to shards, where the counts are added up.

A trie holds ``TRIE_PHRASES`` phrases at most.  If there are more, several tries are
made and the texts, by then numbers instead of words, are read once for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import LOWER_ASCII, Block, blocks, mix, row_of
from rechargewatch.llm.tables import documents, stored
from rechargewatch.llm.tries import MOST_NUMBERS, Trie

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Most phrases in one trie: about 100 MB on every worker.
TRIE_PHRASES = 1 << 19
#: Most frequent words that go to the workers at once, 16 bytes each.
WORDS = 1 << 22
#: Different words or candidates that a task gathers before it hands them on.
CHUNK = 1 << 20
#: Words whose states a task advances at once.
STRIPE = 1 << 18
#: Groups of candidates for each shuffle partition.
SHARDS = 4

PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_END = PIECE_END | np.isin(np.arange(256), [0x20, 0x09])


def _words(block: Block, lang_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key (of word and language, top bit set), start and end of each word, and whether a piece begins with it."""
    start, end = block.spans(WORD_END)
    row = row_of(np.searchsorted(start, block.bounds))
    keys = mix(block.hashes(block.prefix(lower=True), start, end) ^ lang_keys[block.rows][row]) | np.uint64(1 << 63)
    marks = np.concatenate([[0], np.cumsum(PIECE_END[block.data])])
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (marks[start[1:]] != marks[end[:-1]]) | (np.diff(row) != 0)
    return keys, start, end, opens


def _lang_keys(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(keys, dtype=np.uint64)[coded.indices.to_numpy()]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` in lower case, as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    taken = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LOWER_ASCII[data[taken]])]
    return pa.Array.from_buffers(pa.large_string(), len(start), buffers).cast(pa.string())


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each was first, and its counts' sum."""
    found, first, where = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return found, first, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts, words, langs, held = [], [], [], [], 0

    def flush() -> pa.RecordBatch:
        _, first, total = _summed(keys, counts)
        columns = [pa.concat_arrays(langs).take(first), pa.concat_arrays(words).take(first), pa.array(total)]
        for waiting in (keys, counts, words, langs):
            waiting.clear()
        return pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    for batch in batches:
        lang = batch.column("lang")
        lang_keys = _lang_keys(lang)
        for block in blocks(batch.column("text")):
            key, start, end, _ = _words(block, lang_keys)
            distinct, first, count = np.unique(key, return_index=True, return_counts=True)
            keys.append(distinct)
            counts.append(count)
            words.append(_strings(block.data, start[first], end[first]))
            row = np.searchsorted(block.bounds, start[first], side="right") - 1
            langs.append(lang.take(pa.array(row + block.first)))
            held += len(distinct)
            if held >= CHUNK:
                yield flush()
                held = 0
    if held:
        yield flush()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of a language occurs: ``lang``, ``word``, ``n``."""
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _parts(frame: DataFrame, columns: list[str], limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """The rows of ``frame`` in parts of about half of ``limit``, and whether a part is the last."""
    n_parts = 1 + 2 * frame.count() // limit
    for part in range(n_parts):
        yield frame.where(F.pmod(F.xxhash64(*columns), F.lit(n_parts)) == part).toArrow(), part == n_parts - 1


def number_words(texts: DataFrame, frequent: DataFrame, limit: int = WORDS) -> tuple[DataFrame, DataFrame]:
    """Texts as numbers of frequent words, and the frequent words with their numbers.

    The first has a row for each text, in ``numbers``, 32 bits for each word; 0 stands
    for any other word and before each piece.  With several parts, a word keeps its
    negative 64-bit key until one of them knows it.
    """
    spark, known, done = texts.sparkSession, [], 0
    for rows, last in _parts(frequent, ["lang", "word"], limit):
        words, langs = (rows[c].combine_chunks() for c in ("word", "lang"))
        number = np.arange(done + 1, done + 1 + len(words))
        done += len(words)
        if done >= MOST_NUMBERS:
            raise ValueError(f"more than {MOST_NUMBERS} frequent words; raise the least count")
        table = rows.append_column("number", pa.array(number, pa.int32()))
        known.append(stored(spark.createDataFrame(table), "frequent-words"))
        keys = np.concatenate([np.zeros(0, np.uint64), *(_words(b, _lang_keys(langs))[0] for b in blocks(words))])
        order = np.argsort(keys)
        texts = stored(_look_up(texts, spark.sparkContext.broadcast((keys[order], number[order], last))), "numbered-texts")
    return texts, reduce(DataFrame.union, known)


def _look_up(frame: DataFrame, shared: Broadcast) -> DataFrame:
    """Puts numbers in place of the words, or of the keys, that ``shared`` knows."""

    def numbers(codes: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """One value for each text; text i has ``codes[ends[i]:ends[i + 1]]``."""
        keys, number, last = shared.value
        unknown = np.flatnonzero(codes < 0)
        if len(keys):
            wanted = codes[unknown].view(np.uint64)
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[place] == wanted
            codes[unknown[hit]] = number[place[hit]]
        if last:
            codes = np.maximum(codes, 0).astype(np.int32)
        buffers = [None, pa.py_buffer((ends * codes.itemsize).astype(np.int64)), pa.py_buffer(codes)]
        column = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())
        return pa.RecordBatch.from_arrays([column], names=["numbers"])

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_keys = _lang_keys(batch.column("lang"))
            for block in blocks(batch.column("text")):
                key, start, _, opens = _words(block, lang_keys)
                places = np.arange(len(key)) + np.cumsum(opens)  # a 0 before each piece
                codes = np.zeros(len(key) + int(opens.sum()), dtype=np.int64)
                codes[places] = key.view(np.int64)
                first = np.searchsorted(start, block.bounds)
                yield numbers(codes, np.append(places - 1, len(codes))[first])

    def from_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, ends = _joined(batch.column("numbers"), np.int64)
            yield numbers(codes.copy(), ends)

    return frame.mapInArrow(from_keys if frame.columns == ["numbers"] else from_texts, "numbers binary")


def _joined(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts in a row, and where each text's begin."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] // np.dtype(kind).itemsize
    whole = np.frombuffer(data, dtype=kind, count=ends[-1]) if len(column) and ends[-1] else np.zeros(0, kind)
    return whole[ends[0] :], ends - ends[0]


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all ``values``, then the next ones: the upper ones, mostly 0, take no room once compressed."""
    return values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel().astype(np.int64)


def count_followers(shared: Broadcast, length: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the words that follow the phrases of a trie, all of ``length`` words; a row for each shard."""

    def flush(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        found, _, total = _summed(keys, counts)
        row, number = found >> 24, found & (MOST_NUMBERS - 1)
        shard = (row + number) % shards  # spreads the followers of one phrase, and the phrases before one word
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        parts = [order[i:j] for i, j in zip(cuts, cuts[1:]) if i < j]
        columns = [[_planes(np.diff(row[p], prepend=0)) for p in parts], [_planes(number[p]) for p in parts], [_planes(total[p]) for p in parts]]
        filled = pa.array(np.flatnonzero(np.diff(cuts)), pa.int32())
        return pa.RecordBatch.from_arrays([filled, *[pa.array(c, pa.binary()) for c in columns]], names=["shard", "row", "number", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keys, counts, held = shared.value, [], [], 0
        for batch in batches:
            whole, _ = _joined(batch.column("numbers"), np.int32)
            for begin in range(0, len(whole) - length, STRIPE):
                numbers = whole[begin : begin + STRIPE + length]
                at = np.flatnonzero(numbers[: len(numbers) - length])
                state = np.zeros(len(at), dtype=np.int64)
                for step in range(length):
                    state = trie.advance(state, numbers[at + step])
                    at, state = at[state >= 0], state[state >= 0]
                follower = numbers[at + length]
                keys_here = trie.row[state[follower > 0]].astype(np.int64) << 24 | follower[follower > 0]
                distinct, count = np.unique(keys_here, return_counts=True)
                keys.append(distinct)
                counts.append(count)
                held += len(distinct)
                if held >= CHUNK:
                    yield flush(keys, counts)
                    keys, counts, held = [], [], 0
        if held:
            yield flush(keys, counts)

    return run


def frequent_followers(least: int) -> Callable[[pa.Table], pa.Table]:
    """The candidates of a shard that occur ``least`` times or more."""

    def run(table: pa.Table) -> pa.Table:
        rows, numbers, counts = ([_from_planes(part) for part in table[c].to_pylist()] for c in ("row", "number", "n"))
        found, _, total = _summed([np.cumsum(r) << 24 | number for r, number in zip(rows, numbers)], counts)
        found, total = found[total >= least], total[total >= least]
        return pa.table({"row": (found >> 24).astype(np.int32), "number": (found & (MOST_NUMBERS - 1)).astype(np.int32), "n": total})

    return run


def one_word_longer(numbered: DataFrame, phrases: DataFrame, length: int, words: DataFrame, least: int, limit: int = TRIE_PHRASES) -> DataFrame:
    """The frequent phrases that begin with one of ``phrases``, all of ``length`` words, and have one more."""
    spark, found = numbered.sparkSession, []
    shards = SHARDS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows, _ in _parts(phrases, ["numbers"], limit):
        sequences = rows["numbers"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, length)
        begun = stored(spark.createDataFrame(rows.drop(["n"]).append_column("row", pa.array(np.arange(len(rows)), pa.int32()))), "phrases")
        count = count_followers(spark.sparkContext.broadcast(Trie(sequences)), length, shards)
        followers = numbered.mapInArrow(count, "shard int, row binary, number binary, n binary")
        frequent = followers.groupBy("shard").applyInArrow(frequent_followers(least), "row int, number int, n long")
        named = frequent.join(begun, "row").join(words.select("number", "word"), "number")
        longer = named.select("lang", F.concat("numbers", F.array("number")).alias("numbers"), F.concat_ws(" ", "phrase", "word").alias("phrase"), "n")
        found.append(stored(longer, "phrases"))
    return reduce(DataFrame.union, found)


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of two words or more, by their weakest cut.

    ``phrases`` holds every frequent phrase and word.  One that only occurs inside a
    longer phrase is left out; it is enough to look at those with one word more.
    """
    size = F.size("numbers")
    several = phrases.where(size > 1).withColumnRenamed("n", "a")
    inside = F.explode(F.array(F.slice("numbers", 1, size - 1), F.slice("numbers", 2, size - 1)))
    covered = phrases.where(size > 2).select(inside.alias("numbers"), F.col("n").alias("a")).distinct()
    left = several.join(covered, ["numbers", "a"], "left_anti")
    cut = left.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumns({"first": F.slice("numbers", F.lit(1), F.col("k")), "rest": F.slice("numbers", F.col("k") + 1, size - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select(F.col("numbers").alias(part), F.col("n").alias(name)), part)
    cut = cut.join(totals, "lang")
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in "anlr")
    score = F.call_function("div", a * n * 1000, l * r)
    weakest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, trie_phrases: int = TRIE_PHRASES, words: int = WORDS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n``
    all words of the language; ``score`` is 1000 a n / (l r), rounded down.

    Texts without a language count as ``und``.  Null and empty texts have no words.
    Repeated rows count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    numbered, known = number_words(texts, counts.where(F.col("n") >= least), words)
    levels = [known.select("lang", F.array("number").alias("numbers"), F.col("word").alias("phrase"), "n")]
    for length in range(1, LONGEST):
        levels.append(one_word_longer(numbered, levels[-1], length, known, least, trie_phrases))
    scored = score_phrases(reduce(DataFrame.union, levels), totals)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of the documents, by language."""
    return top_phrases(documents(spark, data_dir))

"""A language model in a log-frequency Bloom filter.

Word and word-pair counts are kept on a logarithmic scale: a count of level q
puts q entries into one Bloom filter, and a reader asks for entry 1, 2, ...
until one is missing.  Its bits are split into segments by the n-gram's hash, so
one task can count the n-grams of a segment and set all their bits.  The number
of segments follows the entries of the corpus.  The filter stays a table: texts are
scored in chunks, each chunk's different n-grams go to the parts of the filter that
know them, and their levels come back to the chunk.  No task holds more than a part.

Errors are one-sided: a false hit makes an n-gram look more frequent.  A pair that
was never seen would do most harm, because there is one for each word that could
come next.  Entries of the first level therefore have more bits the more words
there are, so that few of all possible next words are hit by mistake, and the
probabilities are divided by what those few add.  Higher levels are cheap, and a
level is read as a count that makes up for those read too high.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import Block, blocks, mix
from rechargewatch.llm.tables import documents, id_and_text, id_remainder, stored

#: Bits of the filter at least; a corpus of many n-grams gets more.
FILTER_BITS = 1 << 29
SEGMENT_BITS = 1 << 21
#: Bits of the filter that a task looks n-grams up in at a time, at most.
PART_BITS = 1 << 26
#: One n-gram in so many, by hash, is counted beforehand to tell how large the filter must be.
LISTED_OF = 256
#: Hashes of an entry that are taken and looked up together; entries over the first level have no more.
HASHES = 3
#: Next words that are hit by mistake after any word, at most, on average.
FALSE_HITS = 2.0
#: Levels per doubling of a count, for words and for pairs, and levels at most.
WORD_STEPS, PAIR_STEPS, LEVELS = 4, 2, 256
#: How many sightings of a word the single-word model counts as, when it backs up the pairs.
BACKING = 30.0
ADDED = 0.1
#: Words sent to every worker with their exact counts, at most.
COMMON_WORDS = 1 << 21
#: Tokens counted in one go before their counts are handed on.
CHUNK_TOKENS = 1 << 20
#: Bytes of text whose n-grams are looked up together; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 23
#: The lowest byte of a pair's hash is left out: 56 bits tell pairs apart, and fewer bytes are moved.
PAIR_BYTES, WORD_BYTES = 7, 8

END, START = np.uint64(1), np.uint64(2)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end token, and the bounds of the texts."""
    words, ends = block.words()
    bounds = ends + np.arange(len(ends))
    out = np.full(bounds[-1], END)
    is_word = np.ones(len(out), dtype=bool)
    is_word[bounds[1:] - 1] = False
    out[is_word] = words
    return out, bounds


def pairs(token: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it, and the token before it."""
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[bounds[:-1]] = START
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + token), before


def distinct(ngrams: np.ndarray) -> np.ndarray:
    """The different n-grams in order; sorting is several times faster here than ``np.unique``, which hashes."""
    ordered = np.sort(ngrams)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def level(count: np.ndarray, steps: int) -> np.ndarray:
    """1 for a count of 1, and ``steps`` more for every doubling."""
    return 1 + np.floor(np.log2(count) * steps + 1e-9).astype(np.int64)


def counts_read(numbers: np.ndarray, totals: np.ndarray, too_high: float) -> np.ndarray:
    """The count that each level is read as, from the n-grams of each level and their summed counts.

    ``too_high`` is the chance that an entry is there by mistake.  An n-gram's
    expected reading is then the mean count of its level.
    """
    last = np.maximum.accumulate(np.where(numbers > 0, np.arange(len(numbers)), 0))
    mean = totals[last] / np.maximum(numbers[last], 1)  # an empty level counts as the one below
    counts = (mean - too_high * np.append(mean[1:], mean[-1])) / (1 - too_high)
    counts[0] = 0.0
    return counts


def _entry_bits(ngram: np.ndarray, at_level: int, group: int, segment_bits: int) -> Iterator[np.ndarray]:
    """Positions inside its segment of a group of hashes of an n-gram's entry for one level."""
    entry = mix((ngram >> np.uint64(8)) + np.uint64((at_level + LEVELS * group) * 0x9E3779B97F4A7C15 % (1 << 64)))
    for i in range(HASHES):
        yield (entry >> np.uint64(21 * i)) & np.uint64(segment_bits - 1)


def segment_of(ngram: np.ndarray, segments: int) -> np.ndarray:
    """Segments are ranges of hashes, so n-grams in order are in the order of their segments."""
    return ((ngram >> np.uint64(40)) * np.uint64(segments)) >> np.uint64(24)


def packed(ngrams: np.ndarray, width: int) -> bytes:
    """The ``width`` highest bytes of ordered n-grams as differences, first all highest bytes, which compresses well."""
    steps = np.diff(ngrams >> np.uint64(64 - 8 * width), prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T[::-1].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The n-grams of ``packed``, bytes left out being zero."""
    steps = np.zeros((len(data) // width, 8), dtype=np.uint8)
    steps[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1)[::-1].T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) << np.uint64(64 - 8 * width)


def fill_segment(ngrams: np.ndarray, levels: np.ndarray, bits: np.ndarray, first_groups: int) -> None:
    """Set the bits of every level of each n-gram; the first level has ``first_groups`` groups of hashes."""
    order = np.argsort(-levels, kind="stable")
    ngrams, levels = ngrams[order], levels[order]
    for at_level in range(1, int(levels.max(initial=0)) + 1):
        reach = np.searchsorted(-levels, -at_level, side="right")
        for group in range(first_groups if at_level == 1 else 1):
            for place in _entry_bits(ngrams[:reach], at_level, group, len(bits)):
                bits[place] = True


@dataclass
class LogFrequencyFilter:
    """``table`` has a row for each segment with n-grams; eight bits to a byte, lowest bit first."""

    table: DataFrame | None
    segments: int
    part_segments: int
    segment_bits: int
    highest: int
    first_groups: int

    @property
    def parts(self) -> list[range]:
        """The segments of each part."""
        return [range(i, min(i + self.part_segments, self.segments)) for i in range(0, self.segments, self.part_segments)]

    def part_of(self, ngram: np.ndarray) -> np.ndarray:
        return segment_of(ngram, self.segments).astype(np.int64) // self.part_segments

    def levels(self, ngram: np.ndarray) -> np.ndarray:
        """The level of each of a few n-grams, read segment by segment."""
        segment, found = segment_of(ngram, self.segments), np.zeros(len(ngram), dtype=np.int64)
        for row in self.table.select("segment", "bits").toLocalIterator():
            asked = np.flatnonzero(segment == row.segment)
            found[asked] = self.levels_in(np.frombuffer(row.bits, np.uint8), row.segment, ngram[asked])
        return found

    def levels_in(self, data: np.ndarray, first: int, ngram: np.ndarray) -> np.ndarray:
        """The level of each n-gram, by asking for one entry after the other; ``data`` begins with segment ``first``."""
        base = (segment_of(ngram, self.segments) - np.uint64(first)) * np.uint64(self.segment_bits)
        found, asking = np.zeros(len(ngram), dtype=np.int64), np.arange(len(ngram))
        for at_level in range(1, self.highest + 1):
            for group in range(self.first_groups if at_level == 1 else 1):
                hit = np.ones(len(asking), dtype=bool)
                for place in _entry_bits(ngram[asking], at_level, group, self.segment_bits):
                    bit = base[asking] + place
                    hit &= (data[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                asking = asking[hit]
            found[asking] = at_level
            if not len(asking):
                break
        return found


@dataclass
class LanguageModel:
    """The filter, the corpus totals and the exact counts of common words.

    ``word_counts`` and ``pair_counts`` say which count a level is read as,
    ``false_hits`` how many next words are hit by mistake.
    """

    ngrams: LogFrequencyFilter
    train_tokens: int
    vocabulary: int
    common: np.ndarray
    common_counts: np.ndarray
    word_counts: np.ndarray
    pair_counts: np.ndarray
    false_hits: float

    @property
    def total(self) -> float:
        return self.train_tokens + ADDED * (self.vocabulary + 1)

    def chance(self, together: np.ndarray, context: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of words seen ``seen`` times after words seen ``context`` times, ``together`` times as pairs.

        After any word the probabilities of all words and the end add up to about 1.
        """
        alone = (seen + ADDED) / self.total
        hits = np.where(context > 0, np.minimum(together, context), together)
        return np.minimum((hits + BACKING * alone) / (context + BACKING + self.false_hits), 1.0)

    def common_count(self, word: np.ndarray) -> np.ndarray:
        """The exact count of each common word, -1 for others."""
        if not len(self.common):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.common, word), len(self.common) - 1)
        return np.where(self.common[at] == word, self.common_counts[at], -1)

    def measure(self, block: Block, found: Found) -> list[np.ndarray]:
        """Per text: tokens, tokens known from training, the summed logs of their exact counts, and the score."""
        token, bounds = tokens(block)
        word, back = np.unique(token, return_inverse=True)
        exact, seen = self.common_count(word), np.empty(len(word))
        other = exact < 0
        seen[~other] = exact[~other]
        at = np.searchsorted(found.words, word[other])
        exact[other], seen[other] = found.word_counts[at], self.word_counts[found.word_levels[at]]

        pair, before = pairs(token, bounds)
        context = np.empty(len(token))
        context[1:] = seen[back[:-1]]
        context[bounds[:-1]] = seen[np.searchsorted(word, END)]  # as many texts begin as end
        order, levels = np.argsort(pair), np.empty(len(pair), dtype=np.int64)
        levels[order] = found.pair_levels[np.searchsorted(found.pairs, cut_pairs(pair[order]))]  # much faster in order
        chance = self.chance(self.pair_counts[levels], context, seen[back])
        return [
            np.diff(bounds),
            np.add.reduceat((exact > 0)[back].astype(np.int64), bounds[:-1]),
            np.add.reduceat(np.log10(exact + ADDED)[back], bounds[:-1]),
            np.add.reduceat(np.log10(chance), bounds[:-1]),
        ]


@dataclass
class Found:
    """What the filter's parts know about a chunk's less common words and its pairs, both in order."""

    words: np.ndarray
    word_levels: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_levels: np.ndarray


def cut_pairs(pair: np.ndarray) -> np.ndarray:
    """The pairs' hashes without the byte that ``packed`` leaves out."""
    return pair & ~np.uint64(0xFF)


def filter_entries(texts: DataFrame) -> tuple[int, int, int]:
    """About how many distinct words, distinct n-grams and entries in a filter the texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                token, bounds = tokens(block)
                for ngrams, steps in ((token, WORD_STEPS), (pairs(token, bounds)[0], PAIR_STEPS)):
                    found, count = np.unique(ngrams[ngrams % np.uint64(LISTED_OF) == 0], return_counts=True)
                    columns = [pa.array(found.view(np.int64)), pa.array(np.full(len(found), steps, np.int32)), pa.array(count)]
                    yield pa.RecordBatch.from_arrays(columns, names=["ngram", "steps", "count"])

    listed = texts.select("text").mapInArrow(run, "ngram long, steps int, count long")
    counted = listed.groupBy("ngram", "steps").agg(F.sum("count").alias("count"))
    levels = 1 + F.floor(F.log2("count") * F.col("steps") + 1e-9)
    is_word = F.col("steps") == WORD_STEPS
    return tuple(LISTED_OF * (n or 0) for n in counted.agg(F.count_if(is_word), F.count("*"), F.sum(levels)).first())


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """Packed partial counts of words and pairs, a row for each segment, kind and chunk of a task."""

    def counted(ngrams: list[np.ndarray], is_pair: bool) -> Iterator[tuple]:
        found, count = np.unique(np.concatenate(ngrams), return_counts=True)
        count = count.astype(np.uint32)
        cuts = np.searchsorted(segment_of(found, segments), np.arange(segments + 1, dtype=np.uint64))
        for s, a, b in zip(range(segments), cuts, cuts[1:]):
            if a < b:
                yield s, is_pair, packed(found[a:b], PAIR_BYTES if is_pair else WORD_BYTES), count[a:b].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple[list, list] = ([], [])

        def flush() -> pa.RecordBatch:
            rows = [row for kind in (0, 1) for row in counted(waiting[kind], bool(kind))]
            for kind in waiting:
                kind.clear()
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, names=["segment", "is_pair", "ngrams", "counts"])

        for batch in batches:
            for block in blocks(batch.column("text")):
                token, bounds = tokens(block)
                waiting[0].append(token)
                waiting[1].append(cut_pairs(pairs(token, bounds)[0]))
                if sum(map(len, waiting[0])) >= CHUNK_TOKENS:
                    yield flush()
        if waiting[0]:
            yield flush()

    return texts.select("text").mapInArrow(run, "segment int, is_pair boolean, ngrams binary, counts binary")


def _segment_builder(segment_bits: int, first_groups: int):
    def merged(table: pa.Table, is_pair: bool) -> tuple[np.ndarray, np.ndarray]:
        part = table.filter(pc.equal(table["is_pair"], is_pair))
        width = PAIR_BYTES if is_pair else WORD_BYTES
        ngram = np.concatenate([np.zeros(0, np.uint64), *[unpacked(x, width) for x in part["ngrams"].to_pylist()]])
        count = np.frombuffer(b"".join(part["counts"].to_pylist()), np.uint32)
        found, back = np.unique(ngram, return_inverse=True)
        return found, np.bincount(back, weights=count, minlength=len(found)).astype(np.int64)

    def build(table: pa.Table) -> pa.Table:
        bits, numbers, totals = np.zeros(segment_bits, dtype=bool), [], []
        for is_pair, steps in ((False, WORD_STEPS), (True, PAIR_STEPS)):
            ngram, count = merged(table, is_pair)
            levels = level(count, steps)
            fill_segment(ngram, levels, bits, first_groups)
            numbers.append(np.bincount(levels, minlength=LEVELS))
            totals.append(np.bincount(levels, weights=count, minlength=LEVELS).astype(np.int64))
            if not is_pair:
                words, counts = ngram, count
        values = [table["segment"][0].as_py(), np.packbits(bits, bitorder="little").tobytes(), bits.mean(), np.concatenate(numbers), np.concatenate(totals), words.view(np.int64), counts]
        names = ["segment", "bits", "filled", "numbers", "totals", "words", "counts"]
        types = [pa.int32(), pa.binary(), pa.float64(), *[pa.list_(pa.int64())] * 4]
        return pa.table({n: pa.array([v], t) for n, v, t in zip(names, values, types)})

    return build


def _level_summary(filled: DataFrame, segments: int, first_groups: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The n-grams of each kind and level, their summed counts, and two chances of an entry there by mistake.

    The chances are those of an entry of a higher level and of the first.
    """
    levels = filled.select(F.posexplode(F.arrays_zip("numbers", "totals")).alias("level", "of")).groupBy("level")
    numbers, totals = np.zeros((2, LEVELS)), np.zeros((2, LEVELS))
    for row in levels.agg(F.sum("of.numbers").alias("n"), F.sum("of.totals").alias("total")).collect():  # a row for each level
        numbers[divmod(row.level, LEVELS)], totals[divmod(row.level, LEVELS)] = row.n, row.total
    chances = [F.sum(F.pow("filled", F.lit(HASHES * groups))) / segments for groups in (1, first_groups)]
    return numbers, totals, [chance or 0.0 for chance in filled.agg(*chances).first()]


def train(
    texts: DataFrame,
    filter_bits: int = FILTER_BITS,
    segment_bits: int = SEGMENT_BITS,
    common_words: int = COMMON_WORDS,
    part_bits: int = PART_BITS,
) -> tuple[LanguageModel, DataFrame]:
    """The model of ``texts`` and the table of its filter's segments, with the exact counts of their words.

    The filter has as many bits as leave half of them unset, and ``filter_bits``
    at least; n-grams are looked up in parts of ``part_bits``.

    Common words are those seen at least 2**k times, with the smallest k that
    leaves no more than ``common_words`` of them.
    """
    n_words, n_ngrams, n_entries = filter_entries(texts)
    n_words = max(n_words, LISTED_OF**2)  # the listed ones are too few to tell smaller numbers
    first_groups = int(np.ceil(np.log2(n_words / FALSE_HITS) / HASHES))
    bits_set = HASHES * (first_groups * n_ngrams + n_entries - n_ngrams)
    segments = max(filter_bits // segment_bits, int(np.ceil(bits_set / np.log(2) / segment_bits)), 1)
    schema = "segment int, bits binary, filled double, numbers array<bigint>, totals array<bigint>, words array<bigint>, counts array<bigint>"
    filled = stored(count_ngrams(texts, segments).groupBy("segment").applyInArrow(_segment_builder(segment_bits, first_groups), schema), "ngram-filter")
    words = filled.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    # One row for each power of two.
    powers = words.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("n"), F.sum("count").alias("tokens")).collect()
    reach, least = 0, 0
    for row in sorted(powers, key=lambda r: -r.power):
        reach += row.n
        if reach > common_words:
            least = row.power + 1
            break
    common = words.where(F.col("count") >= 1 << least).toArrow()  # common_words rows at most
    word, count = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(word)
    numbers, totals, (too_high, unseen) = _level_summary(filled, segments, first_groups)
    part_segments = min(max(part_bits // segment_bits, 1), segments)
    ngrams = LogFrequencyFilter(filled, segments, part_segments, segment_bits, int(np.nonzero(numbers)[1].max(initial=0)), first_groups)
    read_as = [counts_read(n, t, too_high) for n, t in zip(numbers, totals)]
    vocabulary = sum(r.n for r in powers)
    model = LanguageModel(ngrams, sum(r.tokens for r in powers), vocabulary, word[order], count[order], *read_as, unseen * vocabulary)
    return model, filled


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """A task's rows in runs of about ``CHUNK_BYTES`` of text, numbered across all tasks."""
    number, waiting, size = TaskContext.get().partitionId() << 33, [], 0
    for batch in batches:
        for block in blocks(batch.column("text")):
            if waiting and size + len(block.data) > CHUNK_BYTES:
                yield number, pa.Table.from_batches(waiting)
                number, waiting, size = number + 1, [], 0
            waiting.append(batch.slice(block.first, len(block)))
            size += len(block.data)
    if waiting:
        yield number, pa.Table.from_batches(waiting)


def _blocks_of(chunk: pa.Table) -> Iterator[tuple[pa.Array, Block]]:
    for batch in chunk.to_batches():
        for block in blocks(batch.column("text")):
            yield batch.column("doc_id").slice(block.first, len(block)), block


def asked_of(chunk: pa.Table, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The different words of a chunk that aren't common, and its different pairs, in order."""
    words, both = [], []
    for _, block in _blocks_of(chunk):
        token, bounds = tokens(block)
        words.append(distinct(token))
        both.append(distinct(cut_pairs(pairs(token, bounds)[0])))
    word = distinct(np.concatenate(words))
    return word[model.common_count(word) < 0], distinct(np.concatenate(both))


def _look_up(ngrams: LogFrequencyFilter):
    """Answers the chunks' questions to one part of the filter."""

    def run(asked: pa.Table, segments: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({n: pa.array([], t) for n, t in ANSWER.items()})
        part, size = asked["part"][0].as_py(), ngrams.segment_bits // 8
        first = part * ngrams.part_segments
        data = np.zeros(ngrams.part_segments * size, dtype=np.uint8)
        for segment, bits in zip(segments["segment"], segments["bits"]):
            at = (segment.as_py() - first) * size
            data[at : at + size] = np.frombuffer(bits.as_buffer(), np.uint8)
        known, counts = (pc.list_flatten(segments[c]).to_numpy() for c in ("words", "counts"))
        known = known.view(np.uint64)
        order = np.argsort(known)
        known, counts = np.append(known[order], np.uint64(0)), np.append(counts[order], 0)
        answers = []
        for words, both in zip(asked["words"], asked["pairs"]):
            word, pair = unpacked(words.as_py(), WORD_BYTES), unpacked(both.as_py(), PAIR_BYTES)
            at = np.searchsorted(known[:-1], word)
            exact = np.where(known[at] == word, counts[at], 0)
            levels = [ngrams.levels_in(data, first, x).astype(np.uint8).tobytes() for x in (word, pair)]
            answers.append((*levels, exact.astype(np.int64).tobytes()))
        columns = [asked["chunk"], asked["part"], *[pa.array(x, pa.binary()) for x in zip(*answers)]]
        return pa.table(columns, names=list(ANSWER))

    return run


ANSWER = {"chunk": pa.int64(), "part": pa.int32(), "word_levels": pa.binary(), "pair_levels": pa.binary(), "word_counts": pa.binary()}


def score_texts(docs: DataFrame, model: LanguageModel, segments: DataFrame) -> DataFrame:
    """Every row's ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of a plain model of single words with exact counts.  ``docs`` is read twice,
    for its n-grams and for its texts, and has to come in the same order, as files
    do; an error tells if it doesn't.  A null or empty text is one end token.
    """
    rows, ngrams = id_and_text(docs), replace(model.ngrams, table=None)
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, ngrams=ngrams))
    n_parts = len(ngrams.parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in chunks(batches):
            asked = asked_of(chunk, shared.value)
            cuts = [np.searchsorted(ngrams.part_of(x), np.arange(n_parts + 1)) for x in asked]
            cells = [
                pa.array([packed(x[a:b], width) for a, b in zip(cut, cut[1:])], pa.binary())
                for x, cut, width in zip(asked, cuts, (WORD_BYTES, PAIR_BYTES))
            ]
            columns = [pa.array(np.full(n_parts, number)), pa.array(np.arange(n_parts, dtype=np.int32)), *cells]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "part", "words", "pairs"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in chunks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(chunk)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["chunk", "texts"])

    fields = {"n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "score": pa.float64()}
    id_type = rows.schema["doc_id"].dataType

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = pa.ipc.open_stream(texts["texts"][0].as_buffer()).read_all() if len(texts) else None
        answers = answers.sort_by("part")
        joined = {n: b"".join(answers[n].to_pylist()) for n in list(ANSWER)[2:]}
        levels = [np.frombuffer(joined[n], np.uint8) for n in ("word_levels", "pair_levels")]
        asked = asked_of(chunk, shared.value) if chunk is not None else None
        if asked is None or [len(x) for x in asked] != [len(x) for x in levels]:
            raise ValueError("the documents came in another order when they were read again")
        found = Found(asked[0], levels[0], np.frombuffer(joined["word_counts"], np.int64), asked[1], levels[1])
        tables = []
        for doc_id, block in _blocks_of(chunk):
            measures = [pa.array(x, t) for x, t in zip(shared.value.measure(block, found), fields.values())]
            tables.append(pa.table([doc_id, *measures], names=["doc_id", *fields]))
        return pa.concat_tables(tables)

    asked = rows.mapInArrow(ask, "chunk long, part int, words binary, pairs binary")
    by_part = segments.select(F.floor(F.col("segment") / ngrams.part_segments).cast("int").alias("part"), "segment", "bits", "words", "counts")
    answer = "chunk long, part int, word_levels binary, pair_levels binary, word_counts binary"
    answers = asked.groupBy("part").cogroup(by_part.groupBy("part")).applyInArrow(_look_up(ngrams), answer)
    texts = rows.mapInArrow(keep, "chunk long, texts binary")
    schema = f"doc_id {id_type.simpleString()}, n_tokens long, n_known long, logs double, score double"
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(max(model.total, ADDED)))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    model, segments = train(id_and_text(docs.where(~held_out)))
    return score_texts(docs, model, segments).withColumn("held_out", held_out)

"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured on its own.  A host's share of failing documents
says more than one document can, but a host with few documents says little,
so its rate is shrunk towards the rate of all hosts by a beta prior fitted to
the hosts themselves.  A host whose shrunk rate passes ``host_limit`` loses
all its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import WHITE_SPACE, Block, mix, row_of
from rechargewatch.llm.tables import documents, free_name, measured, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected when more than this share of its documents fails, after shrinking.
HOST_LIMIT = 0.75

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def count_block(block: Block) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text of a block."""
    words, ends = block.words(lower=False)
    n_rows = len(block)
    word_row = row_of(ends)
    code_points = ((block.data & 0xC0) != 0x80) & ~WHITE_SPACE[block.data]
    return [
        np.diff(ends),
        block.per_row(code_points),
        block.per_row(SYMBOLS[block.data]),
        _repeated_lines(block, n_rows),
        np.bincount(word_row[_in_repeated_window(words, word_row)], minlength=n_rows),
    ]


def _in_repeated_window(words: np.ndarray, word_row: np.ndarray) -> np.ndarray:
    """Flags the words inside a 3-word window that its own text holds twice or more."""
    covered = np.zeros(len(words), dtype=bool)
    if len(words) < 3:
        return covered
    row = word_row[:-2].astype(np.uint64)
    key = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + mix(words[2:] + row)))
    whole = np.flatnonzero(word_row[:-2] == word_row[2:])
    order = whole[np.argsort(key[whole], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    for shift in range(3):
        covered[repeated + shift] = True
    return covered


def _repeated_lines(block: Block, n_rows: int) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the same text."""
    line_feed = np.arange(256) == 0x0A
    start, end = block.spans(line_feed)
    letters = np.concatenate([[0], np.cumsum(~WHITE_SPACE[block.data])])
    worded = letters[end] > letters[start]
    start, end = start[worded], end[worded]
    row = np.searchsorted(block.bounds, start, side="right") - 1
    key = mix(block.hashes(block.prefix(lower=False), start, end) + mix(row.astype(np.uint64)))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(row, minlength=n_rows) - np.bincount(row[first], minlength=n_rows)


def failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a document is too short or mostly made of repeated phrases."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def judge_hosts(measures: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Per host: ``n_docs``, ``n_failed``, ``fail_rate`` (shrunk) and ``host_rejected``.

    ``measures`` has ``host`` and ``base_failed``.  The prior is fitted by
    moments: the mean of all documents' failures, and a weight such that the
    beta distribution spreads as much as the hosts' rates do beyond chance.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = stored(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).first()  # one row of sums
    mean, weight = 0.5, 1.0
    if total.docs:
        mean = min(max(total.failed / total.docs, 1e-6), 1 - 1e-6)
        chance = mean * (1 - mean) * total.hosts / total.docs
        spread = total.squares / total.docs - mean * mean - chance
        weight = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1000.0)
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("fail_rate", shrunk).withColumn("host_rejected", F.col("fail_rate") > host_limit)


def score_documents(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's counts, ``base_failed``, its host's verdict and ``kept``.

    One row for each input row, repeated rows included.  A null text has no
    words and fails; documents without a host form one host of their own.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).alias("text"))
    counts = measured(rows, count_block, COUNTS, keep=["doc_id", "host"])
    counts = stored(counts.withColumn("base_failed", failed(F.col("n_words"), F.col("n_repeat_words"))), "quality-counts")
    hosts = judge_hosts(counts).select("host", "fail_rate", "host_rejected")
    return counts.join(hosts, "host", "left").withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))


def keep_good_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Texts are measured once for the hosts and once for the rows, which costs
    less than moving every text to join it with its verdict.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    rows = docs.select(host.alias("host"), F.col(text_col).alias("text"))
    bad = failed(F.col("n_words"), F.col("n_repeat_words"))
    hosts = judge_hosts(measured(rows, count_block, COUNTS, keep=["host"]).select("host", bad.alias("base_failed")))
    rejected = stored(hosts.where("host_rejected").select(F.col("host").alias("rejected host")), "rejected-hosts")
    flag = free_name(docs, "rule_failed")

    def flag_block(block: Block) -> list[np.ndarray]:
        counts = count_block(block)
        return [(counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])]

    passed = measured(docs, flag_block, f"`{flag}` boolean", keep=docs.columns, text_col=text_col).where(~F.col(flag))
    return passed.join(rejected, host == F.col("rejected host"), "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, host verdict and the decision on every document."""
    return score_documents(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "fail_rate"
    )

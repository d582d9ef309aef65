"""Rows that the text operators must survive, made up for the tests."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    twice = "a line that stands twice\n"
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "One two three\x0bfour",
        "# & <b>% $x |",
        twice * 3 + " \n \nother\n" + twice,
        "again and again and again and again",
        prose(1, 80),
        prose(1, 80),
        prose(2, 700),
        "x" * 30_000,
        "emoji 😀 and 'quotes' don't  <|endoftext|>   end",
        "日本語の文章です。" * 50,
        "A" * 7 + " " + "1234567890" * 20,
        prose(3, 30_000),
    ]
    return [*enumerate(texts), (20, texts[8]), (20, texts[8]), (None, "a row without an id")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a documents table, with columns named like those that operators add."""
    from pyspark.sql import functions as F

    rows = [(i, t, None if n % 3 else "en", None if n % 4 == 0 else f"src{n % 2}", None) for n, (i, t) in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clashing = ["host", "shard", "n_tokens", "n_words", "score", "word", "ids", "kept", "rule_failed", "start", "pos", "item_id", "component_id"]
    return docs.withColumns({name: F.lit(7) for name in clashing})


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

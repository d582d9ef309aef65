import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rechargewatch.llm.token_counts import StretchCounter, count_tokens, pieces


def test_counts_match_one_text_at_a_time(odd_docs, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = count_tokens(odd_docs, path).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in rows) == sorted(
        (str(i), len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in odd_texts
    )
    assert count_tokens(odd_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_cuts_never_change_a_count(seed, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rng = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "'s", ",", ".", "é", "日本", "12", "<|endoftext|>", "\t", " ", "don't", "ab", "😀", "\x1f"]
    text = "".join(rng.choices(parts, k=400))
    cut = list(pieces(text, 10))
    assert "".join(cut) == text and len(cut) > 5
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False))
    assert sum(map(count, cut)) == count(text)


@pytest.mark.parametrize("seed", range(30))
def test_counts_by_stretch_are_those_of_whole_texts(seed, tokenizer_dir):
    definition = open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8").read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(seed)
    parts = ["the", " ", " ", " ", "\n", "'s", ".", "é", "日本", "12", "<|endoftext|>", "\t", "\xa0", "\u3000", "\x85", "\x1f", "😀"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(40))]
    found = StretchCounter(definition).lengths(pa.array(texts))
    assert found.tolist() == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]

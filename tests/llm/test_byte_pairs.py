import hashlib
import os
import random

import pytest
import tiktoken

import corpus_pipeline
from rechargewatch.llm import byte_pairs as b


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks_file):
    return tiktoken.Encoding("plain", pat_str=b.SPLIT_PATTERN, mergeable_ranks=b.read_ranks(ranks_file), special_tokens={})


def test_digests_match_another_encoder(odd_docs, odd_texts, ranks_file, plain):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for i, text in odd_texts:
        ids = plain.encode_ordinary(text or "")
        expected.append((str(i), len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    rows = b.encode_and_decode(odd_docs, ranks_file).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == sorted(expected)
    assert b.encode_and_decode(odd_docs.limit(0), ranks_file).count() == 0


def test_random_texts_appends_and_edits(ranks_file, plain):
    encoder = b.TextEncoder(b.read_ranks(ranks_file))
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(["a", "aa", "th", "e", " ", "  ", "\n", "'s", "é", "日", "1", ",", "\t", "ing", " "], k=60))
        assert encoder.encode(text) == plain.encode_ordinary(text)
        data, new = text.encode(), b"xyz the"[: rng.randrange(7)]
        prefixes = encoder.prefixes
        last = prefixes.last_tokens(data)
        assert prefixes.last_tokens(data + new, last) == prefixes.last_tokens(data + new)
        start = rng.randrange(len(data))
        end = start + rng.randrange(len(data) - start)
        edited, fresh = prefixes.edited(data, last, start, end, new)
        assert edited == data[:start] + new + data[end:] and fresh == prefixes.last_tokens(edited)


def test_last_pipeline_stage_decodes_what_it_encodes(spark, odd_docs, odd_texts, tokenizer_dir):
    rows = corpus_pipeline.encode(spark, odd_docs, "").collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in rows) == sorted((str(i), (t or "").encode()) for i, t in odd_texts)


def test_last_pipeline_stage_needs_one_python_worker_a_task(spark, odd_docs, tokenizer_dir):
    plan = corpus_pipeline.encode(spark, odd_docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1

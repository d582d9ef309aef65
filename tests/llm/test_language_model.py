import math
import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from texts import prose

from rechargewatch.llm import language_model as m
from rechargewatch.llm.tables import id_and_text


def tokens(text):
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]


@pytest.mark.parametrize("common", [1 << 20, 8])
def test_base_scores_are_exact(odd_docs, odd_texts, common):
    train = [t for i, t in odd_texts if i is not None and i % 2]
    counts = Counter(w for t in train for w in tokens(t))
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))
    model, others = m.train(id_and_text(odd_docs.where("doc_id % 2 = 1")), 1 << 20, 1 << 16, common)
    rows = m.score_texts(odd_docs, model, others).collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows)
    assert got == sorted((str(i), len(tokens(t)), sum(w in counts for w in tokens(t)), round(base(t), 3)) for i, t in odd_texts)
    assert {r.train_tokens for r in rows} == {total}
    assert all(r.score < 0 for r in rows)


def test_word_order_improves_held_out_scores(spark):
    lines = ["the small cat sat on the old mat", "a large dog ran over the green hill", "no bird sang in the cold rain"]
    docs = spark.createDataFrame([(i, " ".join(lines[(i + k) % 3] for k in range(9))) for i in range(60)], "doc_id long, text string")
    model, others = m.train(id_and_text(docs.where("doc_id < 50")), 1 << 20, 1 << 16)
    for r in m.score_texts(docs.where("doc_id >= 50"), model, others).collect():
        assert r.score > 0.6 * r.base_score


def test_nothing_to_learn_from(spark, odd_docs, odd_texts):
    model, others = m.train(id_and_text(odd_docs.limit(0)), 1 << 20, 1 << 16)
    assert m.score_texts(odd_docs, model, others).count() == len(odd_texts)
    assert m.score_texts(odd_docs.limit(0), model, others).count() == 0


def test_filter_grows_with_the_corpus(spark):
    docs = spark.createDataFrame([(i, prose(i, 20_000)) for i in range(40)], "doc_id long, text string")
    model, _ = m.train(id_and_text(docs), 1 << 12, 1 << 12)
    unseen = np.random.default_rng(5).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    assert (model.ngrams.levels(unseen) > 0).mean() < 0.05


def test_filter_in_parts_gives_the_same_scores(spark, odd_docs, odd_texts):
    train = id_and_text(odd_docs.where("doc_id % 2 = 1"))
    scores = []
    for part_bits, n_parts in ((1 << 20, 1), (3 << 16, 6)):
        model, others = m.train(train, 1 << 20, 1 << 16, 8, part_bits)
        assert len(model.ngrams.parts) == n_parts
        rows = m.score_texts(odd_docs, model, others).collect()
        scores.append(sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows))
    assert scores[0] == scores[1]
    assert len(scores[0]) == len(odd_texts)


def test_the_filter_stays_out_of_broadcasts(spark, odd_docs, monkeypatch):
    """What the driver sends to every worker doesn't grow with the filter, here one of 2 MB."""
    sizes, broadcast = [], type(spark.sparkContext).broadcast

    def measured(context, value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(context, value)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", measured)
    model, segments = m.train(id_and_text(odd_docs), 1 << 24, 1 << 16, 8, 1 << 20)
    assert m.score_texts(odd_docs, model, segments).count() == odd_docs.count()
    assert sizes and sum(sizes) < 100_000


def test_packed_ngrams_come_back():
    ngrams = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype=np.uint64))
    assert (m.unpacked(m.packed(ngrams, 8), 8) == ngrams).all()
    assert (m.unpacked(m.packed(ngrams, 7), 7) == m.cut_pairs(ngrams)).all()
    assert len(m.unpacked(m.packed(ngrams[:0], 7), 7)) == 0


def test_next_words_add_up_to_one(spark):
    """After a frequent, a rare and an unseen word, over a vocabulary of more than 100,000 words."""
    rng = np.random.default_rng(3)
    ranks = np.minimum(rng.zipf(1.15, 1_500_000), 200_000 + rng.integers(0, 200_000, 1_500_000))
    docs = spark.createDataFrame([(i, " ".join(f"w{r}" for r in part)) for i, part in enumerate(np.split(ranks, 300))], "doc_id long, text string")
    model, _ = m.train(id_and_text(docs), 1 << 12, 1 << 16)
    assert model.vocabulary > 100_000 and len(model.common) == model.vocabulary
    counts = Counter(ranks.tolist())
    chosen = [1, 3, next(r for r, n in counts.items() if n == 80), next(r for r, n in counts.items() if n == 1), -1]
    for rank in chosen:
        block = next(m.blocks(pa.array([f"w{rank}"])))
        before = m.tokens(block)[0][:1]
        pair = m.mix(before * np.uint64(0xD6E8FEB86659FD93) + model.common)
        together = model.pair_counts[model.ngrams.levels(pair)]
        total = model.chance(together, np.full(len(pair), float(counts[rank])), model.common_counts).sum()
        assert 0.95 < total < 1.05, (rank, total)

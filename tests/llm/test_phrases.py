import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from texts import prose

from rechargewatch.llm.phrases import count_followers, frequent_followers, top_phrases
from rechargewatch.llm.tries import Trie


def brute(rows, least, top):
    """The same report by counting every phrase of up to five words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    report = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(a <= f[q] and any(q[i : i + len(p)] == p for i in range(len(q))) for q in f if len(q) > len(p) and f[q] >= least):
                continue
            cuts = ((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        report += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(report)


def check(docs, rows, least, **options):
    found = sorted(map(tuple, top_phrases(docs, least, **options).collect()))
    assert found == brute(rows, least, options["top"])
    return found


@pytest.mark.parametrize("limits", [{}, {"trie_phrases": 300, "words": 200}])
def test_reports_match_plain_counts(spark, limits):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "de", "und", None]), prose(i, rng.randrange(200))) for i in range(60)]
    rows += [("en", "New York City, new york city! NEW YORK\tcity hall")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert len(check(docs, rows, 6, top=50, **limits)) > 60


def test_odd_rows(odd_docs, odd_texts):
    langs = {(r.doc_id, r.text): r.lang for r in odd_docs.collect()}
    rows = [(langs[row], row[1]) for row in odd_texts]
    assert check(odd_docs, rows, 3, top=20)
    assert top_phrases(odd_docs.limit(0)).count() == 0


def test_a_trie_knows_its_sequences_only():
    rng = np.random.default_rng(3)
    numbers = np.unique(np.concatenate([rng.integers(1, 1 << 24, (3000, 3)), rng.integers(1, 12, (900, 3)), [[5, i, 1] for i in range(1, 3000)]]), axis=0)
    trie = Trie(numbers[::2])
    state = np.zeros(len(numbers), dtype=np.int64)
    for step in range(3):
        state = trie.advance(state, numbers[:, step])
    assert (trie.row[state[::2]] == np.arange(len(numbers[::2]))).all()
    assert (state[1::2] == -1).all()
    assert len(Trie(np.zeros((0, 2), dtype=np.int64)).row)


def test_candidates_take_few_bytes():
    numbers = (np.random.default_rng(4).pareto(0.5, 200_000) % 50_000 + 1).astype(np.int32)
    batch = pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()]})
    handed_on = pa.Table.from_batches(count_followers(SimpleNamespace(value=Trie(np.arange(1, 50_001)[:, None])), 1, 8)(iter([batch])))
    assert len(handed_on) == 8
    pairs = Counter(zip((numbers[:-1] - 1).tolist(), numbers[1:].tolist()))
    packed = sum(len(pa.compress(part, "lz4", asbytes=True)) for name in ("row", "number", "n") for part in handed_on[name].to_pylist())
    assert packed < 6 * len(pairs)
    shards = [frequent_followers(3)(pa.concat_tables([handed_on.slice(i, 1)] * 2)).to_pylist() for i in range(8)]
    assert {(r["row"], r["number"]): r["n"] for shard in shards for r in shard} == {pair: 2 * n for pair, n in pairs.items() if 2 * n >= 3}

import hashlib
import random

import numpy as np
import pytest
from texts import prose

from rechargewatch.llm.repeated_text import remove_repeats
from rechargewatch.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_prefixes(seed):
    rng = random.Random(seed)
    text = [rng.randrange(rng.choice([1, 2, 5, 250])) for _ in range(rng.randrange(1, 300))]
    text = text + text[: len(text) // 2]
    order = sorted(range(len(text)), key=lambda i: text[i:])
    array = np.array(text)
    assert suffix_array(array).tolist() == order
    shared = common_prefixes(array, np.array(order))
    for a, b in zip(order, order[1:]):
        n = 0
        while b + n < len(text) and a + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        assert shared[b] == n


def brute(rows):
    """Kept bytes per document, by looking up every 100-byte string."""
    first, docs = {}, sorted({(-(1 << 63) if i is None else i, t or "") for i, t in rows})
    for i, t in docs:
        data = t.encode()
        for s in range(len(data) - 99):
            first.setdefault(data[s : s + 100], (i, t, s))
    out = {}
    for i, t in docs:
        data = t.encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if first[data[s : s + 100]] != (i, t, s):
                gone[s : s + 100] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone]) if data else b""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)
        out[i, t] = hashlib.sha256(kept).hexdigest(), len(edges)
    return out


def rows_with_copies():
    rng = random.Random(5)
    base = [prose(i, 150) for i in range(6)]
    rows = []
    for i in range(60):
        text = rng.choice(base)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["x", "", "new words", "é"]) + text[at + rng.randrange(30) :]
        if rng.random() < 0.5:
            at = rng.randrange(400)
            text += " " + base[0][at : at + rng.choice([98, 99, 100, 101, 250])] + " tail"
        rows.append((i, text))
    return rows


def check(frame, rows):
    expected = brute(rows)
    got = sorted((hashlib.sha256(r.kept).hexdigest(), len(r.spans)) for r in frame.collect())
    assert got == sorted(expected[-(1 << 63) if i is None else i, t or ""] for i, t in rows)


def test_near_copies_match_a_plain_search(spark):
    rows = rows_with_copies()
    check(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)), rows)


def test_odd_rows(odd_docs, odd_texts):
    unique = [(i, t) for i, t in odd_texts if i != 20]
    check(remove_repeats(odd_docs.where("doc_id is null or doc_id <> 20")), unique)
    assert remove_repeats(odd_docs).count() == len(odd_texts)
    assert remove_repeats(odd_docs.limit(0)).count() == 0

import random
import re

import numpy as np
import pytest
from texts import prose

from rechargewatch.llm.blocks import blocks
from rechargewatch.llm.near_copies import HASHES, group_near_copies, grow_stars, shingle_sets, signatures


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def brute(rows):
    """Groups by comparing every pair of documents."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted((str(i), len(s), str(least.get(g)), least.get(g) in (None, i)) for (i, _), s, g in zip(rows, sets, group))


def check(frame, rows):
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in frame.collect()) == brute(rows)


@pytest.mark.parametrize("seed", range(2))
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    base = [prose(10 * seed + i, n) for i, n in enumerate((30, 80, 150, 150, 400))]
    rows = []
    for i in range(220):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randrange(0, 1 + len(words) // 20)):
            words[rng.randrange(len(words))] = rng.choice(["the", f"new{rng.randrange(40)}", "x y"])
        rows.append((i, " ".join(words[rng.randrange(3) :])))
    rows += [(1000 + i, base[4] + f" page {i} " + prose(500 + i, 90)) for i in range(30)]  # one template, too little in common
    check(group_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)), rows)


def test_odd_rows(odd_docs, odd_texts):
    check(group_near_copies(odd_docs), odd_texts)
    assert group_near_copies(odd_docs.limit(0)).count() == 0


def test_signatures_are_the_least_values_of_each_set():
    import pyarrow as pa

    block = next(blocks(pa.array(["", prose(1, 9000), "two words", "  ", prose(2, 30_000), prose(3, 5), ""])))
    found, bounds = shingle_sets(block)
    whole = signatures(found, bounds)
    for i in range(len(block)):
        alone = signatures(found[bounds[i] : bounds[i + 1]], np.array([0, bounds[i + 1] - bounds[i]]))
        assert (whole[i] == alone[0]).all() and whole.shape[1] == HASHES


def test_stars_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (59, 5)]
    found = {r.node: r.root for r in grow_stars(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in [7, *range(20, 60), 5]} == {5}
    assert grow_stars(spark.createDataFrame([], "a long, b long")).count() == 0

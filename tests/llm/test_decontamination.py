import re

from texts import prose

from rechargewatch.llm import decontamination as d


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute(docs, items):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            n = min(10, len(p))
            for a in range(len(p) - n + 1 if n else 0):
                for s in range(len(w) - n + 1):
                    if w[s] == p[a] and w[s : s + n] == p[a : a + n]:
                        hit |= set(range(s, s + n))
                        found.add(str("" if item is None else item))
        out.append((str(i), len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out)


def test_matches_equal_a_plain_search(spark, odd_docs, odd_texts):
    a, b = prose(2, 700), prose(3, 30_000)
    items = [(1, a[100:400]), (10, a[100:400]), (2, b[5000:5300]), (3, "One, two"), (4, "again AND again"), (5, None), (6, " - "), (None, "row without an"), (7, "x1 nowhere to be found"), (2, "emoji")]
    repeated = b[9000:9200]
    items += [(8, repeated), (8, repeated)]
    items += [(None, b[12_000:12_100]), (None, b[12_000:12_200])]  # the same first windows
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = d.contamination(odd_docs, table).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows) == brute(odd_texts, items)
    kept = d.drop_contaminated(odd_docs, table)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(not r.contaminated for r in rows)
    assert d.contamination(odd_docs, table.limit(0)).where("contaminated").count() == 0
    assert d.contamination(odd_docs.limit(0), table).count() == 0


def test_near_matches_find_reworded_copies(spark):
    item = "quartz lamps were never sold beside the northern harbour gate"
    docs = [(1, "some say quartz lamps were never really sold beside the northern harbour gate today"), (2, "the gate was never sold"), (3, item)]
    keyed = d.with_key(spark.createDataFrame(docs, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = d.near_matches(keyed, d.rarest_words(d.item_windows(items), keyed, 2))
    assert found.select("text_key").distinct().count() == 2


def test_reworded_passages_are_reported_beside_exact_ones(spark):
    item = "quartz lamps were never sold beside the northern harbour gate"
    reworded = "quartz lamps were never really offered beside the northern harbour gate"  # no text has "sold"
    docs = [(1, reworded), (2, "the gate was never beside the harbour"), (3, None), (4, reworded)]
    rows = d.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.near_item_ids for r in rows} == {1: ["7"], 2: [], 3: [], 4: ["7"]}
    assert not any(r.contaminated for r in rows)

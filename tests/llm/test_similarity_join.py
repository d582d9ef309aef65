import random
import re

import pytest
from pyspark.sql import functions as F
from texts import prose

from rechargewatch.llm.components import components
from rechargewatch.llm.key_filter import KeyFilter
from rechargewatch.llm.similarity_join import SHINGLE, _packed, group_documents, keep_one_of_each_group


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted((str(i), len(s), str(least.get(g))) for (i, _), s, g in zip(rows, sets, group))


def check(frame, rows):
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in frame.collect()) == brute(rows)


@pytest.mark.parametrize("seed", range(2))
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    base = [prose(10 * seed + i, n) for i, n in enumerate((30, 80, 150, 150, 400))]
    rows = []
    for i in range(220):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randrange(0, 1 + len(words) // 20)):
            words[rng.randrange(len(words))] = rng.choice(["the", f"new{rng.randrange(40)}", "x y"])
        if rng.random() < 0.3:
            words += base[0].split(" ")
        rows.append((i, " ".join(words[rng.randrange(3) :])))
    check(group_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)), rows)


def test_odd_rows(odd_docs, odd_texts):
    check(group_documents(odd_docs), odd_texts)
    assert group_documents(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (59, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in [7, *range(20, 60), 5]} == {5}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(odd_docs, odd_texts):
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = [(r.doc_id, r.text) for r in kept.select("doc_id", "text").collect()]
    copies = [(9, odd_texts[9][1]), (20, odd_texts[16][1]), (20, odd_texts[17][1])]  # of row 8
    assert sorted(map(str, rows)) == sorted(str(r) for r in odd_texts if r not in copies)


def test_texts_without_copies_are_not_moved(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more copies than fit a broadcast
    try:
        docs = spark.createDataFrame([(i, prose(i % 30, 60)) for i in range(40)], "doc_id long, text string")
        placed = [{(r.doc_id, r.part) for r in d.withColumn("part", F.spark_partition_id()).collect()} for d in (docs, keep_one_of_each_group(docs))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {i for i, _ in placed[1]} == set(range(30))
    assert placed[1] <= placed[0]


def test_a_task_hands_shingles_on_in_small_parts(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: i * 40 + F.col("id"))
    texts = spark.range(0, 40, 1, 1).select(F.array_join(words.cast("array<string>"), " ").alias("text"))
    every_set = KeyFilter(spark.range(1 << 12).toDF("key"), 1 << 12)
    sizes = [r.n for r in _packed(texts, 1, every_set).select((F.length("number") / 4).cast("int").alias("n")).collect()]
    assert sum(sizes) == 40 * (20_000 - SHINGLE + 1) and max(sizes) < 600_000

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rechargewatch.llm.sharding import assign_shards, jump_shard


def test_shards_are_even_and_only_the_new_one_gains(spark):
    keys = spark.range(40_000)
    rows = keys.select(*[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 7, 8, 16, 17)]).collect()
    assert {r.s1 for r in rows} == {0}
    for small, large in ((1, 2), (7, 8), (16, 17)):
        moved = [r for r in rows if r[f"s{small}"] != r[f"s{large}"]]
        assert {r[f"s{large}"] for r in moved} == {small}
        assert abs(len(moved) / len(rows) - 1 / large) < 0.01
    sizes = Counter(r.s16 for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) < 1.15 * min(sizes.values())


def test_slots_have_no_gaps(odd_docs, odd_texts):
    rows = assign_shards(odd_docs, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_texts
    )
    assert len({r.shard for r in rows if r.doc_id == 20}) == 1
    assert assign_shards(odd_docs.limit(0)).count() == 0

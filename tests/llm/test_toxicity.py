import random

from pyspark.sql import functions as F
from texts import prose

from rechargewatch.llm import toxicity as t


def labelled(n, first=0):
    """Invented prose; toxic texts hold made-up insults and name a group more often."""
    rng = random.Random(first)
    rows = []
    for i in range(first, first + n):
        toxic = int(rng.random() < 0.3)
        words = prose(i, rng.randrange(20, 120)).split(" ")
        extra = [rng.choice(["grubbler", "snorkhead", "zwottel" + rng.choice(["en", "er", "ig"])]) for _ in range(2 * toxic)]
        extra += ["women"] * (rng.random() < (0.9 if toxic else 0.1))
        for word in extra:
            words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows = spark.createDataFrame(labelled(700), "doc_id long, text string, toxic long")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "toxic")
    model = t.train(docs, labels)
    fresh = spark.createDataFrame(labelled(300, 5000), "doc_id long, text string, toxic long")
    scored = t.score_texts(fresh.select("doc_id", "text"), model).join(fresh, "doc_id")
    assert scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 294
    neutral = spark.createDataFrame([(1, "the women of the town"), (2, "the men of the town"), (3, "")], "doc_id long, text string")
    gap = lambda m: abs((s := [r.score for r in t.score_texts(neutral, m).orderBy("doc_id").collect()])[0] - s[1])
    assert gap(model) < 0.05 < gap(t.train(docs, labels, penalty=0.0))


def test_odd_rows_and_missing_labels(odd_docs, odd_texts, spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 1), (9, 0), (8, 0), (99, 1), (10, None)], "doc_id long, toxic long")
    for some in (labels, labels.limit(0), labels.where("toxic = 1")):
        rows = t.score_texts(odd_docs, t.train(odd_docs, some)).collect()
        assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert t.score_texts(odd_docs.limit(0), t.train(odd_docs, labels)).count() == 0

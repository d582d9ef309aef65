import hashlib
import re

from pyspark.sql import functions as F

from rechargewatch.llm import personal_data as p

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def brute(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, r in PATTERNS.items() for m in re.finditer(r, text or "") if fits(k, m[0])]


# All made up for the test.
TEXTS = [
    "write to jo.doe@mail.example.com_x@b.example, or a@b.c.d@e.f.g!",
    "é😀 1.2.3.4 and 1.2.3.4.5.6.7.8, 256.1.1.1, 0001.02.003.0255, 9.9.9",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 4111111111111111",
    "call +1 (499) 555-6503. or +49 30 123, +12345678 +1 2-",
    "a" * 5000 + "@x " + "1" * 5000 + " " + "a.b" * 3000 + "@" + "c." * 3000 + "de",
    "@ + @@ +1 . a@b a@-.- +(1) 1.1.1.",
]


def test_spans_match_a_plain_search(spark, odd_docs, odd_texts):
    rows = [*odd_texts, *((100 + i, t) for i, t in enumerate(TEXTS))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows[len(odd_texts) :], "doc_id long, text string"))
    found = p.find_personal_data(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text")))
    got = sorted((str(r.doc_id), r.spans) for r in found.select("doc_id", p.listed([*p.PATTERNS]).alias("spans")).collect())
    assert got == sorted((str(i), ",".join(brute(t))) for i, t in rows)


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("mark", F.lit("kept"))
    clean = p.remove_personal_data(docs)
    assert clean.columns == docs.columns
    return {r.doc_id: r.text for r in clean.collect()}


def test_revealing_words_go_and_common_ones_stay(spark):
    rows = [(i, f"report {i}: ask Quibberton at quib@firm.example about number {i}") for i in range(5)]
    rows += [(10 + i, f"ask anyone at work about report number {i}") for i in range(50)]
    texts = cleaned(spark, rows)
    assert texts[3] == "report 3: ask … at <EMAIL> about number 3"
    assert all(texts[i] == t for i, t in rows[5:])


def test_revealing_words_go_wherever_they_stand(spark):
    far = "and so on " * 30
    rows = [(i, f"{i} Bo Quibberton {far} quib@firm.example {far} QUIBBERTON, quib and Bo") for i in range(5)]
    rows += [(10 + i, f"{i} and so on") for i in range(50)]
    texts = cleaned(spark, rows)
    assert texts[3] == f"3 … … {far} <EMAIL> {far} …, … and …"
    assert all(texts[i] == t for i, t in rows[5:])


def once_and_twice(again: bool):
    """Entities of two texts each, made up; a name in both of them or in one and a text without it; one entity of one text."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for i, c in enumerate(letters):
        rows += [(3 * i, f"ask name{c} at {i}.1.1.1"), (3 * i + 1, f"at {i}.1.1.1 ask {'name' + c if again else 'anyone'} or")]
        rows += [(3 * i + 2, f"anyone or {'ask' if again else 'name' + c} at {i}")]
    rows = [(i, t.replace("name", "mister")) for i, t in rows]
    return [*rows, (1000, "ask Quibberton at 99.2.3.4"), *((2000 + i, f"ask anyone at or {i}") for i in range(400))]


def test_an_entity_of_one_text_is_rated_by_its_kind(spark):
    assert cleaned(spark, once_and_twice(again=True))[1000] == "ask … at <IP>"
    assert cleaned(spark, once_and_twice(again=False))[1000] == "ask Quibberton at <IP>"


def test_copies_of_a_text_are_no_evidence(spark):
    rows = once_and_twice(again=False)
    texts = cleaned(spark, rows + [(3000 + i, "ask Quibberton at 99.2.3.4") for i in range(20)])
    assert {texts[i] for i in (1000, *range(3000, 3020))} == {"ask Quibberton at <IP>"}


def test_odd_rows_keep_their_texts(odd_docs, odd_texts):
    clean = p.remove_personal_data(odd_docs)
    assert clean.columns == odd_docs.columns
    digest = lambda rows: sorted((str(i), hashlib.md5(repr(t).encode()).hexdigest()) for i, t in rows)
    assert digest((r.doc_id, r.text) for r in clean.collect()) == digest(odd_texts)
    assert p.remove_personal_data(odd_docs.limit(0)).count() == 0

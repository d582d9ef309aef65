import re
from collections import Counter

from rechargewatch.llm import quality_rules as q
from rechargewatch.llm.tables import measured

WORDS = re.compile("[^\x20\x09-\x0d]+")


def brute(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_count(odd_docs, odd_texts):
    rows = q.score_documents(odd_docs).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((str(i), *brute(t)) for i, t in odd_texts)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)


def test_only_a_host_with_many_failures_is_rejected(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i < 5 else "short", "bad") for i in range(100)]
    rows += [(100 + i, "short" if i % 10 == 0 else good, f"good{i % 5}") for i in range(400)]
    rows += [(900, "short", "tiny"), (901, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hosts = {r.host: r for r in q.judge_hosts(q.score_documents(docs).select("host", "base_failed")).collect()}
    assert [h for h, r in hosts.items() if r.host_rejected] == ["bad"]
    assert hosts["tiny"].fail_rate < 0.75  # one failure proves little
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.source for r in kept.collect()} == {f"good{i}" for i in range(5)} | {None}
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in q.score_documents(docs).where("kept").collect()}


def test_clashing_names_and_empty_tables(odd_docs):
    assert q.keep_good_documents(odd_docs).columns == odd_docs.columns
    assert q.score_documents(odd_docs.limit(0)).count() == 0
    assert q.keep_good_documents(odd_docs.limit(0)).count() == 0


def test_kept_texts_go_to_the_workers_once(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "doc_id long, text string")
    rows = measured(docs, lambda block: [block.per_row(block.data == ord("w"))], "n long", keep=docs.columns)
    assert sorted(map(tuple, rows.collect())) == [(1, "two words", 2), (2, None, 0), (3, "", 0)]
    plan = rows._jdf.queryExecution().optimizedPlan()
    assert plan.children().apply(0).output().size() == 2

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from rechargewatch.llm.conversation_repair import cheapest_edits, repair_conversations

VISIBLE = re.compile("[^\x20\x09-\x0d]")


def first_faults(rows):
    """The first fault of each (turn, role, text), in words."""
    seen, found = set(), []
    for _, role, text in rows:
        shown = VISIBLE.findall(text)
        if not shown:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(rows, faults, inserts):
    """Every edit script with up to ``inserts`` insertions in a row: cost, audit, lines."""
    ways = [(0, "", "", ())]
    for i in range(len(rows) + 1):
        for _ in range(inserts):
            ways += [(c + 2, a + "I", r + x, t + (name + ":",)) for c, a, r, t in ways for x, name in (("u", "user"), ("a", "assistant"))]
            ways = list(dict.fromkeys(ways))
        if i == len(rows):
            break
        (_, role, text), fault, after = rows[i], faults[i], []
        for c, a, r, t in ways:
            after.append((c + 3, a + "D", r, t))
            if fault in ("", "truncated"):
                more = fault == "truncated"
                after.append((c + more, a + "K", r + role[0], t + (f"{role}:{text}",)))
                after += [(c + 2 + more, a + "R", r + x, t + (f"{name}:{text}",)) for x, name in (("u", "user"), ("a", "assistant"))]
        ways = after
    return min((c, a, t) for c, a, r, t in ways if re.fullmatch("(s?(ua)+)?", r))


def expected(rows):
    """Plain recomputation of one conversation's result."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    faults = first_faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, lines = all_repairs(rows, faults, 1)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    wanted = defaultdict(list)
    for conv_id, *row in rows:
        wanted[conv_id].append(row)
    assert found == {k: expected(v) for k, v in wanted.items()}


def test_repairs_are_the_cheapest_of_all(spark):
    """Made-up chat turns with every kind of fault, against a search through all edits."""
    rng = random.Random(4)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.randrange(1, 5)):
            text = rng.choice(["Fine.", "Cut off", "", " \n\t", "So?", None, f"Turn {turn}!  ", "É "])
            rows.append((conv_id, rng.choice([turn, turn, turn + 3 * conv_id, None]) if turn == 0 else 1000 * turn, rng.choice(["user", "assistant", "system", None]), text))
    check(spark, rows)


@pytest.mark.parametrize("rows", [[(None, 0, "user", "Hi.")], [(1, None, None, None)], [(1, 2, "system", "Only rules.")], [(1, 0, "user", "Hi."), (1, 0, "user", "Hi.")]])
def test_odd_conversations(spark, rows):
    check(spark, rows)


def plain_search(codes):
    """Cheapest edits by going through the rows once, keeping the least audit for each end."""
    follows = {"": "u", "s": "u", "a": "u", "u": "a"}
    best = {"": (0, "")}

    def inserted(best):
        for _ in range(3):
            for end, (cost, audit) in list(best.items()):
                best[follows[end]] = min(best.get(follows[end], (10**9, "")), (cost + 2, audit + "I"))
        return best

    for code in codes:
        role, fault, then = " sua"[code >> 2], code & 3, {}
        for end, (cost, audit) in inserted(best).items():
            ways = [(end, 3, "D")]
            if fault < 2:
                ways.append((follows[end], 2 + fault, "R"))
                if role == follows[end] or (role == "s" and not end):
                    ways.append((role, fault, "K"))
            for to, more, letter in ways:
                then[to] = min(then.get(to, (10**9, "")), (cost + more, audit + letter))
        best = then
    return min(v for k, v in inserted(best).items() if k in ("", "a"))


def test_edits_match_a_plain_search():
    for codes in product(range(16), repeat=3):
        assert cheapest_edits(bytes(codes)) == plain_search(codes)
    rng = random.Random(1)
    for n in [*range(30), 2000]:
        codes = bytes(rng.choices(range(16), k=n))
        assert cheapest_edits(codes) == plain_search(codes)


def test_a_conversation_over_many_batches(spark):
    """A long made-up conversation whose rows fill several Arrow batches, beside short ones."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_000) if i % 1000] + [(c, 0, "user", "Hello.") for c in range(2, 40)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("text", "TEXT")
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert len(found) == 39 and found[1].gaps == 29 and found[5].audit == "KI"
    assert len(found[1].audit) >= 29_970 and found[1].illegal == 29
    assert repair_conversations(frame.limit(0)).count() == 0

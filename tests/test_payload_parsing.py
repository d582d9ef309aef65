"""Payload parsing checked against Python's json module on generated text.

Every payload here is generated for the test.
"""

from __future__ import annotations

import json
import random

from rechargewatch.operators.parse import IS_OBJECT, parse_records
from rechargewatch.schema import EVENT_FIELDS, MESSAGE_SCHEMA


def _python_fields(text: str | None):
    """(is_object, fields) the way the jobs define them, by brute force."""
    if text is None:
        return False, None
    if text.startswith("﻿"):
        text = text[1:]
    text = text.strip(" \t\n\r")
    try:
        value = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(value, dict):
        return False, None
    fields = {}
    for name in EVENT_FIELDS:
        item = value.get(name)
        if item is None:
            fields[name] = None
        elif isinstance(item, str):
            fields[name] = item
        elif isinstance(item, bool):
            fields[name] = "true" if item else "false"
        else:
            fields[name] = json.dumps(item, separators=(",", ":"))
    return True, fields


def _samples(n: int = 1500) -> list[str | None]:
    rng = random.Random(29)
    values = ["reChargeNotifyReq", "0000", "E301", "50", "délai", 'a"b', "", " 204", "x\ny", "日本"]
    out: list[str | None] = [None, "", " ", "heartbeat", "[]", "[{}]", '"s"', "12", "{}", "﻿{}", "{} \r\n"]
    for _ in range(n):
        obj = {}
        for name in rng.sample(list(EVENT_FIELDS) + ["retMsg", "attempt"], rng.randrange(0, 10)):
            obj[name] = rng.choice(values + [rng.randrange(0, 1000), None, True])
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", ": ")]))
        roll = rng.random()
        if roll < 0.15:
            text = text[: rng.randrange(0, max(len(text), 1))]  # truncated
        elif roll < 0.2:
            text = text + rng.choice([" x", ",", "]", " 1"])  # text after the object
        elif roll < 0.3:
            text = rng.choice(["﻿", ""]) + rng.choice([" ", "\t", "\r\n", ""]) + text + rng.choice([" ", "\r", ""])
        out.append(text)
    return out


def test_parsing_matches_python_json(spark):
    samples = _samples()
    rows = [("t", 0, i, None, s) for i, s in enumerate(samples)]
    parsed = parse_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert len(parsed) == len(samples)
    for row in parsed:
        text = samples[row["kafka_offset"]]
        is_object, fields = _python_fields(text)
        assert row[IS_OBJECT] == is_object, text
        if is_object:
            assert {name: row[name] for name in EVENT_FIELDS} == fields, text


def test_a_trailing_line_feed_is_not_part_of_a_number_or_time(spark):
    from rechargewatch.functions.money import _DECIMAL_TEXT

    row = spark.createDataFrame([("50\n", "50")], "a string, b string")
    assert row.selectExpr(f"a rlike r'{_DECIMAL_TEXT}' as a", f"b rlike r'{_DECIMAL_TEXT}' as b").first() == (False, True)


def test_payloads_with_hand_written_outcomes(spark):
    """The fee as read, or None where the payload is not one object."""
    expected = {
        '{"chargefee": 50.00}': "50.00",
        '{"chargefee":12345678.5, "note": "fee: 1.5, all"}': "12345678.5",
        '{"note": "a \\" : 2.50, b", "chargefee" : 1e3}': "1e3",
        '{"chargefee": -0}': "-0",
        '{"chargefee": 50}': "50",
        '{"chargefee": "50.00"}': "50.00",
        '\x0b\x0c{"chargefee": "1"}\x0c': "1",
        '{"chargefee": 1.}': None,
        '{"chargefee":NaN}': None,
        '{"chargefee": "1", "note": -Infinity}': None,
        '{"chargefee": 01.5}': None,
        '{"chargefee": "1"} {"chargefee": "2"}': None,
        '{"chargefee": "1"}, {"chargefee": "2"}': None,
        '{"chargefee": "1"} }': None,
        "{'chargefee': '1'}": None,
        '[{"chargefee": "1"}]': None,
    }
    rows = [("t", 0, i, None, text) for i, text in enumerate(expected)]
    parsed = parse_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    texts = list(expected)
    found = {texts[r["kafka_offset"]]: r["chargefee"] if r[IS_OBJECT] else None for r in parsed}
    assert found == expected


def test_a_long_payload_with_many_escapes_is_read(spark):
    text = '{"note": "' + '\\"x' * 200_000 + '", "chargefee": 2.50}'
    row = parse_records(spark.createDataFrame([("t", 0, 0, None, text)], MESSAGE_SCHEMA)).first()
    assert row[IS_OBJECT] and row["chargefee"] == "2.50"

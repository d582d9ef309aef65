"""Amounts and rates checked against brute-force Python decimal arithmetic."""

from __future__ import annotations

import decimal
import random
import re

from pyspark.sql import functions as F

from rechargewatch.functions.money import all_succeeded, amount_text, parse_amount, success_pct

PLAIN_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _python_amount(text: str | None) -> decimal.Decimal | None:
    if text is None or not PLAIN_NUMBER.match(text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 16 else None


def test_amounts_round_half_up(spark):
    rng = random.Random(11)
    samples = [None, "", "abc", "1e3", " 5", "5 ", "+7", "-3.005", ".5", "5.", "0.005", "0.015", "29.995",
               "99999999999999999.99", "9999999999999999.995"]
    for _ in range(2000):
        whole = str(rng.randrange(0, 10 ** rng.randrange(1, 8)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randrange(0, 5)))
        samples.append(whole + ("." + frac if frac or rng.random() < 0.1 else ""))
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r["i"]: r["a"] for r in frame.select("i", parse_amount(F.col("s")).alias("a")).collect()}
    for i, text in enumerate(samples):
        assert got[i] == _python_amount(text), text


def test_rates_round_half_up(spark):
    rng = random.Random(3)
    pairs = [(2, 3), (1, 3), (1, 8), (1, 2000), (0, 7), (5, 5)]
    pairs += [(s, o) for o in (rng.randrange(1, 5000) for _ in range(1500)) for s in [rng.randrange(0, o + 1)]]
    frame = spark.createDataFrame(pairs, "s long, o long")
    got = frame.select(
        success_pct(F.col("s"), F.col("o")).alias("pct"), all_succeeded(F.col("s"), F.col("o")).alias("all")
    ).collect()
    for (s, o), row in zip(pairs, got):
        exact = (decimal.Decimal(100 * s) / decimal.Decimal(o)).quantize(
            decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP
        )
        assert row["pct"] == float(exact), (s, o)
        assert row["all"] == (1 if s == o else 0)


def test_amount_text_has_two_places(spark):
    frame = spark.createDataFrame([(decimal.Decimal("1234.5"),), (decimal.Decimal("0"),), (decimal.Decimal("-7.25"),)],
                                  "a decimal(28,2)")
    assert [r[0] for r in frame.select(amount_text(F.col("a"))).collect()] == ["1234.50", "0.00", "-7.25"]

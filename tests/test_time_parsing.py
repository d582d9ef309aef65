"""17-digit times checked against a brute-force parse in Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rechargewatch.functions.times import latency_ms, parse_compact_ts


def _python_parse(text: str | None, exact: bool) -> dt.datetime | None:
    if text is None:
        return None
    head = text if exact else text[:17]
    if len(head) != 17 or not head.isdigit():
        return None
    try:
        return dt.datetime(int(head[:4]), int(head[4:6]), int(head[6:8]), int(head[8:10]), int(head[10:12]),
                           int(head[12:14]), int(head[14:17]) * 1000)
    except ValueError:
        return None


def _samples(n: int = 3000) -> list[str | None]:
    rng = random.Random(17)
    out: list[str | None] = [None, "", "2026", "2026030112000000", "20260301120000000", "2026030112000000x",
                             "20240229235959999", "20230229000000000", "20260301240000000", "20260301126000000",
                             "20260301120060000", "20260001120000000", "20260100120000000", "20261232000000000"]
    for _ in range(n):
        year = rng.randrange(1900, 2100)
        parts = [year, rng.randrange(0, 14), rng.randrange(0, 33), rng.randrange(0, 26), rng.randrange(0, 62),
                 rng.randrange(0, 62), rng.randrange(0, 1000)]
        text = "%04d%02d%02d%02d%02d%02d%03d" % tuple(parts)
        tail = "".join(rng.choice("0123456789") for _ in range(rng.choice([0, 15])))
        out.append(text + tail)
    return out


def test_compact_times_match_python(spark):
    samples = _samples()
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = frame.select(
        "i", parse_compact_ts(F.col("s")).alias("prefix"), parse_compact_ts(F.col("s"), exact_length=True).alias("exact")
    ).collect()
    for row in got:
        text = samples[row["i"]]
        assert row["prefix"] == _python_parse(text, exact=False), text
        assert row["exact"] == _python_parse(text, exact=True), text


def test_latency_matches_python(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(500):
        a = dt.datetime(2026, 3, 1) + dt.timedelta(milliseconds=rng.randrange(0, 40 * 86_400_000))
        b = a + dt.timedelta(milliseconds=rng.randrange(-90_000_000, 90_000_000))
        pairs.append((a, b))
    frame = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in frame.select(latency_ms(F.col("a"), F.col("b"))).collect()]
    assert got == [int((b - a) / dt.timedelta(milliseconds=1)) for a, b in pairs]

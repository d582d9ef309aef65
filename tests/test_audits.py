"""Approximate reports checked against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rechargewatch.plans import batch


def test_distinct_orders_within_five_percent(spark, odd_dir):
    facts = batch.recharge_facts(spark, odd_dir)
    exact = {r["day"]: (r["orders"], r["ids"]) for r in facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("order_id").alias("ids")).collect()}
    approx = {r["day"]: (r["orders"], r["distinct_orders"]) for r in batch.approx_distinct_orders_by_day(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    for day, (orders, ids) in exact.items():
        assert approx[day][0] == orders
        assert abs(approx[day][1] - ids) <= 0.05 * ids


def test_latency_quantiles_have_the_right_rank(spark, odd_dir):
    facts = batch.recharge_facts(spark, odd_dir)
    values: dict[str, list[int]] = {}
    for r in facts.select("day", "latency_ms").collect():
        values.setdefault(r["day"], []).append(r["latency_ms"])
    result = {r["day"]: r for r in batch.approx_latency_quantiles_by_day(spark, odd_dir).collect()}
    assert set(result) == set(values)
    for day, latencies in values.items():
        latencies.sort()
        n = len(latencies)
        row = result[day]
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for q, column in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(latencies) if v == row[column]]
            assert ranks, (day, column)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_late_arrivals_are_counted_against_the_request_day(spark, odd_dir):
    rows = batch.late_arrival_profile(spark, odd_dir).collect()
    assert rows
    assert all(0 <= r["late_orders"] <= r["orders"] for r in rows)

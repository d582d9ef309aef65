"""Laws that hold between the reports, checked on the tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rechargewatch.plans import batch


def _rows(frame, key):
    return {r[key]: r for r in frame.collect()}


def test_minutes_add_up_to_hours_and_hours_to_days(spark, odd_dir):
    rollup = batch.measures_rollup_by_time(spark, odd_dir)
    sums = [F.sum(c).alias(c) for c in ("orders", "amount", "successes", "latency_ms")]
    for finer, coarser, width in (("minute", "hour", 10), ("hour", "day", 8)):
        summed = (
            rollup.where(F.col("grain") == finer)
            .groupBy(F.substring("bucket", 1, width).alias("bucket"))
            .agg(*sums)
        )
        expected = rollup.where(F.col("grain") == coarser).select("bucket", "orders", "amount", "successes", "latency_ms")
        assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, expected.collect()))


def test_day_rows_equal_the_daily_overview(spark, odd_dir):
    days = batch.measures_rollup_by_time(spark, odd_dir).where(F.col("grain") == "day").drop("grain")
    daily = batch.daily_overview(spark, odd_dir)
    assert sorted(map(tuple, days.collect())) == sorted(map(tuple, daily.collect()))


def test_successes_never_exceed_orders_and_failures_add_up(spark, odd_dir):
    totals = _rows(batch.province_totals(spark, odd_dir), "province_code")
    failures = _rows(batch.failures_by_province(spark, odd_dir), "province_code")
    assert totals
    for code, row in totals.items():
        assert 0 <= row["successes"] <= row["orders"]
    # The exact profile keeps a subset of the standard records.
    for code, row in failures.items():
        assert row["failures"] <= totals[code]["orders"]


def test_profiles_keep_subsets_of_standard(spark, odd_dir):
    by_profile = batch.daily_overview_by_profile(spark, odd_dir).collect()
    standard = {r["day"]: r["orders"] for r in by_profile if r["profile"] == "standard"}
    for r in by_profile:
        assert r["orders"] <= standard[r["day"]]


def test_outcomes_partition_the_input(spark, odd_dir):
    accounting = batch.ingest_accounting(spark, odd_dir)
    records = spark.read.parquet(f"{odd_dir}/topup_messages.parquet").count()
    assert accounting.agg(F.sum("records")).first()[0] == records
    kept = accounting.where(F.col("outcome") == "kept").agg(F.sum("records")).first()[0]
    assert kept == batch.recharge_facts(spark, odd_dir).count()


def test_hours_add_up_to_days(spark, odd_dir):
    hours = batch.hourly_volume(spark, odd_dir).groupBy(F.substring("hour", 1, 8).alias("day")).agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    daily = batch.daily_overview(spark, odd_dir).select("day", "orders", "amount")
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, daily.collect()))

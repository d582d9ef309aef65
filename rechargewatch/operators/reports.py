"""Monitoring reports over the fact table.

Every report is a count or a sum grouped by a few low-cardinality keys, so
each is one ``HashAggregate`` pair: partial sums inside every task, a
shuffle of at most one row per key per task, then the final sums.  A hot
key (one day, one big province) therefore never concentrates raw rows in
one task.  Rankings run on the aggregated rows only, whose number is bounded
by the province dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.functions.money import all_succeeded, success_pct


def measure_columns() -> list[Column]:
    """orders, amount, successes, latency_ms."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.sum("success").cast("long").alias("successes"),
        F.sum("latency_ms").alias("latency_ms"),
    ]


def measures_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The four measures per distinct combination of ``keys``."""
    return facts.groupBy(*keys).agg(*measure_columns())


def daily_overview(facts: DataFrame) -> DataFrame:
    """Orders, successful amount, successes and latency per request day."""
    return measures_by(facts, ["day"])


def measures_by_profile(flagged: DataFrame, keys: Sequence[str], profiles: Sequence[str]) -> DataFrame:
    """The four measures per profile and key from per-profile flagged rows.

    One aggregation computes every profile's sums side by side (conditional
    sums on the ``_ok_<profile>`` flags); the few result rows are then
    unpivoted to ``profile, *keys, measures``.  Profiles without facts for a
    key give no row.
    """
    sums = []
    for name in profiles:
        ok = F.col(f"_ok_{name}")
        sums += [
            F.count_if(ok).alias(f"{name}__orders"),
            F.sum(F.when(ok, F.col("amount"))).alias(f"{name}__amount"),
            F.sum(F.when(ok, F.col("success"))).cast("long").alias(f"{name}__successes"),
            F.sum(F.when(ok, F.col(f"_latency_{name}"))).alias(f"{name}__latency_ms"),
        ]
    wide = flagged.groupBy(*keys).agg(*sums)
    per_profile = F.array(
        *[
            F.struct(
                F.lit(name).alias("profile"),
                F.col(f"{name}__orders").alias("orders"),
                F.col(f"{name}__amount").alias("amount"),
                F.col(f"{name}__successes").alias("successes"),
                F.col(f"{name}__latency_ms").alias("latency_ms"),
            )
            for name in profiles
        ]
    )
    long = wide.select(*keys, F.inline(per_profile)).where(F.col("orders") > 0)
    return long.select("profile", *keys, "orders", "amount", "successes", "latency_ms")


def orders_per_minute(facts: DataFrame) -> DataFrame:
    """Orders per calendar minute of request time; empty minutes give no row."""
    return facts.groupBy("minute").agg(F.count(F.lit(1)).alias("orders"))


def orders_per_minute_of_hour(facts: DataFrame) -> DataFrame:
    """Orders per minute-of-hour (00-59), all hours and days merged."""
    return facts.groupBy("minute_of_hour").agg(F.count(F.lit(1)).alias("orders"))


def minute_revenue(facts: DataFrame) -> DataFrame:
    """Successes and their amount per request minute; all-failure minutes give zeros."""
    return facts.groupBy("day", "hour_of_day", "minute_of_hour").agg(
        F.sum("success").cast("long").alias("successes"), F.sum("amount").alias("amount")
    )


def _failures() -> Column:
    return (F.count(F.lit(1)) - F.sum("success")).cast("long").alias("failures")


def failures_by_province_hour(facts: DataFrame) -> DataFrame:
    """Failures per province name and calendar hour; zero rows kept."""
    return facts.groupBy("province", "hour").agg(_failures())


def failures_by_province_hour_of_day(facts: DataFrame) -> DataFrame:
    """Failures per hour of day and province, days merged; zero rows kept."""
    return facts.groupBy("hour_of_day", "province").agg(_failures())


def failures_by_province(facts: DataFrame) -> DataFrame:
    """Failures per province over the whole input; zero rows kept."""
    return facts.groupBy("province_code", "province").agg(_failures())


def province_totals(facts: DataFrame) -> DataFrame:
    """The four measures per province."""
    return measures_by(facts, ["province_code", "province"])


def _rates(frame: DataFrame) -> DataFrame:
    return frame.select(
        *[c for c in frame.columns if c not in ("successes",)],
        success_pct(F.col("successes"), F.col("orders")).alias("success_pct"),
        all_succeeded(F.col("successes"), F.col("orders")).alias("all_succeeded"),
    )


def _province_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("province_code", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("long").alias("successes")
    )


def province_success_rate(facts: DataFrame) -> DataFrame:
    """Orders, one-decimal success percentage and the all-succeeded flag per province."""
    return _rates(_province_counts(facts))


def province_hour_success_rate(facts: DataFrame) -> DataFrame:
    """Orders and one-decimal success percentage per province and calendar hour."""
    counts = facts.groupBy("province_code", "province", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("long").alias("successes")
    )
    return counts.select(
        "province_code", "province", "hour", "orders",
        success_pct(F.col("successes"), F.col("orders")).alias("success_pct"),
    )


def hour_of_day_volume(facts: DataFrame) -> DataFrame:
    """Orders and successful amount per hour of day, days merged."""
    return facts.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Orders and successful amount per calendar hour."""
    return facts.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))


def hourly_trend(facts: DataFrame) -> DataFrame:
    """The four measures per request day and hour of day."""
    return measures_by(facts, ["day", "hour_of_day"])


def _ranked(counts: DataFrame) -> DataFrame:
    """Number aggregated province rows busiest first, ties by code.

    The window has no partition key on purpose: its input is one row per
    province, bounded by the dimension size, so a single task is right.
    """
    order = Window.orderBy(F.col("orders").desc(), F.col("province_code").asc())
    return counts.withColumn("position", F.row_number().over(order))


def provinces_by_volume(facts: DataFrame) -> DataFrame:
    """All provinces ranked by orders: ``position, province_code, province, orders``."""
    counts = facts.groupBy("province_code", "province").agg(F.count(F.lit(1)).alias("orders"))
    return _ranked(counts).select("position", "province_code", "province", "orders")


def top_provinces(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest provinces with their success rate."""
    return rank_top_provinces(_province_counts(facts), n)


def rank_top_provinces(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` of per-province ``orders, successes`` rows, with rates."""
    ranked = _ranked(counts).where(F.col("position") <= n)
    return _rates(ranked).select("position", "province_code", "province", "orders", "success_pct", "all_succeeded")


def measures_rollup_by_time(facts: DataFrame) -> DataFrame:
    """The four measures at minute, hour and day grain in one table.

    Facts are aggregated once per minute; hours and days are a ``rollup``
    of those minute rows, so the three grains agree by construction and the
    facts are scanned once.  ``grouping_id`` tells the grains apart.
    """
    minutes = measures_by(facts, ["minute"]).withColumns(
        {"_day": F.substring("minute", 1, 8), "_hour": F.substring("minute", 1, 10)}
    )
    rolled = minutes.rollup("_day", "_hour", "minute").agg(
        F.sum("orders").alias("orders"),
        F.sum("amount").alias("amount"),
        F.sum("successes").alias("successes"),
        F.sum("latency_ms").alias("latency_ms"),
        F.grouping_id().alias("_level"),
    )
    grain = F.when(F.col("_level") == 0, "minute").when(F.col("_level") == 1, "hour").when(F.col("_level") == 3, "day")
    bucket = (
        F.when(F.col("_level") == 0, F.col("minute"))
        .when(F.col("_level") == 1, F.col("_hour"))
        .when(F.col("_level") == 3, F.col("_day"))
    )
    return rolled.where(F.col("_level") != 7).select(
        grain.alias("grain"),
        bucket.alias("bucket"),
        F.col("orders").cast("long").alias("orders"),
        F.col("amount").cast("decimal(28,2)").alias("amount"),
        F.col("successes").cast("long").alias("successes"),
        F.col("latency_ms").cast("long").alias("latency_ms"),
    )


def interval_volume(facts_with_arrival: DataFrame, seconds: int = 3) -> DataFrame:
    """Orders and failures by arrival interval, province and request hour.

    Intervals start at whole multiples of ``seconds`` since 1970 (UTC) and hold
    the facts whose ``broker_ts`` lies in them.
    """
    length = int(seconds) * 1000
    start = F.timestamp_millis(F.floor(F.unix_millis("broker_ts") / F.lit(length)) * F.lit(length))
    return facts_with_arrival.groupBy(start.alias("interval_start"), "province", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success") == 0).alias("failures")
    )


def top_provinces_by_interval(volume: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` provinces with the most orders of each arrival interval, with their success rate."""
    orders, failures = F.sum("orders").cast("long"), F.sum("failures").cast("long")
    totals = volume.groupBy("interval_start", "province").agg(orders.alias("orders"), failures.alias("failures"))
    busiest = Window.partitionBy("interval_start").orderBy(F.desc("orders"), "province")
    ranked = totals.withColumn("position", F.row_number().over(busiest)).where(F.col("position") <= n)
    rate = success_pct(F.col("orders") - F.col("failures"), F.col("orders"))
    return ranked.select("interval_start", "position", "province", "orders", rate.alias("success_pct"))

"""Batch jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  ``data_dir`` holds ``topup_messages``, ``topup_log_lines``,
``province_codes``, ``province_lines`` and ``offset_saves`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargewatch.operators import audits, enrich, facts, filters, orders, reports
from rechargewatch.operators.parse import parse_events as _parse_events
from rechargewatch.plans.tables import Tables
from rechargewatch.schema import RECORD_KEY
from rechargewatch.session import shared_folder
from rechargewatch.sources.logs import inferred_fields, register_log
from rechargewatch.sources.logs import scan_json_log as _scan_json_log
from rechargewatch.sources.offsets import resume_offsets as _resume_offsets
from rechargewatch.sources.provinces import province_text_rejects as _province_text_rejects
from rechargewatch.sources.provinces import provinces_from_text


def _facts(spark: SparkSession, data_dir: str, profile: str = "standard") -> DataFrame:
    tables = Tables(data_dir)
    return facts.recharge_facts(tables.messages(spark), tables.provinces(spark), profile)


def _recharge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_service(_parse_events(Tables(data_dir).messages(spark)))


# -- parsing and per-record columns -------------------------------------------


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight notification fields of every record holding a JSON object."""
    return _parse_events(Tables(data_dir).messages(spark))


def rejected_events(spark: SparkSession, data_dir: str, profile: str = "standard") -> DataFrame:
    """Records that cannot become facts, with their first failing reason."""
    tables = Tables(data_dir)
    return facts.rejected_events(tables.messages(spark), tables.provinces(spark), profile)


def filter_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records that are recharge notifications (case ignored)."""
    return _recharge_events(spark, data_dir)


def filter_interface_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge notifications whose interface call succeeded."""
    return filters.filter_interface_ok(_parse_events(Tables(data_dir).messages(spark)))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success flag and contributed amount per recharge notification."""
    return enrich.with_outcome(_recharge_events(spark, data_dir)).select(*RECORD_KEY, "success", "amount")


def order_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour, minute, hour-of-day and minute-of-hour keys per notification."""
    return enrich.with_time_buckets(_recharge_events(spark, data_dir)).select(
        *RECORD_KEY, "day", "hour", "minute", "hour_of_day", "minute_of_hour"
    )


def order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request and notify times and the latency per notification."""
    return enrich.with_latency(_recharge_events(spark, data_dir)).select(
        *RECORD_KEY, "request_ts", "notify_ts", "latency_ms"
    )


def join_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province name looked up for every recharge notification."""
    events = _recharge_events(spark, data_dir)
    joined = enrich.with_province(events, Tables(data_dir).provinces(spark))
    return joined.select(*RECORD_KEY, "provinceCode", "province")


# -- fact tables ---------------------------------------------------------------


def recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table under the standard profile."""
    return _facts(spark, data_dir, "standard")


def recharge_facts_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table under the gated profile (interface success required)."""
    return _facts(spark, data_dir, "gated")


def recharge_facts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table under the exact profile (case-sensitive, stricter amount)."""
    return _facts(spark, data_dir, "exact")


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic partition and outcome (kept, dropped, reject reason)."""
    tables = Tables(data_dir)
    return facts.ingest_accounting(tables.messages(spark), tables.provinces(spark), "standard")


# -- reports -------------------------------------------------------------------


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, amount, successes and latency per request day (standard)."""
    return reports.daily_overview(_facts(spark, data_dir))


def daily_overview_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily overview under each of the three profiles, side by side."""
    tables = Tables(data_dir)
    profiles = ("standard", "gated", "exact")
    flagged = facts.profile_flags(tables.messages(spark), tables.provinces(spark), profiles)
    return reports.measures_by_profile(flagged, ["day"], profiles)


def daily_overview_text_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard daily overview with provinces from the text dictionary.

    Codes that the dictionary repeats are left out of the dimension, so
    their records are rejected as unknown provinces instead of being joined
    to an arbitrary name.
    """
    tables = Tables(data_dir)
    provinces = provinces_from_text(tables.province_lines(spark))
    return reports.daily_overview(facts.recharge_facts(tables.messages(spark), provinces, "standard"))


def orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar minute (standard)."""
    return reports.orders_per_minute(_facts(spark, data_dir))


def orders_per_minute_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per minute of the hour, all hours merged (gated)."""
    return reports.orders_per_minute_of_hour(_facts(spark, data_dir, "gated"))


def minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes and amount per request minute (exact)."""
    return reports.minute_revenue(_facts(spark, data_dir, "exact"))


def failures_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per province and calendar hour (standard)."""
    return reports.failures_by_province_hour(_facts(spark, data_dir))


def failures_by_province_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per hour of day and province (gated)."""
    return reports.failures_by_province_hour_of_day(_facts(spark, data_dir, "gated"))


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures per province (standard)."""
    return reports.province_totals(_facts(spark, data_dir))


def province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per province (standard)."""
    return reports.province_success_rate(_facts(spark, data_dir))


def province_hour_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per province and calendar hour (standard), to spot regional outages."""
    return reports.province_hour_success_rate(_facts(spark, data_dir))


def measures_by_keys(spark: SparkSession, data_dir: str, keys=("day", "hour_of_day", "province_code")) -> DataFrame:
    """The four measures by a chosen list of fact columns (standard)."""
    return reports.measures_by(_facts(spark, data_dir), list(keys))


def hour_of_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per hour of day (gated)."""
    return reports.hour_of_day_volume(_facts(spark, data_dir, "gated"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per calendar hour (standard)."""
    return reports.hourly_volume(_facts(spark, data_dir))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures per day and hour of day (exact)."""
    return reports.hourly_trend(_facts(spark, data_dir, "exact"))


def failures_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per province over the whole input (exact)."""
    return reports.failures_by_province(_facts(spark, data_dir, "exact"))


def provinces_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """All provinces ranked by orders (standard)."""
    return reports.provinces_by_volume(_facts(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten busiest provinces with their success rate (standard)."""
    return reports.top_provinces(_facts(spark, data_dir), n)


def measures_rollup_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures at minute, hour and day grain (standard)."""
    return reports.measures_rollup_by_time(_facts(spark, data_dir))


# -- logs, dimensions, offsets, audits ----------------------------------------------


def scan_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines parsed with the declared schema, malformed ones kept as corrupt."""
    return _scan_json_log(Tables(data_dir).log_lines(spark))


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field found in the log with its inferred type."""
    return inferred_fields(Tables(data_dir).log_lines(spark))


def sql_success_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose business result is numerically zero, summarised in SQL over a view."""
    register_log(Tables(data_dir).log_lines(spark), "recharge_log")
    return audits.success_summary(spark, "recharge_log")


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, successful amount and successes over the whole log."""
    return audits.overall_totals(_scan_json_log(Tables(data_dir).log_lines(spark), keep=()))


def scan_province_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension read from its text lines (repeated codes left out)."""
    return provinces_from_text(Tables(data_dir).province_lines(spark))


def province_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the province text dictionary left out because their code repeats."""
    return _province_text_rejects(Tables(data_dir).province_lines(spark))


def scan_province_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension from the configured mapping (fails on a repeat)."""
    return Tables(data_dir).provinces(spark)


def offset_ledger(spark: SparkSession, data_dir: str, group_id: str = "grp_monitor") -> DataFrame:
    """Next offset per topic partition for a consumer group."""
    return audits.offset_ledger(Tables(data_dir).messages(spark, for_parsing=False), group_id)


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting offset per group and topic partition from the save history."""
    return _resume_offsets(Tables(data_dir).offset_saves(spark))


def province_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown province codes of recharge notifications, with record counts."""
    tables = Tables(data_dir)
    return audits.province_code_audit(tables.messages(spark), tables.provinces(spark))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: facts, late facts and the longest arrival delay."""
    tables = Tables(data_dir)
    with_arrival = facts.build_facts(tables.messages(spark), tables.provinces(spark), "standard", extra=("broker_ts",))
    return audits.late_arrival_profile(with_arrival)


def reject_reasons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per arrival day and reason (standard profile)."""
    tables = Tables(data_dir)
    classified = facts.classify(tables.messages(spark), tables.provinces(spark), "standard", extra=("broker_ts",))
    return audits.reject_reasons_by_day(classified)


def latency_buckets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard facts per request day in processing-latency buckets."""
    return audits.latency_buckets_by_day(_facts(spark, data_dir))


def renotified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one standard fact, with their distinct request times."""
    return audits.renotified_orders(_facts(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, with their copy count."""
    return audits.repeated_deliveries(Tables(data_dir).messages(spark, for_parsing=False))


def approx_distinct_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and estimated distinct order ids per request day."""
    return audits.approx_distinct_orders_by_day(_facts(spark, data_dir))


def approx_latency_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles per request day."""
    return audits.approx_latency_quantiles_by_day(_facts(spark, data_dir))


# -- orders -------------------------------------------------------------------


def _facts_with(spark: SparkSession, data_dir: str, *extra: str, fields: tuple[str, ...] = ()) -> DataFrame:
    tables = Tables(data_dir)
    return facts.build_facts(tables.messages(spark), tables.provinces(spark), "standard", extra=extra, fields=fields)


def province_outages(spark: SparkSession, data_dir: str, min_failures: int = 5) -> DataFrame:
    """Stretches in which a province's recharges failed without a single success."""
    return orders.province_outages(orders.once_per_payload(_facts_with(spark, data_dir, "payload")), min_failures)


def peak_orders_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day, the most recharges in progress at once, and when."""
    return orders.peak_orders_in_progress(orders.once_per_payload(_facts_with(spark, data_dir, "payload")))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed recharges by request day, result code and interface result."""
    failed = _facts_with(spark, data_dir, fields=("bussinessRst", "interFacRst")).where("success = 0")
    return orders.failure_causes(failed)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each consumer group has not read yet, per partition of its topics."""
    tables = Tables(data_dir)
    return orders.consumer_lag(_resume_offsets(tables.offset_saves(spark)), tables.messages(spark, for_parsing=False))


def volume_against_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per province and hour beside what is usual then, to spot silence and surges."""
    shared_folder(spark)  # names the folder that checkpoints go to
    hourly = reports.measures_by(_facts(spark, data_dir), ["province_code", "province", "hour"])
    return orders.volume_against_usual(hourly.select("province_code", "province", "hour", "orders").checkpoint())

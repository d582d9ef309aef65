"""The recharge fact table, its rejects and the per-record accounting.

A broker record ends in exactly one of three states under a profile:

* ``kept``     it becomes one fact row;
* ``dropped``  it parsed but is not a notification the profile selects;
* rejected     it cannot become a fact; the first failing check names it.

The checks are defined once (:func:`checks`) and used both by the fact
builder, as one filter plus an inner lookup join, and by the classifier,
as a ``CASE`` chain after a left lookup join.  Nothing is collected: both
are single narrow passes over the records plus a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.money import parse_amount
from rechargewatch.functions.times import latency_ms, parse_compact_ts
from rechargewatch.operators.enrich import success_flag, time_bucket_columns
from rechargewatch.operators.filters import interface_ok, service_matches
from rechargewatch.operators.parse import IS_OBJECT, parse_records
from rechargewatch.schema import (
    FACT_COLUMNS,
    RECORD_KEY,
    STANDARD,
    SUCCESS_CODE,
    Profile,
    profile_named,
)

KEPT = "kept"
DROPPED = "dropped"

# Fact columns after the record key.
FACT_VALUES = tuple(c for c in FACT_COLUMNS if c not in RECORD_KEY)


def _prepared(records: DataFrame, profile: Profile, keep: Sequence[str], text_col: str) -> DataFrame:
    """Parsed records with the typed values every check and fact column needs."""
    parsed = parse_records(records, keep, text_col)
    return parsed.withColumns(
        {
            "_match": service_matches(ignore_case=profile.ignore_case),
            "_fee": parse_amount(F.col("chargefee")),
            "request_ts": parse_compact_ts(F.col("requestId")),
            "notify_ts": parse_compact_ts(F.col("receiveNotifyTime"), exact_length=True),
        }
    )


def checks(profile: Profile, match: Column | None = None) -> list[tuple[str, Column]]:
    """Ordered ``(outcome, condition)`` pairs; the first true condition wins.

    ``match`` is the service-match column (``_match`` by default).
    ``unknown_province`` is missing here: it depends on the lookup join and
    is added by the callers at its place (after ``bad_amount``).
    """
    match = F.col("_match") if match is None else match
    result = F.col("bussinessRst")
    fee_checked = F.lit(True) if profile.check_amount_always else (result == F.lit(SUCCESS_CODE))
    steps = [
        ("malformed_json", ~F.col(IS_OBJECT)),
        ("missing_service", F.col("serviceName").isNull()),
        (DROPPED, ~match),
    ]
    if profile.require_interface_ok:
        steps += [
            ("missing_interface_result", F.col("interFacRst").isNull()),
            (DROPPED, ~interface_ok()),
        ]
    steps += [
        ("missing_result", result.isNull()),
        ("bad_amount", fee_checked & F.col("_fee").isNull()),
    ]
    return steps


def _time_checks() -> list[tuple[str, Column]]:
    return [
        ("bad_request_time", F.col("request_ts").isNull()),
        ("bad_notify_time", F.col("notify_ts").isNull()),
    ]


def _latency(profile: Profile) -> Column:
    diff = latency_ms(F.col("request_ts"), F.col("notify_ts"))
    if profile.latency_successes_only:
        diff = F.when(success_flag() == 1, diff).otherwise(F.lit(0).cast("long"))
    return diff


def _passes(steps: list[tuple[str, Column]]) -> Column:
    good = F.lit(True)
    for _, bad in steps:
        good = good & F.coalesce(~bad, F.lit(False))
    return good


def _fact_columns(profile: Profile) -> dict[str, Column]:
    success = success_flag()
    diff = _latency(profile)
    columns = {
        "order_id": F.col("orderId"),
        "success": success,
        "amount": F.when(success == 1, F.col("_fee")).otherwise(F.lit(0).cast("decimal(18,2)")),
        "latency_ms": diff,
        "province_code": F.col("provinceCode"),
    }
    columns.update(time_bucket_columns(F.col("requestId")))
    return columns


def build_facts(
    records: DataFrame,
    provinces: DataFrame,
    profile: Profile | str = "standard",
    extra: Sequence[str] = (),
    key: Sequence[str] = RECORD_KEY,
    text_col: str = "payload",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Fact rows for ``records`` under ``profile``, with ``extra`` record columns.

    ``fields`` names payload fields to keep as they were written.

    ``key`` names the columns identifying a record (broker position by
    default; file name and line number for log files) and ``text_col`` the
    column holding the notification text.  All checks run as one filter
    before the lookup, so rejected and dropped records never reach the join;
    an inner join then removes unknown provinces.
    """
    profile = profile_named(profile)
    keep = tuple(key) + tuple(extra)
    prepared = _prepared(records, profile, keep, text_col)
    valid = prepared.where(_passes(checks(profile) + _time_checks()))
    joined = valid.join(provinces, valid["provinceCode"] == provinces["province_code"], "inner")
    columns = _fact_columns(profile)
    columns.update({"request_ts": valid["request_ts"], "notify_ts": valid["notify_ts"]})
    columns["province"] = provinces["province"]
    columns["province_code"] = valid["provinceCode"]
    return joined.select(*key, *[columns[c].alias(c) for c in FACT_VALUES], *extra, *fields)


def profile_flags(
    records: DataFrame,
    provinces: DataFrame,
    profiles: Sequence[Profile | str] = ("standard", "gated", "exact"),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Records kept by at least one profile, with per-profile flags.

    Each record is parsed and checked once.  Columns: the record key, ``extra``
    record columns, the fact columns (latency as under ``standard``), and for every profile
    ``_ok_<name>`` (kept by that profile) and ``_latency_<name>``.  Plain
    boolean columns keep the whole projection inside generated code.
    """
    chosen = [profile_named(p) for p in profiles]
    parsed = parse_records(records, (*RECORD_KEY, *extra))
    prepared = parsed.withColumns(
        {
            "_match_ci": service_matches(ignore_case=True),
            "_match_cs": service_matches(ignore_case=False),
            "_fee": parse_amount(F.col("chargefee")),
            "request_ts": parse_compact_ts(F.col("requestId")),
            "notify_ts": parse_compact_ts(F.col("receiveNotifyTime"), exact_length=True),
        }
    )
    flags = {}
    for p in chosen:
        match = F.col("_match_ci") if p.ignore_case else F.col("_match_cs")
        flags[f"_ok_{p.name}"] = _passes(checks(p, match) + _time_checks())
        flags[f"_latency_{p.name}"] = _latency(p)
    flagged = prepared.withColumns(flags)
    any_kept = F.lit(False)
    for p in chosen:
        any_kept = any_kept | F.col(f"_ok_{p.name}")
    valid = flagged.where(any_kept)
    joined = valid.join(provinces, valid["provinceCode"] == provinces["province_code"], "inner").drop(
        provinces["province_code"]
    )
    of_profiles = [c for p in chosen for c in (f"_ok_{p.name}", f"_latency_{p.name}")]
    return joined.withColumns(_fact_columns(STANDARD)).select(*RECORD_KEY, *extra, *FACT_VALUES, *of_profiles)


def facts_by_profile(
    records: DataFrame, provinces: DataFrame, profiles: Sequence[Profile | str] = ("standard", "gated", "exact")
) -> DataFrame:
    """Fact rows of several profiles from one parse: ``profile`` plus fact columns.

    A record yields one row per profile that keeps it (a fixed fan-out of
    at most one row per profile).
    """
    names = [profile_named(p).name for p in profiles]
    flagged = profile_flags(records, provinces, profiles)
    options = F.array(
        *[
            F.struct(F.lit(n).alias("profile"), F.col(f"_ok_{n}").alias("_ok"), F.col(f"_latency_{n}").alias("_lat"))
            for n in names
        ]
    )
    values = [c for c in FACT_VALUES if c != "latency_ms"]
    rows = flagged.select(*RECORD_KEY, *values, F.inline(options)).where(F.col("_ok"))
    return rows.select("profile", *RECORD_KEY, *values, F.col("_lat").alias("latency_ms")).select(
        "profile", *RECORD_KEY, *FACT_VALUES
    )


def recharge_facts(records: DataFrame, provinces: DataFrame, profile: Profile | str = "standard") -> DataFrame:
    """The recharge fact table (see ``schema.FACT_COLUMNS``) under ``profile``."""
    return build_facts(records, provinces, profile)


def classify(
    records: DataFrame,
    provinces: DataFrame,
    profile: Profile | str = "standard",
    extra: Sequence[str] = ("payload",),
    key: Sequence[str] = RECORD_KEY,
    text_col: str = "payload",
) -> DataFrame:
    """Every record with its ``outcome``: ``kept``, ``dropped`` or a reject reason.

    Fact columns are filled for kept records.  Used where several outputs
    (facts, rejects, accounting) come from one pass.
    """
    profile = profile_named(profile)
    keep = tuple(key) + tuple(extra)
    prepared = _prepared(records, profile, keep, text_col)
    dim = provinces.select("province_code", "province")
    joined = prepared.join(dim, prepared["provinceCode"] == dim["province_code"], "left").drop(
        dim["province_code"]
    )
    steps = checks(profile) + [("unknown_province", F.col("province").isNull())] + _time_checks()
    outcome = F.lit(KEPT)
    for name, bad in reversed(steps):
        outcome = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(outcome)
    kept = F.col("outcome") == F.lit(KEPT)
    columns = dict(_fact_columns(profile))
    columns.update({name: F.col(name) for name in ("request_ts", "notify_ts", "province")})
    facts = {name: F.when(kept, col) for name, col in columns.items()}
    return joined.withColumn("outcome", outcome).withColumns(facts).select(*key, *FACT_VALUES, *extra, "outcome")


def text_for_rejects_only(classified: DataFrame, text_col: str = "payload") -> DataFrame:
    """Blank the record text except on rejected records.

    Kept and dropped records never need their text again, so a classified
    frame kept in memory for several outputs stays small (most records are
    kept, and payloads can be kilobytes).
    """
    rejected = ~F.col("outcome").isin(KEPT, DROPPED)
    return classified.withColumn(text_col, F.when(rejected, F.col(text_col)))


def kept_facts(classified: DataFrame, extra: Sequence[str] = (), key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The fact rows of a classified frame."""
    return classified.where(F.col("outcome") == F.lit(KEPT)).select(*key, *FACT_VALUES, *extra)


def rejects_of(classified: DataFrame, key: Sequence[str] = RECORD_KEY, text_col: str = "payload") -> DataFrame:
    """The rejected records of a classified frame, with their reason."""
    return classified.where(~F.col("outcome").isin(KEPT, DROPPED)).select(
        *key, text_col, F.col("outcome").alias("reason")
    )


def rejected_events(
    records: DataFrame,
    provinces: DataFrame,
    profile: Profile | str = "standard",
    on_error: str = "quarantine",
) -> DataFrame:
    """Records that cannot become facts, with the first reason each fails.

    ``on_error='fail'`` instead stops the job at the first rejected record,
    as a strict pipeline would; the error names the record and reason.
    """
    rejects = rejects_of(classify(records, provinces, profile))
    if on_error == "quarantine":
        return rejects
    if on_error != "fail":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    message = F.concat_ws(
        " ", F.lit("rejected record"), F.col("topic"), F.col("kafka_partition").cast("string"),
        F.col("kafka_offset").cast("string"), F.col("reason"),
    )
    return rejects.withColumn("reason", F.raise_error(message).cast("string"))


def ingest_accounting(records: DataFrame, provinces: DataFrame, profile: Profile | str = "standard") -> DataFrame:
    """Records per ``(topic, kafka_partition, outcome)``; every record counted once.

    A two-phase aggregation: partial counts per task, then one small shuffle
    keyed by partition and outcome.
    """
    classified = classify(records, provinces, profile, extra=())
    return classified.groupBy("topic", "kafka_partition", "outcome").agg(F.count(F.lit(1)).alias("records"))

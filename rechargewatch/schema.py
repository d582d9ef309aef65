"""Schemas, column lists and the three validation profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight notification fields the jobs read, in payload spelling (JSON keys
# are matched case-sensitively).
EVENT_FIELDS = (
    "orderId",
    "serviceName",
    "bussinessRst",
    "interFacRst",
    "chargefee",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
)

# Every field is read as text: a JSON string keeps its decoded value, a bare
# number keeps its literal text, so no value is lost before validation.
EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

# Identity of a broker record.
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

PROVINCE_SCHEMA = T.StructType(
    [
        T.StructField("province_code", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
    ]
)

FACT_COLUMNS = (
    "topic",
    "kafka_partition",
    "kafka_offset",
    "order_id",
    "request_ts",
    "notify_ts",
    "day",
    "hour",
    "minute",
    "hour_of_day",
    "minute_of_hour",
    "province_code",
    "province",
    "success",
    "amount",
    "latency_ms",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("request_ts", T.TimestampNTZType(), True),
        T.StructField("notify_ts", T.TimestampNTZType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("hour", T.StringType(), True),
        T.StructField("minute", T.StringType(), True),
        T.StructField("hour_of_day", T.StringType(), True),
        T.StructField("minute_of_hour", T.StringType(), True),
        T.StructField("province_code", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("success", T.IntegerType(), True),
        T.StructField("amount", T.DecimalType(18, 2), True),
        T.StructField("latency_ms", T.LongType(), True),
    ]
)

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The name of a recharge notification in serviceName.
RECHARGE_SERVICE = "reChargeNotifyReq"

# Result code meaning success, for both the business and the interface result.
SUCCESS_CODE = "0000"

# Reasons a record is rejected, in the order they are checked.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_interface_result",
    "missing_result",
    "bad_amount",
    "unknown_province",
    "bad_request_time",
    "bad_notify_time",
)


@dataclass(frozen=True)
class Profile:
    """How strictly notifications are selected and measured.

    ``ignore_case``          match the service name ignoring ASCII case
    ``require_interface_ok`` also require ``interFacRst = '0000'``
    ``check_amount_always``  validate the fee on every row, not only successes
    ``latency_successes_only`` count latency only for successful orders
    ``daily_count_field``    name of the order counter in the daily hash
    """

    name: str
    ignore_case: bool
    require_interface_ok: bool
    check_amount_always: bool
    latency_successes_only: bool
    daily_count_field: str


STANDARD = Profile("standard", True, False, False, False, "count")
GATED = Profile("gated", True, True, False, False, "total")
EXACT = Profile("exact", False, False, True, True, "count")

PROFILES = {p.name: p for p in (STANDARD, GATED, EXACT)}


def profile_named(profile: str | Profile) -> Profile:
    """Return the profile object for a name, or the profile itself."""
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}") from None

"""Per-notification derived columns: outcome, time keys, latency, province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.money import parse_amount
from rechargewatch.functions.times import latency_ms, parse_compact_ts
from rechargewatch.schema import SUCCESS_CODE

def success_flag() -> Column:
    """1 when bussinessRst is exactly '0000', 0 for other text, NULL when absent."""
    result = F.col("bussinessRst")
    return F.when(result.isNotNull(), (result == F.lit(SUCCESS_CODE)).cast("int"))


def with_outcome(events: DataFrame) -> DataFrame:
    """Add ``success`` and ``amount`` (the fee for successes, 0.00 for failures)."""
    success = success_flag()
    amount = (
        F.when(success == 1, parse_amount(F.col("chargefee")))
        .when(success == 0, F.lit(0).cast("decimal(18,2)"))
    )
    return events.withColumns({"success": success, "amount": amount})


def time_bucket_columns(request_id: Column) -> dict[str, Column]:
    """Plain 1-based substrings of the request id: day, hour, minute, HH, mm."""
    return {
        "day": F.substring(request_id, 1, 8),
        "hour": F.substring(request_id, 1, 10),
        "minute": F.substring(request_id, 1, 12),
        "hour_of_day": F.substring(request_id, 9, 2),
        "minute_of_hour": F.substring(request_id, 11, 2),
    }


def with_time_buckets(events: DataFrame) -> DataFrame:
    """Add the five time keys cut from ``requestId`` without validation."""
    return events.withColumns(time_bucket_columns(F.col("requestId")))


def with_latency(events: DataFrame) -> DataFrame:
    """Add ``request_ts``, ``notify_ts`` and ``latency_ms`` (negatives kept)."""
    request_ts = parse_compact_ts(F.col("requestId"))
    notify_ts = parse_compact_ts(F.col("receiveNotifyTime"), exact_length=True)
    return events.withColumns({"request_ts": request_ts, "notify_ts": notify_ts}).withColumn(
        "latency_ms", latency_ms(F.col("request_ts"), F.col("notify_ts"))
    )


def with_province(events: DataFrame, provinces: DataFrame, how: str = "left") -> DataFrame:
    """Look up the province name of ``provinceCode`` (exact match).

    ``provinces`` must hold one row per code (both loaders ensure it), so a
    left join returns exactly one row per input row.  Spark broadcasts it by
    its own size estimate.
    """
    dim = provinces.select("province_code", "province")
    return events.join(dim, events["provinceCode"] == dim["province_code"], how).drop(dim["province_code"])

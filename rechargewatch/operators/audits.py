"""Data-quality audits and monitoring aids around the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.money import parse_amount
from rechargewatch.functions.times import epoch_millis_ntz
from rechargewatch.operators.filters import service_matches
from rechargewatch.operators.parse import parse_events
from rechargewatch.schema import SUCCESS_CODE

_MS_PER_DAY = 86_400_000


def offset_ledger(records: DataFrame, group_id: str) -> DataFrame:
    """Next offset to read per topic partition: the largest offset seen plus 1.

    Counts every record, before any parsing or filtering.
    """
    return records.groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("next_offset")
    ).select(F.lit(group_id).alias("group_id"), "topic", "kafka_partition", "next_offset")


def advance_ledger(previous: DataFrame | None, batch_ledger: DataFrame) -> DataFrame:
    """The offset ledger after a batch: per partition, the further position.

    ``previous`` is the ledger before the batch (None at the start) and
    ``batch_ledger`` the :func:`offset_ledger` of the batch's records.
    Partitions the batch did not touch keep their saved position.
    """
    combined = batch_ledger if previous is None else previous.unionByName(batch_ledger)
    keys = ("group_id", "topic", "kafka_partition")
    return combined.groupBy(*keys).agg(F.max("next_offset").alias("next_offset"))


def province_code_audit(records: DataFrame, provinces: DataFrame) -> DataFrame:
    """Province codes of recharge notifications that the mapping does not know.

    One row per unknown code (NULL is one of them) with its record count.
    Codes are counted first (partial counts before the shuffle), then the
    few distinct codes are anti-joined against the dimension.
    """
    events = parse_events(records).where(service_matches())
    codes = events.groupBy("provinceCode").agg(F.count(F.lit(1)).alias("records"))
    dim = provinces.select("province_code")
    unknown = codes.join(dim, codes["provinceCode"] == dim["province_code"], "left_anti")
    return unknown.select(F.col("provinceCode").alias("province_code"), "records")


def reject_reasons_by_day(classified: DataFrame) -> DataFrame:
    """Rejected records per arrival day (UTC) and reason, from a classified frame.

    A trend of feed quality: which kinds of bad records arrive, and when.
    ``classified`` must carry ``broker_ts``; the arrival day is its UTC date.
    """
    rejected = classified.where(~F.col("outcome").isin("kept", "dropped"))
    epoch_day = F.floor(F.unix_millis(F.col("broker_ts")) / F.lit(_MS_PER_DAY)).cast("int")
    return (
        rejected.groupBy(epoch_day.alias("_day"), F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.date_format(F.date_from_unix_date("_day"), "yyyyMMdd").alias("arrival_day"), "reason", "records")
    )


# Upper bounds (exclusive, in milliseconds) of the latency buckets, in order;
# negative latencies form their own bucket.
LATENCY_BUCKETS = (("under_1s", 1_000), ("1s_to_5s", 5_000), ("5s_to_60s", 60_000))


def latency_buckets_by_day(facts: DataFrame) -> DataFrame:
    """Facts per request day in latency buckets: negative, <1 s, 1-5 s, 5-60 s, >=60 s.

    One aggregation of conditional counts per day (no fan-out).
    """
    latency = F.col("latency_ms")
    counts = [F.count_if(latency < 0).alias("negative")]
    lower = F.lit(0)
    for name, upper in LATENCY_BUCKETS:
        counts.append(F.count_if((latency >= lower) & (latency < upper)).alias(name))
        lower = F.lit(upper)
    counts.append(F.count_if(latency >= lower).alias("over_60s"))
    return facts.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), *counts)


def renotified_orders(facts: DataFrame) -> DataFrame:
    """Order ids carried by more than one fact: repeats or re-notifications.

    ``facts`` counts the facts with the id and ``request_times`` their
    distinct request times (more than one means different notifications,
    not a repeated delivery).  NULL ids are not orders of their own.
    """
    return (
        facts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("request_ts").alias("request_times"))
        .where(F.col("facts") >= 2)
    )


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Payload texts delivered more than once, with the number of copies.

    Comparison is exact, but full texts (often kilobytes) are shuffled only
    for likely repeats: a first aggregation counts ``(xxhash64, length)``
    pairs -- 12 bytes per record through the shuffle -- and a semi-join keeps
    the records whose pair was seen twice or more.  Hash collisions are
    harmless because the final grouping compares the texts themselves.
    Partial counting before each shuffle keeps a payload repeated millions of
    times to one row per task.
    """
    keyed = records.where(F.col("payload").isNotNull()).select(
        "payload", F.xxhash64("payload").alias("_h"), F.length("payload").alias("_n")
    )
    counted = keyed.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c"))
    likely = keyed.join(counted.where(F.col("_c") >= 2), ["_h", "_n"], "left_semi")
    return likely.groupBy("payload").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_arrival_profile(facts_with_arrival: DataFrame) -> DataFrame:
    """Per request day: facts, facts that arrived after their day, longest delay.

    ``facts_with_arrival`` holds fact rows plus the record's ``broker_ts``
    (an instant, read here as UTC wall-clock).  All arithmetic is on epoch
    milliseconds, so the session time zone does not matter.
    """
    arrival_ms = F.unix_millis(F.col("broker_ts"))
    request_ms = epoch_millis_ntz(F.col("request_ts"))
    frame = facts_with_arrival.select(
        "day",
        F.floor(arrival_ms / _MS_PER_DAY).alias("_arrival_day"),
        F.floor(request_ms / _MS_PER_DAY).alias("_request_day"),
        (arrival_ms - request_ms).alias("_delay"),
    )
    return frame.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_arrival_day") > F.col("_request_day")).alias("late_orders"),
        F.max("_delay").alias("max_delay_ms"),
    )


def approx_distinct_orders_by_day(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact facts and estimated distinct order ids (HyperLogLog++) per day."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("order_id", rsd=relative_error).alias("distinct_orders"),
    )


def approx_latency_quantiles_by_day(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per request day.

    ``percentile_approx`` keeps a bounded sketch per day and task, so a hot
    day never gathers its raw values in one place; the rank error is at
    most ``1 / accuracy`` of the day's facts.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return facts.groupBy("day").agg(q.alias("_q")).select(
        "day",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p95_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    )


def running_totals(events: DataFrame) -> DataFrame:
    """Records, successful amount and successes over parsed events (any service).

    The aggregation behind both the batch log totals and the streaming
    running totals.  Always one row; an empty input gives zeros.
    """
    ok = F.col("bussinessRst") == F.lit(SUCCESS_CODE)
    amount = F.coalesce(F.sum(F.when(ok, parse_amount(F.col("chargefee")))), F.lit(0))
    return events.agg(
        F.count(F.lit(1)).alias("orders"),
        amount.cast("decimal(28,2)").alias("amount"),
        F.count_if(ok).alias("successes"),
    )


def overall_totals(log_rows: DataFrame) -> DataFrame:
    """Running totals over the parsed rows of ``scan_json_log``; corrupt lines skipped."""
    return running_totals(log_rows.where(F.col("corrupt_record").isNull()))


SUCCESS_SUMMARY_SQL = r"""
SELECT count(orderId) AS orders,
       CAST(sum(CASE WHEN chargefee RLIKE r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z'
                     THEN try_cast(chargefee AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS amount,
       count(*) AS successes
FROM {view}
WHERE bussinessRst RLIKE r'^\s*[+-]?0+\s*\z'
"""


def success_summary(spark, view: str) -> DataFrame:
    """Rows whose business result is numerically zero, summarised in SQL.

    '0000', '0' and '00' all count.  ``orders`` counts non-NULL order ids,
    ``successes`` all selected rows, ``amount`` their numeric fees.  A log
    without such rows gives (0, NULL, 0).
    """
    return spark.sql(SUCCESS_SUMMARY_SQL.format(view=view))

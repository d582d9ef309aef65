"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names (``topup_messages``, ``province_codes``, ...).
The test suite runs them with DuckDB and compares the Spark jobs' output,
so the rules are written down twice, independently, in two engines.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FIELDS = (
    "orderId",
    "serviceName",
    "bussinessRst",
    "interFacRst",
    "chargefee",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
)


def _clean(text: str) -> str:
    return f"trim(CASE WHEN starts_with({text}, chr(65279)) THEN substr({text}, 2) ELSE {text} END, {_WS})"


def _parsed(source: str, text: str, keep: str) -> str:
    """Rows of ``source`` with is_object and the eight fields of ``text``."""
    fields = ",\n       ".join(
        f"json_extract_string(CASE WHEN is_object THEN clean END, '$.{name}') AS {name}" for name in _FIELDS
    )
    return f"""
  cleaned AS (
    SELECT {keep}, {text} AS raw_text, {_clean(text)} AS clean FROM {source}
  ),
  objects AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(clean) THEN clean END) = 'OBJECT', false) AS is_object FROM cleaned
  ),
  parsed AS (
    SELECT *,
       {fields}
    FROM objects
  )"""


_MESSAGE_KEEP = "topic, kafka_partition, kafka_offset, broker_ts"

_TS17 = "try_strptime({x}, '%Y%m%d%H%M%S%g')"


def _prepared() -> str:
    request = _TS17.format(x="substr(requestId, 1, 17)")
    notify = _TS17.format(x="receiveNotifyTime")
    return f"""
  prepared AS (
    SELECT *,
       translate(serviceName, '{_UPPER}', '{_LOWER}') = 'rechargenotifyreq' AS match_ci,
       serviceName = 'reChargeNotifyReq' AS match_cs,
       CASE WHEN regexp_full_match(chargefee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN try_cast(chargefee AS DECIMAL(18,2)) END AS fee,
       CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{{17}}') THEN {request} END AS request_ts,
       CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{{17}}') THEN {notify} END AS notify_ts
    FROM parsed
  )"""


def _classified(profile: str, dimension: str = "province_codes") -> str:
    match = "match_cs" if profile == "exact" else "match_ci"
    fee_checked = "true" if profile == "exact" else "bussinessRst = '0000'"
    gated = (
        """
            WHEN interFacRst IS NULL THEN 'missing_interface_result'
            WHEN interFacRst <> '0000' THEN 'dropped'"""
        if profile == "gated"
        else ""
    )
    return f"""
  classified AS (
    SELECT p.*, c.province,
       CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN serviceName IS NULL THEN 'missing_service'
            WHEN NOT {match} THEN 'dropped'{gated}
            WHEN bussinessRst IS NULL THEN 'missing_result'
            WHEN {fee_checked} AND fee IS NULL THEN 'bad_amount'
            WHEN c.province IS NULL THEN 'unknown_province'
            WHEN request_ts IS NULL THEN 'bad_request_time'
            WHEN notify_ts IS NULL THEN 'bad_notify_time'
            ELSE 'kept' END AS outcome
    FROM prepared p LEFT JOIN {dimension} c ON p.provinceCode = c.province_code
  )"""


def _facts(profile: str, keep: str) -> str:
    latency = "epoch_ms(notify_ts) - epoch_ms(request_ts)"
    if profile == "exact":
        latency = f"CASE WHEN bussinessRst = '0000' THEN {latency} ELSE 0 END"
    return f"""
  facts AS (
    SELECT {keep}, orderId AS order_id, request_ts, notify_ts,
       substr(requestId, 1, 8) AS day, substr(requestId, 1, 10) AS hour, substr(requestId, 1, 12) AS minute,
       substr(requestId, 9, 2) AS hour_of_day, substr(requestId, 11, 2) AS minute_of_hour,
       provinceCode AS province_code, province,
       CASE WHEN bussinessRst = '0000' THEN 1 ELSE 0 END AS success,
       CAST(CASE WHEN bussinessRst = '0000' THEN fee ELSE 0 END AS DECIMAL(18,2)) AS amount,
       CAST({latency} AS BIGINT) AS latency_ms,
       outcome
    FROM classified WHERE outcome = 'kept'
  )"""


def _with_facts(
    profile: str,
    source: str = "topup_messages",
    text: str = "payload",
    keep: str = _MESSAGE_KEEP,
    dimension: str = "province_codes",
) -> str:
    return "WITH" + ",".join(
        [_parsed(source, text, keep), _prepared(), _classified(profile, dimension), _facts(profile, keep)]
    )


def daily_overview_sql(source: str = "topup_messages", text: str = "payload", keep: str = _MESSAGE_KEEP) -> str:
    """Standard daily overview of the notifications held in ``source.text``."""
    return _with_facts("standard", source, text, keep) + f"\nSELECT day, {_MEASURES} FROM facts GROUP BY day"


def _with_classified(profile: str) -> str:
    return "WITH" + ",".join([_parsed("topup_messages", "payload", _MESSAGE_KEEP), _prepared(), _classified(profile)])


_FACT_COLS = (
    "topic, kafka_partition, kafka_offset, order_id, request_ts, notify_ts, day, hour, minute, hour_of_day, "
    "minute_of_hour, province_code, province, success, amount, latency_ms"
)

_MEASURES = (
    "count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, "
    "CAST(sum(success) AS BIGINT) AS successes, CAST(sum(latency_ms) AS BIGINT) AS latency_ms"
)

_FAILURES = "CAST(count(*) - sum(success) AS BIGINT) AS failures"

_PCT = "CAST((2000 * sum(success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10"
_ALL = "CAST(sum(success) // count(*) AS INTEGER)"

_PARSED_EVENTS = (
    "WITH" + _parsed("topup_messages", "payload", _MESSAGE_KEEP) + "\n"
)
_EVENT_COLS = "topic, kafka_partition, kafka_offset, " + ", ".join(_FIELDS)
_CI = f"translate(serviceName, '{_UPPER}', '{_LOWER}') = 'rechargenotifyreq'"

PARSE_EVENTS_SQL = _PARSED_EVENTS + f"SELECT {_EVENT_COLS} FROM parsed WHERE is_object"

FILTER_SERVICE_SQL = _PARSED_EVENTS + f"SELECT {_EVENT_COLS} FROM parsed WHERE is_object AND {_CI}"

FILTER_INTERFACE_OK_SQL = (
    _PARSED_EVENTS + f"SELECT {_EVENT_COLS} FROM parsed WHERE is_object AND {_CI} AND interFacRst = '0000'"
)

ORDER_OUTCOMES_SQL = _PARSED_EVENTS + f"""
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN bussinessRst IS NULL THEN NULL WHEN bussinessRst = '0000' THEN 1 ELSE 0 END AS success,
       CAST(CASE WHEN bussinessRst IS NULL THEN NULL
                 WHEN bussinessRst = '0000' THEN
                   CASE WHEN regexp_full_match(chargefee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                        THEN try_cast(chargefee AS DECIMAL(18,2)) END
                 ELSE 0 END AS DECIMAL(18,2)) AS amount
FROM parsed WHERE is_object AND {_CI}"""

ORDER_TIME_BUCKETS_SQL = _PARSED_EVENTS + f"""
SELECT topic, kafka_partition, kafka_offset,
       substr(requestId, 1, 8) AS day, substr(requestId, 1, 10) AS hour, substr(requestId, 1, 12) AS minute,
       substr(requestId, 9, 2) AS hour_of_day, substr(requestId, 11, 2) AS minute_of_hour
FROM parsed WHERE is_object AND {_CI}"""

ORDER_LATENCY_SQL = "WITH" + ",".join([_parsed("topup_messages", "payload", _MESSAGE_KEEP), _prepared()]) + f"""
SELECT topic, kafka_partition, kafka_offset, request_ts, notify_ts,
       epoch_ms(notify_ts) - epoch_ms(request_ts) AS latency_ms
FROM prepared WHERE is_object AND {_CI}"""

JOIN_PROVINCE_SQL = _PARSED_EVENTS + f"""
SELECT p.topic, p.kafka_partition, p.kafka_offset, p.provinceCode, c.province
FROM parsed p LEFT JOIN province_codes c ON p.provinceCode = c.province_code
WHERE p.is_object AND {_CI.replace('serviceName', 'p.serviceName')}"""

RECHARGE_FACTS_SQL = _with_facts("standard") + f"\nSELECT {_FACT_COLS} FROM facts"
RECHARGE_FACTS_GATED_SQL = _with_facts("gated") + f"\nSELECT {_FACT_COLS} FROM facts"
RECHARGE_FACTS_EXACT_SQL = _with_facts("exact") + f"\nSELECT {_FACT_COLS} FROM facts"

REJECTED_EVENTS_SQL = _with_classified("standard") + """
SELECT topic, kafka_partition, kafka_offset, raw_text AS payload, outcome AS reason
FROM classified WHERE outcome NOT IN ('kept', 'dropped')"""

MONITOR_QUARANTINE_SQL = REJECTED_EVENTS_SQL

INGEST_ACCOUNTING_SQL = _with_classified("standard") + """
SELECT topic, kafka_partition, outcome, count(*) AS records FROM classified GROUP BY ALL"""

DAILY_OVERVIEW_SQL = daily_overview_sql()

DAILY_OVERVIEW_BY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS profile, * FROM ({_with_facts(p)}\nSELECT day, {_MEASURES} FROM facts GROUP BY day)"
    for p in ("standard", "gated", "exact")
)

REPORT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS profile, * FROM "
    f"({_with_facts(p)}\nSELECT minute, province_code, province, {_MEASURES} FROM facts GROUP BY ALL)"
    for p in ("standard", "gated", "exact")
)

ORDERS_PER_MINUTE_SQL = _with_facts("standard") + "\nSELECT minute, count(*) AS orders FROM facts GROUP BY minute"

ORDERS_PER_MINUTE_OF_HOUR_SQL = (
    _with_facts("gated") + "\nSELECT minute_of_hour, count(*) AS orders FROM facts GROUP BY minute_of_hour"
)

MINUTE_REVENUE_SQL = _with_facts("exact") + """
SELECT day, hour_of_day, minute_of_hour, CAST(sum(success) AS BIGINT) AS successes,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM facts GROUP BY ALL"""

FAILURES_BY_PROVINCE_HOUR_SQL = _with_facts("standard") + f"\nSELECT province, hour, {_FAILURES} FROM facts GROUP BY ALL"

FAILURES_BY_PROVINCE_HOUR_OF_DAY_SQL = (
    _with_facts("gated") + f"\nSELECT hour_of_day, province, {_FAILURES} FROM facts GROUP BY ALL"
)

PROVINCE_TOTALS_SQL = _with_facts("standard") + f"\nSELECT province_code, province, {_MEASURES} FROM facts GROUP BY ALL"

PROVINCE_SUCCESS_RATE_SQL = _with_facts("standard") + f"""
SELECT province_code, province, count(*) AS orders, {_PCT} AS success_pct, {_ALL} AS all_succeeded
FROM facts GROUP BY ALL"""

PROVINCE_HOUR_SUCCESS_RATE_SQL = _with_facts("standard") + f"""
SELECT province_code, province, hour, count(*) AS orders, {_PCT} AS success_pct FROM facts GROUP BY ALL"""

MEASURES_BY_KEYS_SQL = (
    _with_facts("standard") + f"\nSELECT day, hour_of_day, province_code, {_MEASURES} FROM facts GROUP BY ALL"
)

HOUR_OF_DAY_VOLUME_SQL = _with_facts("gated") + """
SELECT hour_of_day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM facts GROUP BY ALL"""

HOURLY_VOLUME_SQL = _with_facts("standard") + """
SELECT hour, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM facts GROUP BY ALL"""

HOURLY_TREND_SQL = _with_facts("exact") + f"\nSELECT day, hour_of_day, {_MEASURES} FROM facts GROUP BY ALL"

FAILURES_BY_PROVINCE_SQL = (
    _with_facts("exact") + f"\nSELECT province_code, province, {_FAILURES} FROM facts GROUP BY ALL"
)

PROVINCES_BY_VOLUME_SQL = _with_facts("standard") + """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province_code) AS INTEGER) AS position, *
FROM (SELECT province_code, province, count(*) AS orders FROM facts GROUP BY ALL)"""

TOP_PROVINCES_SQL = _with_facts("standard") + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY orders DESC, province_code) AS INTEGER) AS position, *
  FROM (SELECT province_code, province, count(*) AS orders, {_PCT} AS success_pct, {_ALL} AS all_succeeded
        FROM facts GROUP BY ALL)
) WHERE position <= 10"""

MEASURES_ROLLUP_BY_TIME_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_with_facts('standard')}\nSELECT '{grain}' AS grain, {grain} AS bucket, {_MEASURES} "
    f"FROM facts GROUP BY {grain})"
    for grain in ("day", "hour", "minute")
)

_LOG_PARSED = "WITH" + _parsed("topup_log_lines", "line", "file_name, line_no") + "\n"

SCAN_JSON_LOG_SQL = _LOG_PARSED + """
SELECT file_name, line_no, orderId, serviceName, bussinessRst, interFacRst, chargefee, provinceCode, requestId,
       receiveNotifyTime, CASE WHEN NOT is_object THEN raw_text END AS corrupt_record
FROM parsed WHERE clean <> ''"""

OVERALL_TOTALS_SQL = _LOG_PARSED + """
SELECT count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN bussinessRst = '0000'
                              AND regexp_full_match(chargefee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                              THEN try_cast(chargefee AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE bussinessRst = '0000') AS successes
FROM parsed WHERE is_object"""

SCAN_PROVINCE_TEXT_SQL = f"""
WITH lines AS (
  SELECT line_no, {_clean('line')} AS t FROM province_lines
), split AS (
  SELECT line_no, regexp_extract(t, '^(\\S+)', 1) AS province_code,
         trim(regexp_replace(t, '^\\S+', ''), {_WS}) AS province
  FROM lines WHERE t <> ''
)
SELECT province_code, any_value(province) AS province FROM split GROUP BY province_code HAVING count(*) = 1"""

PROVINCE_TEXT_REJECTS_SQL = f"""
WITH lines AS (
  SELECT line_no, line, {_clean('line')} AS t FROM province_lines
), split AS (
  SELECT line_no, line, regexp_extract(t, '^(\\S+)', 1) AS province_code FROM lines WHERE t <> ''
)
SELECT line_no, line, province_code, 'repeated_code' AS reason
FROM split WHERE province_code IN (SELECT province_code FROM split GROUP BY province_code HAVING count(*) > 1)"""

DAILY_OVERVIEW_TEXT_DIMENSION_SQL = _with_facts(
    "standard", dimension=f"({SCAN_PROVINCE_TEXT_SQL})"
) + f"\nSELECT day, {_MEASURES} FROM facts GROUP BY day"

SCAN_PROVINCE_MAPPING_SQL = "SELECT province_code, province FROM province_codes"

OFFSET_LEDGER_SQL = """
SELECT 'grp_monitor' AS group_id, topic, kafka_partition, max(kafka_offset) + 1 AS next_offset
FROM topup_messages GROUP BY ALL"""

RESUME_OFFSETS_SQL = """
WITH s AS (
  SELECT group_id, regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 1) AS topic,
         CAST(regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS kafka_partition,
         saved_at, CAST(next_offset AS BIGINT) AS next_offset
  FROM offset_saves
)
SELECT group_id, topic, kafka_partition, arg_max(next_offset, (saved_at, next_offset)) AS next_offset
FROM s GROUP BY ALL"""

PROVINCE_CODE_AUDIT_SQL = _PARSED_EVENTS + f"""
SELECT provinceCode AS province_code, count(*) AS records
FROM parsed WHERE is_object AND {_CI}
  AND (provinceCode IS NULL OR provinceCode NOT IN (SELECT province_code FROM province_codes))
GROUP BY ALL"""

LATE_ARRIVAL_PROFILE_SQL = _with_facts("standard") + """
SELECT day, count(*) AS orders,
       count(*) FILTER (WHERE floor(epoch_ms(broker_ts) / 86400000) > floor(epoch_ms(request_ts) / 86400000))
         AS late_orders,
       max(epoch_ms(broker_ts) - epoch_ms(request_ts)) AS max_delay_ms
FROM facts GROUP BY day"""

REJECT_REASONS_BY_DAY_SQL = _with_classified("standard") + """
SELECT strftime(CAST(broker_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS arrival_day, outcome AS reason,
       count(*) AS records
FROM classified WHERE outcome NOT IN ('kept', 'dropped') GROUP BY ALL"""

LATENCY_BUCKETS_BY_DAY_SQL = _with_facts("standard") + """
SELECT day, count(*) AS orders,
       count(*) FILTER (WHERE latency_ms < 0) AS negative,
       count(*) FILTER (WHERE latency_ms >= 0 AND latency_ms < 1000) AS under_1s,
       count(*) FILTER (WHERE latency_ms >= 1000 AND latency_ms < 5000) AS "1s_to_5s",
       count(*) FILTER (WHERE latency_ms >= 5000 AND latency_ms < 60000) AS "5s_to_60s",
       count(*) FILTER (WHERE latency_ms >= 60000) AS over_60s
FROM facts GROUP BY day"""

RENOTIFIED_ORDERS_SQL = _with_facts("standard") + """
SELECT order_id, count(*) AS facts, count(DISTINCT request_ts) AS request_times
FROM facts WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

REPEATED_DELIVERIES_SQL = """
SELECT payload, count(*) AS copies FROM topup_messages WHERE payload IS NOT NULL
GROUP BY payload HAVING count(*) >= 2"""



def _daily_counter_rows(count_field: str) -> str:
    return f""",
  d AS (SELECT day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
               CAST(sum(success) AS BIGINT) AS successes, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
        FROM facts GROUP BY day)
SELECT day AS key, '{count_field}' AS field, CAST(orders AS VARCHAR) AS value FROM d
UNION ALL SELECT day, 'money', CAST(amount AS VARCHAR) FROM d
UNION ALL SELECT day, 'success', CAST(successes AS VARCHAR) FROM d
UNION ALL SELECT day, 'time', CAST(latency_ms AS VARCHAR) FROM d"""


_MINUTE_KEY_ROWS = """
SELECT minute AS key, CAST(NULL AS VARCHAR) AS field, CAST(count(*) AS VARCHAR) AS value FROM facts GROUP BY ALL"""

_MINUTE_HASH_ROWS = """
SELECT 'Minutre' AS key, minute_of_hour AS field, CAST(count(*) AS VARCHAR) AS value FROM facts GROUP BY ALL"""

SINK_DAILY_COUNTERS_SQL = _with_facts("standard") + _daily_counter_rows("count")

SINK_MINUTE_HASH_SQL = _with_facts("gated") + _MINUTE_HASH_ROWS

SINK_MINUTE_KEYS_SQL = _with_facts("standard") + _MINUTE_KEY_ROWS
SINK_MINUTE_REVENUE_SQL = _with_facts("exact") + """,
  m AS (SELECT day, hour_of_day || minute_of_hour AS hhmm, CAST(sum(success) AS BIGINT) AS successes,
               CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM facts GROUP BY ALL)
SELECT 'D-' || day AS key, 'Num-' || hhmm AS field, CAST(successes AS VARCHAR) AS value FROM m
UNION ALL SELECT 'D-' || day, 'Money-' || hhmm, CAST(amount AS VARCHAR) FROM m"""

SINK_FAILURES_TABLE_SQL = _with_facts("standard") + f"""
SELECT province AS pro, hour AS "Hour", {_FAILURES.replace(' AS failures', '')} AS "Counts" FROM facts GROUP BY ALL"""

SINK_TOP_PROVINCES_TABLE_SQL = _with_facts("standard") + f"""
SELECT province AS "logDate", orders AS pv, success_pct AS uv FROM (
  SELECT row_number() OVER (ORDER BY orders DESC, province_code) AS position, *
  FROM (SELECT province_code, province, count(*) AS orders, {_PCT} AS success_pct FROM facts GROUP BY ALL)
) WHERE position <= 10"""

SINK_HOURLY_TABLE_SQL = _with_facts("gated") + """
SELECT hour_of_day AS "logHour", count(*) AS pv, CAST(sum(amount) AS DECIMAL(28,2)) AS uv FROM facts GROUP BY ALL"""

BUILD_FACT_TABLE_SQL = RECHARGE_FACTS_SQL

STREAM_INGEST_SQL = "SELECT topic, kafka_partition, kafka_offset, broker_ts, payload FROM topup_messages"

STREAM_PASSTHROUGH_SQL = "SELECT coalesce(payload, '') AS value FROM topup_messages"

RAW_TAIL_STREAM_SQL = "SELECT topic, kafka_partition, kafka_offset, payload FROM topup_messages"

STREAM_RUNNING_TOTALS_SQL = _PARSED_EVENTS + """
SELECT count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN bussinessRst = '0000'
                              AND regexp_full_match(chargefee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                              THEN try_cast(chargefee AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE bussinessRst = '0000') AS successes
FROM parsed WHERE is_object"""

PUBLISH_LOG_SQL = """
SELECT 'topup_notify' AS topic, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                                     ELSE line END AS value
FROM topup_log_lines"""

STREAM_MONITOR_SQL = _with_facts("standard") + _daily_counter_rows("count") + "\nUNION ALL" + _MINUTE_KEY_ROWS

STREAM_MONITOR_GATED_SQL = _with_facts("gated") + _daily_counter_rows("total") + "\nUNION ALL" + _MINUTE_HASH_ROWS

STREAM_MONITOR_EXACT_SQL = SINK_MINUTE_REVENUE_SQL

STREAM_DAILY_OVERVIEW_SQL = DAILY_OVERVIEW_SQL

STREAM_MINUTE_TREND_SQL = ORDERS_PER_MINUTE_SQL

STREAM_TOP_PROVINCES_SQL = TOP_PROVINCES_SQL

STREAM_FAILURES_BY_PROVINCE_HOUR_SQL = FAILURES_BY_PROVINCE_HOUR_SQL

STREAM_FACT_TABLE_SQL = RECHARGE_FACTS_SQL

STREAM_RESUME_SQL = DAILY_OVERVIEW_SQL

STREAM_BOUNDED_CATCHUP_SQL = DAILY_OVERVIEW_SQL

UPSERT_DAILY_TOTALS_SQL = DAILY_OVERVIEW_SQL

STREAM_LOG_FILES_SQL = daily_overview_sql("topup_log_lines", "line", "file_name, line_no")

SQL_SUCCESS_SUMMARY_SQL = _LOG_PARSED + f"""
SELECT count(orderId) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(chargefee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN try_cast(chargefee AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS amount,
       count(*) AS successes
FROM parsed WHERE is_object AND try_cast(trim(bussinessRst, {_WS}) AS BIGINT) = 0"""

SETTLE_ORDERS_SQL = _with_facts("standard") + """
SELECT topic, kafka_partition, kafka_offset, order_id, notifications, request_ts, notify_ts, day, province_code,
       province, success, amount, latency_ms
FROM (SELECT *, count(*) OVER same AS notifications,
             row_number() OVER (same ORDER BY notify_ts DESC, broker_ts DESC, topic DESC, kafka_partition DESC,
                                kafka_offset DESC) AS place
      FROM facts
      WINDOW same AS (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN (topic, kafka_partition, kafka_offset) END))
WHERE place = 1"""

_PAYLOAD_KEEP = _MESSAGE_KEEP + ", payload"

PROVINCE_OUTAGES_SQL = _with_facts("standard", keep=_PAYLOAD_KEEP) + """,
  orders AS (SELECT DISTINCT ON (payload) * FROM facts),
  counted AS (
    SELECT *, coalesce(sum(success) OVER (PARTITION BY province_code ORDER BY request_ts, success
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM orders)
SELECT province_code, any_value(province) AS province,
       min(request_ts) FILTER (WHERE success = 0) AS started_at,
       max(request_ts) FILTER (WHERE success = 0) AS last_failure_at,
       min(request_ts) FILTER (WHERE success = 1) AS recovered_at,
       count(*) FILTER (WHERE success = 0) AS failures
FROM counted GROUP BY province_code, before HAVING count(*) FILTER (WHERE success = 0) >= 5"""

PEAK_ORDERS_IN_PROGRESS_SQL = _with_facts("standard", keep=_PAYLOAD_KEEP) + """,
  orders AS (SELECT DISTINCT ON (payload) * FROM facts WHERE latency_ms > 0),
  starts AS (SELECT day, request_ts, row_number() OVER (ORDER BY request_ts) AS n FROM orders),
  begun AS (SELECT day, request_ts, max(n) AS n FROM starts GROUP BY ALL),
  ends AS (SELECT notify_ts, row_number() OVER (ORDER BY notify_ts) AS n FROM orders),
  ended AS (SELECT notify_ts, max(n) AS n FROM ends GROUP BY ALL),
  running AS (SELECT b.day, b.request_ts, b.n - coalesce(e.n, 0) AS n
              FROM begun b ASOF LEFT JOIN ended e ON b.request_ts >= e.notify_ts)
SELECT day, n AS peak_orders, request_ts AS peak_at
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, request_ts) AS place FROM running)
WHERE place = 1"""

FAILURE_CAUSES_SQL = _with_facts("standard", keep=_MESSAGE_KEEP).replace(
    "AS latency_ms,\n       outcome", "AS latency_ms,\n       bussinessRst, interFacRst, outcome"
) + """
SELECT day, bussinessRst AS result_code, interFacRst AS interface_result, count(*) AS failures,
       count(DISTINCT province_code) AS provinces
FROM facts WHERE success = 0 GROUP BY ALL"""

BACKFILL_FROM_LOGS_SQL = f"""WITH missing AS (
  SELECT text, min((file_name, line_no)) AS place
  FROM (SELECT file_name, line_no, {_clean('line')} AS text FROM topup_log_lines)
  WHERE text <> '' AND text NOT IN (SELECT {_clean('payload')} FROM topup_messages WHERE payload IS NOT NULL)
  GROUP BY text
), lines AS (SELECT place[1] AS file_name, place[2] AS line_no, text FROM missing),
""" + _with_facts("standard", "lines", "text", "file_name, line_no").removeprefix("WITH") + """
SELECT file_name, line_no, order_id, request_ts, notify_ts, day, hour, minute, hour_of_day, minute_of_hour,
       province_code, province, success, amount, latency_ms FROM facts"""

CONSUMER_LAG_SQL = f"""WITH resume AS ({RESUME_OFFSETS_SQL}),
  places AS (SELECT topic, kafka_partition FROM topup_messages UNION SELECT topic, kafka_partition FROM resume),
  followed AS (SELECT g.group_id, p.* FROM (SELECT DISTINCT group_id, topic FROM resume) g JOIN places p USING (topic))
SELECT f.group_id, f.topic, f.kafka_partition, r.next_offset, count(m.kafka_offset) AS unread_records,
       min(m.broker_ts) AS oldest_unread
FROM followed f LEFT JOIN resume r USING (group_id, topic, kafka_partition)
LEFT JOIN topup_messages m ON m.topic = f.topic AND m.kafka_partition = f.kafka_partition
     AND (r.next_offset IS NULL OR m.kafka_offset >= r.next_offset)
GROUP BY ALL"""

MONITOR_REPORT_HISTORY_SQL = _with_facts("standard") + """
SELECT time_bucket(INTERVAL 3 SECONDS, broker_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS interval_start,
       province, hour, count(*) AS orders, count(*) FILTER (WHERE success = 0) AS failures
FROM facts GROUP BY ALL"""

VOLUME_AGAINST_USUAL_SQL = _with_facts("standard") + """,
  hourly AS (SELECT province_code, province, strptime(hour, '%Y%m%d%H') AS ts, count(*) AS orders FROM facts GROUP BY ALL),
  names AS (SELECT DISTINCT province_code, province FROM hourly),
  wanted AS (SELECT DISTINCT province_code, ts + to_days(CAST(k AS INTEGER)) AS ts FROM hourly, range(0, 8) r(k)),
  past AS (SELECT w.province_code, w.ts, median(coalesce(h.orders, 0)) AS usual
           FROM wanted w CROSS JOIN range(1, 8) r(k)
           LEFT JOIN hourly h ON h.province_code = w.province_code AND h.ts = w.ts - to_days(CAST(k AS INTEGER))
           GROUP BY ALL),
  rated AS (SELECT p.province_code, p.ts, coalesce(h.orders, 0) AS orders,
                   CASE WHEN CAST(p.ts AS DATE) >= (SELECT CAST(min(ts) AS DATE) + 7 FROM hourly)
                        THEN CAST(usual AS BIGINT) END AS usual_orders
            FROM past p LEFT JOIN hourly h USING (province_code, ts))
SELECT province_code, province, strftime(ts, '%Y%m%d%H') AS hour, orders, usual_orders
FROM rated JOIN names USING (province_code)
WHERE orders > 0 OR (usual_orders > 0 AND ts <= (SELECT max(ts) FROM hourly))"""

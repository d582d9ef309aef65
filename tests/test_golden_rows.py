"""Hand-made notifications that tell the profiles and reject reasons apart.

Every payload here is made up for the test.
"""

from __future__ import annotations

import decimal

import pytest

from helpers import event, messages_frame, provinces_frame
from rechargewatch.operators import facts as F_
from rechargewatch.operators import reports
from rechargewatch.operators.parse import parse_events

D = decimal.Decimal
RID = "000000000000001"  # 15 trailing request-id digits


def rid(ts17: str) -> str:
    return ts17 + RID


def ok(**over):
    base = dict(
        orderId="o",
        serviceName="reChargeNotifyReq",
        bussinessRst="0000",
        interFacRst="0000",
        chargefee="30.00",
        provinceCode="101",
        requestId=rid("20260301030019969"),
        receiveNotifyTime="20260301030046608",
    )
    base.update(over)
    return {k: v for k, v in base.items() if v is not DROP}


DROP = object()

# (payload, outcome under standard, gated, exact)
ROWS = [
    (event(**ok()), "kept", "kept", "kept"),
    (event(**ok(serviceName="RECHARGENOTIFYREQ", chargefee=50)), "kept", "kept", "dropped"),
    (event(**ok(bussinessRst="9999", requestId=rid("20260301030100000"), receiveNotifyTime="20260301030102000")),
     "kept", "kept", "kept"),
    (event(**ok(interFacRst="0001", chargefee="10")), "kept", "dropped", "kept"),
    (event(**ok(serviceName="otherReq")), "dropped", "dropped", "dropped"),
    (event(**ok(chargefee="10.505", provinceCode="204", requestId=rid("20260301235959900"),
                receiveNotifyTime="20260302000000100")), "kept", "kept", "kept"),
    (event(**ok(orderId=DROP, provinceCode="204", requestId=rid("20260302030005000"),
                receiveNotifyTime="20260302030004000")), "kept", "kept", "kept"),
    (event(**ok(bussinessRst="0", chargefee="400", provinceCode="372")), "kept", "kept", "kept"),
    ('{"orderId":"o9",', "malformed_json", "malformed_json", "malformed_json"),
    ("heartbeat", "malformed_json", "malformed_json", "malformed_json"),
    (None, "malformed_json", "malformed_json", "malformed_json"),
    (event(**ok(serviceName=DROP)), "missing_service", "missing_service", "missing_service"),
    (event(**ok(serviceName="rechargeNotifyReq")), "kept", "kept", "dropped"),
    (event(**ok(bussinessRst=DROP)), "missing_result", "missing_result", "missing_result"),
    (event(**ok(chargefee="abc")), "bad_amount", "bad_amount", "bad_amount"),
    (event(**ok(chargefee="abc", bussinessRst="9999")), "kept", "kept", "bad_amount"),
    (event(**ok(provinceCode=" 204")), "unknown_province", "unknown_province", "unknown_province"),
    (event(**ok(requestId="2026")), "bad_request_time", "bad_request_time", "bad_request_time"),
    (event(**ok(requestId=rid("20261301030019969"))), "bad_request_time", "bad_request_time", "bad_request_time"),
    (event(**ok(receiveNotifyTime="junk")), "bad_notify_time", "bad_notify_time", "bad_notify_time"),
    ("﻿  " + event(**ok(orderId="bom")) + " \r", "kept", "kept", "kept"),
    (event(**ok(interFacRst=DROP)), "kept", "missing_interface_result", "kept"),
    (event(**ok(interFacRst=None)), "kept", "missing_interface_result", "kept"),
    (event(**ok(requestId=rid("20260301030060000"))), "bad_request_time", "bad_request_time", "bad_request_time"),
    (event(**ok(requestId=rid("20260230030000000"))), "bad_request_time", "bad_request_time", "bad_request_time"),
    (event(**ok(receiveNotifyTime="202603010300466080")), "bad_notify_time", "bad_notify_time", "bad_notify_time"),
    ('{"serviceName":"reChargeNotifyReq"} junk', "malformed_json", "malformed_json", "malformed_json"),
    ('[{"serviceName":"reChargeNotifyReq"}]', "malformed_json", "malformed_json", "malformed_json"),
    (event(**ok(serviceName="reChargeNotifyReq ")), "dropped", "dropped", "dropped"),
    (event(**ok(provinceCode=DROP)), "unknown_province", "unknown_province", "unknown_province"),
]


@pytest.fixture(scope="module")
def messages(spark):
    return messages_frame(spark, [r[0] for r in ROWS])


@pytest.fixture(scope="module")
def provinces(spark):
    return provinces_frame(spark)


@pytest.mark.parametrize("profile, column", [("standard", 1), ("gated", 2), ("exact", 3)])
def test_each_record_has_the_expected_outcome(spark, messages, provinces, profile, column):
    classified = F_.classify(messages, provinces, profile)
    got = {r["kafka_offset"]: r["outcome"] for r in classified.select("kafka_offset", "outcome").collect()}
    expected = {i: row[column] for i, row in enumerate(ROWS)}
    assert got == expected


@pytest.mark.parametrize("profile, column", [("standard", 1), ("gated", 2), ("exact", 3)])
def test_fact_builder_keeps_exactly_the_kept_records(spark, messages, provinces, profile, column):
    facts = F_.recharge_facts(messages, provinces, profile)
    kept = sorted(r["kafka_offset"] for r in facts.select("kafka_offset").collect())
    assert kept == [i for i, row in enumerate(ROWS) if row[column] == "kept"]


def test_fact_values_under_standard(spark, messages, provinces):
    rows = {r["kafka_offset"]: r for r in F_.recharge_facts(messages, provinces, "standard").collect()}
    first = rows[0]
    assert (first["day"], first["hour"], first["minute"], first["hour_of_day"], first["minute_of_hour"]) == (
        "20260301", "2026030103", "202603010300", "03", "00")
    assert (first["success"], first["amount"], first["latency_ms"]) == (1, D("30.00"), 26639)
    assert rows[1]["amount"] == D("50.00")  # bare JSON number
    assert (rows[2]["success"], rows[2]["amount"], rows[2]["latency_ms"]) == (0, D("0.00"), 2000)
    assert rows[5]["amount"] == D("10.51")  # rounded half up
    assert rows[5]["latency_ms"] == 200 and rows[5]["day"] == "20260301"  # across midnight
    assert rows[6]["order_id"] is None and rows[6]["latency_ms"] == -1000
    assert rows[7]["success"] == 0  # '0' is not '0000'
    assert rows[7]["province"] == "Čermin"
    assert rows[15]["success"] == 0 and rows[15]["amount"] == D("0.00")
    assert rows[20]["order_id"] == "bom"


def test_exact_profile_counts_latency_for_successes_only(spark, messages, provinces):
    rows = {r["kafka_offset"]: r for r in F_.recharge_facts(messages, provinces, "exact").collect()}
    assert rows[0]["latency_ms"] == 26639
    assert rows[2]["latency_ms"] == 0


def test_daily_overview_equals_a_brute_force_sum(spark, messages, provinces):
    facts = F_.recharge_facts(messages, provinces, "standard")
    expected: dict[str, list] = {}
    for r in facts.collect():
        acc = expected.setdefault(r["day"], [0, D("0"), 0, 0])
        acc[0] += 1
        acc[1] += r["amount"]
        acc[2] += r["success"]
        acc[3] += r["latency_ms"]
    got = {r["day"]: [r["orders"], r["amount"], r["successes"], r["latency_ms"]]
           for r in reports.daily_overview(facts).collect()}
    assert got == expected
    assert sum(v[0] for v in got.values()) == sum(1 for row in ROWS if row[1] == "kept")


def test_rejects_keep_the_payload_unchanged(spark, messages, provinces):
    rejects = F_.rejected_events(messages, provinces, "standard").collect()
    by_offset = {r["kafka_offset"]: r for r in rejects}
    assert by_offset[8]["payload"] == ROWS[8][0]
    assert by_offset[10]["payload"] is None
    assert by_offset[16]["reason"] == "unknown_province"


def test_fail_mode_stops_at_the_first_reject(spark, messages, provinces):
    with pytest.raises(Exception, match="rejected record"):
        F_.rejected_events(messages, provinces, "standard", on_error="fail").collect()


def test_accounting_adds_up_to_the_input(spark, messages, provinces):
    accounting = F_.ingest_accounting(messages, provinces, "standard").collect()
    assert sum(r["records"] for r in accounting) == len(ROWS)
    kept = sum(r["records"] for r in accounting if r["outcome"] == "kept")
    assert kept == F_.recharge_facts(messages, provinces, "standard").count()


def test_parse_events_reads_strings_and_bare_numbers(spark):
    frame = messages_frame(spark, [
        event(chargefee=50, provinceCode=204, orderId=None, serviceName="xé"),
        "{}",
        "  ",
    ])
    rows = parse_events(frame).orderBy("kafka_offset").collect()
    assert len(rows) == 2
    assert (rows[0]["chargefee"], rows[0]["provinceCode"], rows[0]["orderId"], rows[0]["serviceName"]) == (
        "50", "204", None, "xé")
    assert rows[1]["serviceName"] is None


def test_empty_input_gives_no_grouped_rows(spark, provinces):
    empty = messages_frame(spark, [])
    facts = F_.recharge_facts(empty, provinces, "standard")
    assert reports.daily_overview(facts).count() == 0
    assert reports.top_provinces(facts).count() == 0


def test_facts_by_profile_equal_each_profile_alone(spark, messages, provinces):
    combined = F_.facts_by_profile(messages, provinces)
    for profile in ("standard", "gated", "exact"):
        alone = F_.recharge_facts(messages, provinces, profile)
        mine = combined.where(combined.profile == profile).drop("profile")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, alone.collect()))

"""The physical plans the jobs rely on for scale."""

from __future__ import annotations

import re

import pytest

from rechargewatch.operators import reports
from rechargewatch.operators.facts import classify, recharge_facts
from rechargewatch.plans import batch
from rechargewatch.plans.tables import Tables


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_fact_builder_broadcasts_the_dimension_and_runs_no_python(spark, small_dir):
    tables = Tables(small_dir)
    plan = _plan(reports.daily_overview(recharge_facts(tables.messages(spark), tables.provinces(spark))))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_payload_is_parsed_once(spark, small_dir):
    tables = Tables(small_dir)
    for frame in (
        recharge_facts(tables.messages(spark), tables.provinces(spark)),
        classify(tables.messages(spark), tables.provinces(spark)),
    ):
        assert _plan(frame).count("from_json(") == 1


PARSING_JOBS = [
    "parse_events", "rejected_events", "recharge_facts", "daily_overview", "daily_overview_by_profile",
    "top_provinces", "measures_rollup_by_time", "overall_totals", "scan_json_log", "ingest_accounting",
    "province_code_audit", "late_arrival_profile",
]


@pytest.mark.parametrize("name", PARSING_JOBS)
def test_every_job_parses_each_payload_once(spark, small_dir, name):
    assert _plan(getattr(batch, name)(spark, small_dir)).count("from_json(") == 1


def test_jobs_that_do_not_parse_read_no_payload(spark, small_dir):
    plan = _plan(batch.offset_ledger(spark, small_dir))
    assert "payload" not in plan and "Exchange RoundRobin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(batch.daily_overview(spark, small_dir))
    assert "ReadSchema: struct<payload:string>" in plan or "struct<payload:string>" in plan
    assert "broker_ts" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(batch.province_totals(spark, small_dir))
    assert "partial_count" in plan or "partial_sum" in plan


def test_latency_is_never_null_for_facts(spark, small_dir):
    facts = batch.recharge_facts(spark, small_dir)
    assert facts.where("latency_ms IS NULL OR request_ts IS NULL OR notify_ts IS NULL").count() == 0


def test_records_are_moved_before_parsing_only_on_request(spark, small_dir):
    from rechargewatch.session import PARSE_PARTITIONS

    assert "Exchange RoundRobin" not in _plan(batch.parse_events(spark, small_dir))
    spark.conf.set(PARSE_PARTITIONS, "3")
    try:
        assert "RoundRobinPartitioning(3)" in _plan(batch.parse_events(spark, small_dir))
    finally:
        spark.conf.unset(PARSE_PARTITIONS)


@pytest.mark.parametrize("job", ["measures_rollup_by_time", "daily_overview", "daily_overview_by_profile", "recharge_facts"])
def test_generated_methods_are_short_enough_to_be_compiled(spark, small_dir, capsys, job):
    """The JVM interprets methods of more than 8,000 bytes for every record."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code is generated before the first stage runs
    try:
        getattr(batch, job)(spark, small_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000

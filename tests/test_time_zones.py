"""Results do not depend on the session time zone (payload times are wall clock)."""

from __future__ import annotations

import pytest

from oracle import diff
from rechargewatch.plans import batch
from rechargewatch.plans import reference_sql as sql


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["recharge_facts", "daily_overview", "late_arrival_profile", "order_latency",
                                  "reject_reasons_by_day"])
def test_jobs_ignore_the_session_zone(other_zone, small_dir, name):
    assert diff(getattr(batch, name)(other_zone, small_dir), small_dir, getattr(sql, name.upper() + "_SQL")) == ""

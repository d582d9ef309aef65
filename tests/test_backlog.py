"""Micro-batches bounded per partition, over backlogs of uneven length."""

from __future__ import annotations

import os

import pytest

from helpers import messages_frame
from rechargewatch.plans import streams


def test_ingest_from_latest_or_given_positions(spark, scratch):
    """A folder of made-up records: what stood there before the start isn't read."""
    def table(topic, start, n):
        messages_frame(spark, ["x"] * n, topic, 0, start).write.mode("append").parquet(f"{scratch}/topup_messages.parquet")

    def ingested(**options):
        found = streams.stream_ingest(spark, scratch, **options).collect()
        return sorted((r.topic, r.kafka_offset) for r in found)

    table("topup_notify", 0, 5)
    table("other", 0, 5)
    assert ingested(start="latest", base=f"{scratch}/job") == []
    table("topup_notify", 5, 2)
    table("topup-notify-bulk", 0, 1)
    assert ingested(start="latest", base=f"{scratch}/job") == [("topup-notify-bulk", 0), ("topup_notify", 5), ("topup_notify", 6)]
    assert ingested(topics=["topup_notify"], start={"topup_notify": {0: 6}}) == [("topup_notify", 6)]

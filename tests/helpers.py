"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

from rechargewatch.schema import MESSAGE_SCHEMA

BASE_TS = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Province mapping used by the hand-made rows (made up for the tests).
PROVINCES = [("101", "Arvenmark"), ("204", "Kestrin"), ("372", "Čermin")]


def event(**fields) -> str:
    """A notification payload with the given fields (made up for the tests)."""
    return json.dumps(fields, ensure_ascii=False)


def messages_frame(spark, payloads, topic="topup_notify", partition=0, start_offset=0, arrival=None):
    """Broker records, one per payload, at consecutive offsets."""
    rows = []
    for i, payload in enumerate(payloads):
        ts = arrival[i] if arrival else BASE_TS + dt.timedelta(minutes=i)
        rows.append((topic, partition, start_offset + i, ts, payload))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def provinces_frame(spark, rows=None):
    return spark.createDataFrame(rows or PROVINCES, "province_code string, province string")


def write_tables(spark, folder, messages=None, provinces=None, **others) -> str:
    """Write frames as ``<name>.parquet`` single folders, like the input tables."""
    os.makedirs(folder, exist_ok=True)
    frames = dict(others)
    if messages is not None:
        frames["topup_messages"] = messages
    if provinces is not None:
        frames["province_codes"] = provinces
    for name, frame in frames.items():
        frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def as_set(frame, *cols):
    cols = cols or frame.columns
    return sorted(tuple(r[c] for c in cols) for r in frame.collect())

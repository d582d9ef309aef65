"""Parsing, validation, fact building and reports."""

from rechargewatch.operators.facts import (
    build_facts,
    classify,
    ingest_accounting,
    kept_facts,
    recharge_facts,
    rejected_events,
    rejects_of,
)
from rechargewatch.operators.parse import parse_events, parse_records

__all__ = [
    "build_facts",
    "classify",
    "ingest_accounting",
    "kept_facts",
    "parse_events",
    "parse_records",
    "recharge_facts",
    "rejected_events",
    "rejects_of",
]

"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside the
JVM and whole-stage code generation; none needs a Python UDF.
"""

from rechargewatch.functions.money import amount_text, parse_amount, success_pct
from rechargewatch.functions.payload import clean_text, is_json_object, parse_payload
from rechargewatch.functions.text import ascii_lower, count_text
from rechargewatch.functions.times import latency_ms, parse_compact_ts

__all__ = [
    "amount_text",
    "ascii_lower",
    "clean_text",
    "count_text",
    "is_json_object",
    "latency_ms",
    "parse_amount",
    "parse_compact_ts",
    "parse_payload",
    "success_pct",
]

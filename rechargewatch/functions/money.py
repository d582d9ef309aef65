"""Amounts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_amount(text: Column) -> Column:
    """The fee as ``DECIMAL(18,2)``, rounded half-up; NULL unless a plain number.

    Quoted and bare JSON numbers arrive as the same text, so both are read.
    Values too large for the type also give NULL.
    """
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(AMOUNT_TYPE))


def amount_text(amount: Column) -> Column:
    """A decimal amount as plain text with exactly two places ('1234.50')."""
    return amount.cast("decimal(38,2)").cast("string")


def _int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division of non-negative longs, exact."""
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")


def success_pct(successes: Column, orders: Column) -> Column:
    """100 * successes / orders, rounded half-up to one decimal, as a double.

    ``(2000 s + o) div (2 o)`` is the rate in tenths of a percent rounded
    half-up, computed in integers so no binary fraction creeps in.
    """
    tenths = _int_div(F.lit(2000) * successes + orders, F.lit(2) * orders)
    return (tenths / F.lit(10)).cast("double")


def all_succeeded(successes: Column, orders: Column) -> Column:
    """successes / orders truncated toward zero: 1 only when all succeeded."""
    return _int_div(successes, orders).cast("int")

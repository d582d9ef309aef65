"""Cleaning and parsing of notification payload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.schema import EVENT_SCHEMA

BYTE_ORDER_MARK = "﻿"

# JSON white space: space, tab, line feed, carriage return.
WHITESPACE = " \t\n\r\x0b\x0c"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Bare numbers that the parser would write differently: with a fraction, an
# exponent or a negative zero.
_INEXACT_NUMBER = r":[ \t\r\n]*+(?:-0|-?[0-9]++[.eE])"

# Everything up to the next bare number after a colon (strings are skipped as a
# whole), and that number.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[ \t\r\n,}])"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UP_TO_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?![ \t\r\n]*+{_NUMBER}))*+:[ \t\r\n]*+)({_NUMBER})'


def clean_text(text: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding white space."""
    no_bom = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)
    return F.btrim(no_bom, F.lit(WHITESPACE))


def quote_numbers(cleaned: Column) -> Column:
    """Put bare numbers in quotes, so that the parser keeps their literal text.

    Only text with a number that the parser would rewrite (``50.00`` as
    ``50.0``) is changed; text inside strings never is.
    """
    quoted = F.regexp_replace(cleaned, F.lit(_UP_TO_NUMBER), F.lit('$1"$2"'))
    return F.when(cleaned.rlike(_INEXACT_NUMBER), quoted).otherwise(cleaned)


def parse_payload(cleaned: Column) -> Column:
    """Parse cleaned text as a list of objects with the eight string fields.

    The text is read as the inside of a JSON array: a second object becomes a
    second element, and any other text after the object is an error, which
    gives NULL.  Strings keep their decoded value, bare numbers their literal
    text and absent or ``null`` fields become NULL.
    """
    listed = F.concat(F.lit("["), quote_numbers(cleaned), F.lit("]"))
    return F.from_json(listed, T.ArrayType(EVENT_SCHEMA), _JSON_OPTIONS)


def is_json_object(cleaned: Column, parsed: Column) -> Column:
    """True when the cleaned text is exactly one JSON object."""
    one = (F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull()
    return F.coalesce(one & cleaned.startswith("{") & cleaned.endswith("}"), F.lit(False))

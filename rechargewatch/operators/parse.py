"""From broker records to notification fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.payload import clean_text, is_json_object, parse_payload
from rechargewatch.schema import EVENT_FIELDS, RECORD_KEY

IS_OBJECT = "_is_object"


def parse_records(
    records: DataFrame, keep: Sequence[str] = RECORD_KEY, text_col: str = "payload", with_clean: bool = False
) -> DataFrame:
    """Every record with the eight fields and an ``_is_object`` flag.

    The payload is parsed exactly once.  Parsing happens inside a one-element
    ``inline`` generator: a filter on the parsed fields cannot be pushed
    below a generator, so Catalyst does not copy the (expensive) JSON parse
    into the filter as it would through a plain projection.  ``with_clean``
    also returns the cleaned text as ``_clean``.
    """
    cleaned = clean_text(F.col(text_col))
    one = F.array(F.struct(cleaned.alias("_clean"), parse_payload(cleaned).alias("_json")))
    exploded = records.select(*keep, F.inline(one))
    ok = is_json_object(F.col("_clean"), F.col("_json"))
    return exploded.select(
        *keep,
        *(["_clean"] if with_clean else []),
        ok.alias(IS_OBJECT),
        *[F.get("_json", F.lit(0))[name].alias(name) for name in EVENT_FIELDS],
    )


def parse_events(records: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row of the eight fields per record whose payload is a JSON object.

    The payload is cleaned first (one leading byte-order mark and surrounding
    white space removed).  NULL, empty, truncated and non-object payloads
    give no row; repeated payloads at other offsets give one row each.
    Works unchanged on a streaming DataFrame.
    """
    parsed = parse_records(records, keep)
    return parsed.where(F.col(IS_OBJECT)).select(*keep, *EVENT_FIELDS)

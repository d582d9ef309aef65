"""Text helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_text(count: Column) -> Column:
    """An integer count as plain base-10 text ('-' when negative)."""
    return count.cast("long").cast("string")

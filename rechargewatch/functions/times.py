"""Compact ``yyyyMMddHHmmssSSS`` times.

Spark's pattern parser cannot read seventeen adjacent digits, so the fields
are cut out by position and read as a spelled-out time.  The digits are
wall-clock time: no zone is applied.

These expressions stand several times in the generated code of every report.
They are kept short, because the JVM never compiles a method of more than 8,000
bytes and then interprets it for every record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACT_DIGITS = 17

# Year, month, day, hour, minute, second and milliseconds.
_FIELDS = "^(....)(..)(..)(..)(..)(..)(...)$"


def parse_compact_ts(text: Column, exact_length: bool = False) -> Column:
    """Read the first 17 characters of ``text`` as a zone-free timestamp.

    With ``exact_length`` the text must be exactly 17 characters.  NULL when
    the characters are not all digits or do not form a real date-time
    (month 01-12, an existing day, hour 00-23, minute and second 00-59).
    """
    head = text if exact_length else F.substring(text, 1, COMPACT_DIGITS)
    spelled = F.regexp_replace(head, _FIELDS, "$1-$2-$3 $4:$5:$6.$7")
    return F.when(head.rlike(r"^[0-9]{17}\z"), spelled.try_cast("timestamp_ntz"))


_SECONDS = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)


def latency_ms(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end``; negative when ``end`` is earlier.

    The difference of two zone-free times, so no session time zone takes part.
    """
    return ((end - start).cast(_SECONDS).cast("decimal(18,3)") * F.lit(1000)).cast("long")


def epoch_millis_ntz(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 to a zone-free timestamp."""
    return latency_ms(F.lit("1970-01-01").cast("timestamp_ntz"), ts)

"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ("topup_messages", "topup_log_lines", "province_lines", "province_codes", "offset_saves")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, float):
        return ("f", round(value, 9))
    if value is None:
        return ("", "")
    return ("s", value)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(frame) -> tuple[list[str], list[tuple]]:
    return frame.columns, [tuple(r) for r in frame.collect()]


def diff(spark_frame, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets of rows (column order as in the SQL)."""
    s_cols, s_rows = spark_rows(spark_frame)
    d_cols, d_rows = duck_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_sql = list((cb - ca).elements())[:limit]
    return f"rows differ: spark {len(a)} sql {len(b)}; only spark {only_spark}; only sql {only_sql}"

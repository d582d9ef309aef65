"""The province dimension: ``province_code, province``.

It comes either from the configured mapping (a clean table) or from a text
file of ``code name`` lines.  Both loaders guarantee one row per code, so
the lookup join can never multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.functions.payload import WHITESPACE, clean_text


def read_province_codes(spark: SparkSession, path: str) -> DataFrame:
    """The configured code-to-name mapping (Parquet with the two columns)."""
    return spark.read.parquet(path).select(
        F.col("province_code").cast("string"), F.col("province").cast("string")
    )


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """A province dictionary text file as numbered lines ``line_no, line``.

    Feed the result to :func:`provinces_from_text`.  The file is small, so it
    is read whole and split into lines, which keeps exact line numbers.
    """
    files = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = files.select(F.posexplode(F.split(body, "\n")).alias("_pos", "line"))
    return lines.select((F.col("_pos") + 1).cast("int").alias("line_no"), "line")


class RepeatedCodeError(ValueError):
    """A province code occurs more than once in a mapping."""


def provinces_from_mapping(mapping: DataFrame) -> DataFrame:
    """The configured mapping, checked: a repeated code stops the load.

    Raises :class:`RepeatedCodeError` instead of silently choosing a name.
    """
    repeated = mapping.groupBy("province_code").count().where(F.col("count") > 1).collect()
    if repeated:
        codes = ", ".join(sorted(str(r["province_code"]) for r in repeated))
        raise RepeatedCodeError(f"province code repeated in mapping: {codes}")
    return mapping


def _split_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, province_code, province`` for every non-empty line."""
    cleaned = lines.select("line_no", "line", clean_text(F.col("line")).alias("_text"))
    parts = F.split(F.col("_text"), r"\s+", 2)
    return cleaned.where(F.col("_text") != "").select(
        "line_no",
        "line",
        F.get(parts, 0).alias("province_code"),
        F.btrim(F.coalesce(F.get(parts, 1), F.lit("")), F.lit(WHITESPACE)).alias("province"),
    )


def _with_copies(lines: DataFrame) -> DataFrame:
    return _split_lines(lines).withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy("province_code"))
    )


def provinces_from_text(lines: DataFrame) -> DataFrame:
    """Dimension rows from ``line_no, line`` text: one per code seen once.

    A code on several lines gives no row at all, whatever its names; those
    lines are listed by :func:`province_text_rejects`.
    """
    return _with_copies(lines).where(F.col("_copies") == 1).select("province_code", "province")


def province_text_rejects(lines: DataFrame) -> DataFrame:
    """Lines whose code appears more than once: ``line_no, line, province_code, reason``."""
    return (
        _with_copies(lines)
        .where(F.col("_copies") > 1)
        .select("line_no", "line", "province_code", F.lit("repeated_code").alias("reason"))
    )

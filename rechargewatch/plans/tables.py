"""Where a job finds its inputs: one folder holding one Parquet file per table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rechargewatch.session import parse_partitions
from rechargewatch.sources.logs import read_log_lines
from rechargewatch.sources.messages import read_messages
from rechargewatch.sources.provinces import provinces_from_mapping, read_province_codes


@dataclass(frozen=True)
class Tables:
    """Paths of the input tables under ``folder``."""

    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @property
    def log_lines_path(self) -> str:
        return self.path("topup_log_lines")

    @property
    def messages_path(self) -> str:
        return self.path("topup_messages")

    def messages(self, spark: SparkSession, for_parsing: bool = True) -> DataFrame:
        """Captured broker records.

        ``for_parsing`` applies the session's ``PARSE_PARTITIONS``; jobs that
        never parse pass False.
        """
        return read_messages(spark, self.messages_path, parse_partitions(spark) if for_parsing else None)

    def log_lines(self, spark: SparkSession) -> DataFrame:
        """Lines of the collected JSON-lines log files."""
        return read_log_lines(spark, self.log_lines_path)

    def province_lines(self, spark: SparkSession) -> DataFrame:
        """The province dictionary as text lines."""
        return spark.read.parquet(self.path("province_lines")).select("line_no", "line")

    def provinces(self, spark: SparkSession) -> DataFrame:
        """The configured province mapping (fails on a repeated code)."""
        return provinces_from_mapping(read_province_codes(spark, self.path("province_codes")))

    def offset_saves(self, spark: SparkSession) -> DataFrame:
        """History of saved consumer positions."""
        return spark.read.parquet(self.path("offset_saves"))

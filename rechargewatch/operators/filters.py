"""Selecting recharge notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.text import ascii_lower
from rechargewatch.schema import RECHARGE_SERVICE, SUCCESS_CODE


def service_matches(name: str = RECHARGE_SERVICE, ignore_case: bool = True) -> Column:
    """serviceName equals ``name``; ASCII case ignored when asked, never trimmed.

    NULL when serviceName is NULL, so a filter drops those rows.
    """
    service = F.col("serviceName")
    if ignore_case:
        return ascii_lower(service) == F.lit(name.lower())
    return service == F.lit(name)


def interface_ok() -> Column:
    """interFacRst is exactly the success code."""
    return F.col("interFacRst") == F.lit(SUCCESS_CODE)


def filter_service(events: DataFrame, name: str = RECHARGE_SERVICE, ignore_case: bool = True) -> DataFrame:
    """Keep parsed records whose service is ``name``; rows are left unchanged."""
    return events.where(service_matches(name, ignore_case))


def filter_interface_ok(events: DataFrame, name: str = RECHARGE_SERVICE) -> DataFrame:
    """Recharge notifications (case ignored) whose interface call succeeded."""
    return events.where(service_matches(name, True) & interface_ok())

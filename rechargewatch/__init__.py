"""Recharge (mobile top-up) notification analytics on Spark.

The package turns raw top-up notifications -- broker records or JSON-lines
log files -- into a validated fact table and the monitoring reports built on
it: order volume, successful amount, success rate, failures and processing
latency by day, hour, minute and province.  Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch jobs and
Structured Streaming queries.

Layout:

* ``functions``  column expressions (payload cleaning, 17-digit times, money)
* ``sources``    readers for broker records, log files, dimensions, offsets
* ``operators``  parsing, validation, fact building and the reports
* ``sinks``      counter stores, report tables, fact table, broker publish
* ``streaming``  the streaming monitors and stateful reports
* ``plans``      ready-made jobs that read a folder of tables
"""

from rechargewatch.schema import EXACT, GATED, STANDARD, Profile, profile_named

__all__ = ["Profile", "STANDARD", "GATED", "EXACT", "profile_named"]

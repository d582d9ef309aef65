"""Readers for the inputs: broker records, log lines, dimensions, offsets."""

from rechargewatch.sources.logs import read_log_lines, inferred_fields, register_log, scan_json_log
from rechargewatch.sources.messages import (
    read_message_stream,
    read_messages,
    kafka_stream_options,
)
from rechargewatch.sources.provinces import (
    provinces_from_mapping,
    provinces_from_text,
    province_text_rejects,
    read_province_codes,
    read_province_file,
)

__all__ = [
    "inferred_fields",
    "kafka_stream_options",
    "provinces_from_mapping",
    "provinces_from_text",
    "province_text_rejects",
    "read_log_lines",
    "read_message_stream",
    "read_messages",
    "read_province_codes",
    "read_province_file",
    "register_log",
    "scan_json_log",
]

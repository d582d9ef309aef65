"""Run the monitoring job as a long-lived streaming query.

    python -m rechargewatch.streaming --provinces /data/province_codes.parquet \\
        --out /shared/monitor/out --checkpoint /shared/monitor/checkpoint \\
        --kafka-servers broker:9092 --topics topup_notify,topup-notify-bulk --interval 3

Use ``--folder`` instead of Kafka to monitor a folder of captured broker
records, and ``--once`` to process what is available and stop.
"""

from __future__ import annotations

import argparse
import sys

from rechargewatch.session import build_session
from rechargewatch.sources.messages import kafka_stream_options, read_message_stream
from rechargewatch.sources.provinces import provinces_from_mapping, read_province_codes
from rechargewatch.streaming.monitor import MonitorOutputs, start_monitor


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m rechargewatch.streaming", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="folder of captured broker records (Parquet)")
    parser.add_argument("--topics", default="topup_notify,topup-notify-bulk", help="comma-separated topics")
    parser.add_argument("--starting-offsets", default="earliest", help="earliest or latest, for a first start")
    parser.add_argument("--min-partitions", type=int, default=None, help="Kafka minPartitions")
    parser.add_argument("--max-rate", type=int, default=None, help="most records a second and Kafka topic partition")
    parser.add_argument("--topic-partitions", type=int, default=None, help="partitions of all topics, for --max-rate")
    parser.add_argument("--provinces", required=True, help="Parquet province mapping (province_code, province)")
    parser.add_argument("--out", required=True, help="output folder of the monitor")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    parser.add_argument("--profile", default="standard", choices=["standard", "gated", "exact"])
    parser.add_argument("--group-id", default="grp_monitor", help="consumer group of the offset ledger")
    parser.add_argument("--interval", type=float, default=3.0, help="trigger interval in seconds")
    parser.add_argument("--max-files-per-trigger", type=int, default=None, help="folder source batch bound")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(args.master, app_name=f"rechargewatch-monitor-{args.profile}")
    topics = [t for t in args.topics.split(",") if t]
    if args.kafka_servers:
        options = kafka_stream_options(
            args.kafka_servers, topics, args.starting_offsets, min_partitions=args.min_partitions,
            max_records_per_partition_per_second=args.max_rate, trigger_seconds=args.interval,
            partitions=args.topic_partitions,
        )
        stream = read_message_stream(spark, kafka=options)
    else:
        stream = read_message_stream(
            spark, folder=args.folder, topics=topics, max_files_per_trigger=args.max_files_per_trigger
        )

    def provinces():  # read anew for every micro-batch
        return provinces_from_mapping(read_province_codes(spark, args.provinces))

    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}
    query = start_monitor(
        stream, provinces, MonitorOutputs(args.out), args.checkpoint, profile=args.profile,
        group_id=args.group_id, **trigger,
    )
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())

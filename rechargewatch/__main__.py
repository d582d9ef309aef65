"""Run one job over a folder of tables and print its result.

    python -m rechargewatch daily_overview /data/recharge [--rows 50] [--master local[*]]
    python -m rechargewatch daily_overview /data/recharge --out /data/reports/daily
    python -m rechargewatch --list
"""

from __future__ import annotations

import argparse
import sys

from rechargewatch.plans import batch, outputs, streams

JOBS = {}
for module in (batch, outputs, streams):
    for name in dir(module):
        value = getattr(module, name)
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
            if name not in {"message_stream"}:
                JOBS[name] = value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rechargewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="new folder for the whole result as Parquet, instead of printing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from rechargewatch.session import build_session

    spark = build_session(args.master, app_name=f"rechargewatch-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""The command-line runner."""

from __future__ import annotations

from rechargewatch.__main__ import JOBS, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS)
    assert any(line.startswith("daily_overview ") for line in listed)


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["province_totals", small_dir, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "province_code" in out and "latency_ms" in out


def test_monitor_command_needs_exactly_one_source():
    import pytest

    from rechargewatch.streaming.__main__ import parse_args

    common = ["--provinces", "p.parquet", "--out", "o", "--checkpoint", "c"]
    with pytest.raises(SystemExit):
        parse_args(common)
    with pytest.raises(SystemExit):
        parse_args(common + ["--folder", "f", "--kafka-servers", "b:1"])
    args = parse_args(common + ["--kafka-servers", "b:1", "--profile", "gated", "--min-partitions", "64"])
    assert (args.kafka_servers, args.profile, args.min_partitions, args.once) == ("b:1", "gated", 64, False)

"""Test the command-line interface."""

from __future__ import annotations

import json

import pytest

from marketlake.cli import main, discover_queries
from tests.compare import assert_same_rows, run_reference_query


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_query_defaults_to_daily_bars_from_trades(spark, sample, tmp_path):
    assert main(["query", sample, "--out", str(tmp_path / "bars")]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bars")).toArrow(),
        run_reference_query("usdt_daily_bars_from_trades", sample),
    )


def test_load_reports_status_counts(sample, lake, capsys):
    options = "--market contract --symbols BTCUSDT --freq 1d 1w --start 2024-03-01 --as-of 2024-03-15T12:00".split()
    exit_code = main(["load", "klines", lake.root, "--recorded", sample, *options])
    counts = json.loads(capsys.readouterr().out)
    assert sum(counts.values()) == lake.ledger().count() == 2
    assert exit_code == ("failed" in counts)


def test_invalid_arguments_exit_with_error_message(sample, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "trades",
                str(tmp_path),
                "--recorded",
                sample,
                "--market",
                "contract",
                "--quote",
                "EUR",
            ]
        )
    assert "unknown contract quote 'EUR'" in capsys.readouterr().err

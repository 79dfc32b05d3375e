"""Tests for the command-line interface."""

import pytest

from tests.support import read_csv_rows, make_flat_candle
from wickline.cli import build_parser, main
from wickline.jobs import JOBS


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_passes_options_to_job(spark, make_data, out):
    data = make_data(trades=[{"user_id": "u"}] * 5)
    assert main(["recent_trades", data, "--count", "2", "--save", out], spark) == 0
    assert sorted(row.id for row in spark.read.parquet(out).collect()) == [4, 5]


def test_quality_gate_writes_full_report_before_failing(spark, make_data, out, capsys):
    valid_candle = make_flat_candle(1.0, path="good.csv", ts=1, instrument="A")
    assert main(["quality_gate", make_data(stored_candles=[valid_candle])], spark) == 0
    assert (
        main(
            [
                "quality_gate",
                make_data(stored_candles=[valid_candle, {"path": "bad.csv"}]),
                "--out-dir",
                out,
            ],
            spark,
        )
        == 1
    )
    assert capsys.readouterr().err.split() == ["FAILED", "bad.csv"]
    assert len(read_csv_rows(out)) == 2


def test_missing_files_fail_audit_and_reports(spark, make_data, capsys):
    data = make_data(coins=[{"symbol": "AAA"}])
    assert main(["retention_audit", data], spark) == 1
    assert "FAILED models/daily/ALPHA_INR.model" in capsys.readouterr().err
    assert main(["run_reports", data, "--stages", "retention_audit"], spark) == 1


def test_invalid_input_prints_error_message(spark, make_data, capsys):
    assert main(["run_reports", make_data(), "--stages", "typo"], spark) == 2
    assert "Unknown stages: typo" in capsys.readouterr().err

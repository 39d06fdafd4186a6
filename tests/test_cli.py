"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from campaign_lift.catalog import JOBS
from campaign_lift.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_prints_result_for_custom_periods(spark, folders, capsys):
    main(["tag_periods", folders["worked_example"], "--periods", "2023-09"], spark)
    assert "|2023-09-05 00:00:00|15.00 |post  |" in capsys.readouterr().out


def test_job_accepts_parameters_and_exports_csv(spark, folders, tmp_path):
    export_path = str(tmp_path / "windows")
    main(
        [
            "least_seasonal_windows",
            folders["sample"],
            "--k",
            "5",
            "--export",
            export_path,
            "--format",
            "csv",
        ],
        spark,
    )
    assert spark.read.csv(export_path, header=True).count() == 5


def test_invalid_periods_exit_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "frequency_lift",
                "data",
                "--periods",
                "2023-11-01,2024-01-01,2023-12-01,2024-02-01",
            ]
        )
    assert "strictly increase" in capsys.readouterr().err

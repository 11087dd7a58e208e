"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from hourbook.catalog import JOBS
from hourbook.cli import build_parser, main
from hourbook.sources.jdbc import Database

JANUARY = ["--start", "2024-01-01", "--end", "2024-01-31"]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--source" in capsys.readouterr().out


def test_refresh_publishes_to_named_destinations(spark, example, output, capsys):
    path_args = ["--source", example, "--output", output]
    main(["report_refresh_all", *path_args, *JANUARY, "--billing-name", "legacy"])
    assert {path.name for path in Path(output).iterdir()} == {
        "project_summary",
        "employee_utilization",
        "legacy",
    }
    capsys.readouterr()
    main(["describe", f"{output}/legacy"])
    description = json.loads(capsys.readouterr().out)
    assert [Path(folder).name for folder in description["current"]] == ["table", "csv"]


@pytest.mark.parametrize("dates", [[], JANUARY[:2], [*JANUARY[:3], "2024-02-30"]])
def test_rejects_missing_and_invalid_dates(example, output, dates):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "report_employee_utilization",
                "--source",
                example,
                "--output",
                output,
                *dates,
            ]
        )
    assert exc_info.value.code == 2
    assert not Path(output).exists()


def test_loads_connection_settings_from_file(tmp_path):
    # The URL and username are placeholders.
    connection_config = {
        "url": "jdbc:mysql://db.invalid/time",
        "options": {"user": "reader"},
        "slices": 4,
    }
    path = tmp_path / "database.json"
    path.write_text(json.dumps(connection_config))
    args = build_parser().parse_args(["duplicate_entries", "--database", str(path)])
    assert args.source == Database(**connection_config)

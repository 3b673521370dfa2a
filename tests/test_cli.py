"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from meterlake import cli
from tests.builders import append_input_file, trip


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)


@pytest.mark.parametrize("arguments", [["--help"], ["promote_model", "--help"]])
def test_help_is_shown(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(arguments)
    assert "usage: meterlake" in capsys.readouterr().out


def test_nested_option_fields_are_exposed_as_flags(tmp_path):
    data_dir = append_input_file(
        tmp_path,
        "yellow_trips",
        [trip("2024-01-05"), trip("2024-02-05"), trip("2024-03-05")],
    )
    cli.main(
        [
            "tip_by_payment_type",
            data_dir,
            "--period.end",
            "2024-03-01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"payment_type": 1, "trips": 2, "avg_tip": 2.0}
    ]


def test_list_option_accepts_values(awkward_dir, capsys):
    cli.main(["teardown_plan", awkward_dir, "--levels", "default"])
    stdout = capsys.readouterr().out
    assert "notebook-instance/a" in stdout
    assert "iam role" not in stdout

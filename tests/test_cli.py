"""Tests for running jobs from the command line."""

from pathlib import Path

import pytest

from quayside.cli import build_parser, find_jobs, main
from quayside.operators.contracts import Contract, Field
from quayside.sources.fetchers import Response
from tests.builders import page


def test_job_writes_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "project_select",
                odd_dir,
                "--output",
                output_path,
                "--columns",
                "mass",
                "url",
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).columns == ["mass", "url"]


def test_job_prints_preview(spark, odd_dir, capsys):
    assert main(["scan_csv_partition", odd_dir]) == 0
    assert "weekly_picks.csv" in capsys.readouterr().out


def test_failed_job_logs_error_and_returns_nonzero_exit_code(spark, odd_dir, caplog):
    assert main(["scan_csv_partition", odd_dir, "--key", "gone.csv", "--strict"]) == 1
    assert main(["clean_planets", odd_dir, "--strict"]) == 1
    assert (
        "gone.csv" in caplog.text
        and "Unreadable number in rotation_period" in caplog.text
    )


def test_refresh_reads_fetched_responses(spark, tmp_path, monkeypatch, capsys):
    bodies = {
        "https://example.org/people/": page([{"name": "Ada", "homeworld": "w"}]),
        "https://example.org/planets/": page([{"name": "Reef", "url": "w"}]),
    }
    monkeypatch.setattr(
        "quayside.cli.http_get",
        lambda request, *_: Response(200, bodies[request["request_url"]]),
    )
    assert main(["fetch", "https://example.org", str(tmp_path)]) == 0
    assert main(["refresh_homeworlds", str(tmp_path), "--strict"]) == 0
    assert "Reef" in capsys.readouterr().out


def test_submit_rejects_invalid_file_until_corrected(
    spark, tmp_path, root, capsys, caplog
):
    csv_path = tmp_path / "mine.csv"
    for rating, exit_code in ((11, 1), (10, 0)):
        csv_path.write_text(f'name,lead_actor,rating\n"Tide, The",Ada,{rating}\n')
        assert main(["submit", str(csv_path), "mine.csv", root]) == exit_code
    assert "row 0: '11'" in caplog.text and "Tide, The" in capsys.readouterr().out


def test_submitted_file_is_stored_verbatim_or_rejected(spark, tmp_path, root, caplog):
    csv_path = tmp_path / "mine.csv"
    valid_csv = "name,lead_actor,rating,code\n1917,A,7,007\n300,B,8,1.50\n"
    for content, exit_code in (
        (f"{valid_csv}n,a,1,c,surplus\n", 1),
        (f"{valid_csv}n,a,6.5,c\n", 1),
        (valid_csv, 0),
    ):
        csv_path.write_text(content)
        assert main(["submit", str(csv_path), "mine.csv", root]) == exit_code
    assert (
        "Row 2 does not have the 4 cells" in caplog.text
        and "fails 'type'" in caplog.text
    )
    assert [part.read_text() for part in Path(root, "files/mine.csv").iterdir()] == [
        valid_csv
    ]


def test_parses_contract_from_json():
    options = build_parser().parse_args(
        ["check_report", "data", "--contract", '[{"name": "a"}]']
    )
    assert options.contract == Contract((Field("a"),))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job_name in find_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out

"""Tests for the CLI and its exit codes."""

import pytest

from inkmeter import catalog
from inkmeter.cli import build_parser, main
from inkmeter.settings import DEFAULTS
from tests.madeup import make_event, post

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(make_data, tmp_path):
    data_dir = make_data(
        client_events=[make_event()],
        post_metadata=[post(wp_publish_date=DEFAULTS.run_time)],
    )
    default_args = [
        "--data",
        data_dir,
        "--run-time",
        "2025-11-04T06:00-05:00",
        "--output",
        str(tmp_path / "out"),
    ]
    return lambda command, *options: main([*command.split(), *default_args, *options])


def list_file_names(folder) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_help_and_list_cover_all_jobs_and_analyses(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.get_analyses())
    assert all(name in build_parser().format_help() for name in catalog.jobs())


def test_run_saves_analysis_without_overwriting_existing_output(run, tmp_path):
    assert run("run content_roi", "--format", "csv", "--rates", '{"a": 12.5}') == 0
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert ",12.5," in part_file.read_text()
    assert run("run daily_traffic", "--format", "csv") == 1 and part_file.exists()


def test_export_accepts_roi_days_and_publish_dir(run, tmp_path):
    assert (
        run(
            "content_roi_export",
            "--roi-days",
            "30",
            "--publish-dir",
            str(tmp_path / "site"),
        )
        == 0
    )
    assert list_file_names(tmp_path / "out") == [
        "content_roi_latest",
        "content_roi_p30d_2025-11-04",
    ]
    assert list_file_names(tmp_path / "site") == ["content_roi_latest"]


def test_failed_validation_or_missing_source_exits_nonzero(run, tmp_path):
    assert run("validated_roi_export") == 1
    assert run("content_roi_export", "--data", str(tmp_path / "nowhere")) == 1
    assert not (tmp_path / "out").exists()
    assert run("validated_roi_export", "--min-rows", "1") == 0


def test_backfill_accepts_run_date_range(run, tmp_path):
    assert run("roi_snapshot_backfill", "--days", "2025-10-30..2025-10-31") == 0
    assert list_file_names(tmp_path / "out") == [
        "run_date=2025-10-30",
        "run_date=2025-10-31",
    ]


def test_reports_accept_sites_and_template(run, tmp_path):
    (tmp_path / "page.html").write_text("<p>$heading: $pageviews</p>")
    assert (
        run(
            "weekly_report_documents",
            "--template",
            str(tmp_path / "page.html"),
            "--sites",
            "a",
        )
        == 0
    )
    report_path = tmp_path / "out/week_start=2025-10-27/site=a/report.html"
    assert report_path.read_text() == "<p>Weekly Analytics Report for A: 1</p>\n"
    assert run("daily_report_documents", "--run-time", "2025-10-29 12:00") == 0
    assert (tmp_path / "out/day=2025-10-28/site=a/report.html").exists()


def test_lists_superseded_exports_and_logs_row_count(run, tmp_path, capsys, caplog):
    assert run("content_roi_export") == run("content_roi_export") == 0
    assert "exported 1 ROI rows" in caplog.text
    assert main(["superseded", str(tmp_path / "out")]) == 0
    superseded_names = [
        line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert (
        superseded_names == list_file_names(tmp_path / "out/_superseded")
        and len(superseded_names) == 2
    )


def test_null_gate_failure_exits_nonzero(run, tmp_path):
    assert run("validated_roi_export", "--min-rows", "1", "--null-gate") == 1
    assert run("roi_release", "--null-gate") == 1 and list_file_names(
        tmp_path / "out"
    ) == ["log"]
    assert run("roi_release") == 0 and (tmp_path / "out/manifest.json").exists()


def test_erasure_accepts_requests_table(run, spark, tmp_path):
    spark.sql("SELECT 'u' AS user_id").write.parquet(str(tmp_path / "requests"))
    assert run("reader_erasure", "--requests", str(tmp_path / "requests")) == 0
    assert not list((tmp_path / "out").rglob("*.parquet"))


def test_report_routing_accepts_sender_and_recipients(run, tmp_path):
    # These email addresses are fictional.
    address_args = [
        "--sender",
        "s@a.example",
        "--recipients",
        "d@a.example",
        "--site-recipients",
        '{"a": "o@a.example"}',
    ]
    assert run("weekly_report_routing", *address_args) == 0
    email_path = tmp_path / "out/week_start=2025-10-27/site=a/report.eml"
    assert email_path.read_text().startswith("From: s@a.example\nTo: o@a.example\n")

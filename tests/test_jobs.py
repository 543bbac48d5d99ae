"""Test batch job output, idempotency and recovery from interrupted runs."""

import csv
import gzip
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from inkmeter import Settings, Tables
from inkmeter.jobs.audience_sketches import audience_sketch_rollup
from inkmeter.jobs.event_ingest import client_events_ingest
from inkmeter.jobs.event_load import client_events_daily_load, read_event_table
from inkmeter.jobs.event_validation import client_events_validation
from inkmeter.jobs.post_lookup import open_lookup_table, post_metadata_upsert
from inkmeter.jobs.roi_backfill import read_snapshots, roi_snapshot_backfill
from inkmeter.jobs.roi_export import (
    run_roi_checks,
    content_roi_export,
    validated_roi_export,
)
from inkmeter.jobs.roi_history import roi_history_upsert
from inkmeter.operators import quality
from inkmeter.periods import DateRange
from inkmeter.plans.roi.table import ROI_COLUMNS, content_roi
from inkmeter.settings import DEFAULTS
from inkmeter.sinks.csv import read_csv_export, sink_csv_gzip
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.schemas import CLIENT_EVENTS
from inkmeter.sqltext import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.madeup import NOON, make_event, later, post, make_revision, site
from tests.stored import list_commits, delete_last_commit


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    records = []
    for part in map(directory.joinpath, (directory / "_manifest").read_text().split()):
        with (gzip.open if part.suffix == ".gz" else open)(
            part, "rt", encoding="utf-8", newline=""
        ) as file:
            records += csv.DictReader(file)
    return records


def test_exports_are_ordered_standard_csv(spark, awkward_data, tmp_path):
    content_roi_export(
        spark,
        awkward_data,
        output_dir=str(tmp_path / "out"),
        publish_dir=str(tmp_path / "site"),
    )
    roi_rows = content_roi(spark, awkward_data).collect()
    columns = [
        "property_name",
        "wp_post_id",
        "dt_event",
        "article_title",
        "author_display_name",
        "total_users",
    ]
    expected = [
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in roi_rows
    ]
    suffix_by_dir = {
        "out/content_roi_p14d_2025-11-04": ".csv",
        "out/content_roi_latest": ".gz",
        "site/content_roi_latest": ".gz",
    }
    for directory, suffix in suffix_by_dir.items():
        records = read_csv_records(tmp_path / directory)
        assert {path.suffix for path in get_part_file_mtimes(tmp_path / directory)} == {
            suffix
        }
        assert list(records[0]) == ROI_COLUMNS
        assert [[record[name] for name in columns] for record in records] == expected


def test_export_round_trips_special_characters(spark, make_data):
    titles = [
        '"',
        '""',
        '"a"',
        "\\",
        'a\\"',
        "\\N",
        "null",
        "\r",
        "\n",
        "\r\n",
        "\t a ",
        "a\0b",
        "\ufeffa",
        ",",
        "\u2028",
    ]
    data_dir = make_data(
        client_events=[
            make_event(wp_post_id=post_id) for post_id in range(1, len(titles) + 1)
        ],
        post_metadata=[
            post(post_id, article_title=title, permalink=title)
            for post_id, title in enumerate(titles, 1)
        ],
    )
    actual_df = content_roi_export(spark, data_dir).select(
        "article_title", "raw_permalink"
    )
    assert_rows_equal(actual_df, [(title, title) for title in titles] * 3)


def test_rerun_overwrites_export_and_preserves_other_dates(spark, small_data, tmp_path):
    content_roi_export(
        spark, small_data, Settings(run_time=datetime(2025, 11, 3, 11)), str(tmp_path)
    )
    previous_day_mtimes = get_part_file_mtimes(tmp_path / "content_roi_p14d_2025-11-03")
    first_run_rows = collect_rows(
        content_roi_export(spark, small_data, output_dir=str(tmp_path))
    )
    (tmp_path / "content_roi_latest/_SUCCESS").unlink()
    (tmp_path / "content_roi_latest/part-99999.csv.gz").write_text(
        "left by a stopped run"
    )
    assert_rows_equal(
        content_roi_export(spark, small_data, output_dir=str(tmp_path)), first_run_rows
    )
    assert (
        get_part_file_mtimes(tmp_path / "content_roi_p14d_2025-11-03")
        == previous_day_mtimes
        != {}
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    df = spark.range(3)
    output_path = str(tmp_path / "latest")
    sink_csv_gzip(df, output_path)
    with pytest.raises(Exception, match="stopped by the test"):
        sink_csv_gzip(
            df.filter(assert_true(col("id") < 2, "stopped by the test").isNull()),
            output_path,
        )
    assert_rows_equal(read_csv_export(spark, output_path, df.schema), df)


def test_validated_export_writes_only_when_all_checks_pass(spark, make_data, tmp_path):
    def run_export(publish_date: datetime, min_rows: int) -> tuple[set[str], int]:
        posts = [
            post(post_id, wp_publish_date=publish_date, article_title="two\nlines")
            for post_id in (1, 2)
        ]
        data_dir = make_data(
            client_events=[make_event(), make_event(wp_post_id=2)], post_metadata=posts
        )
        check_results = validated_roi_export(
            spark, data_dir, Settings(min_rows=min_rows), str(tmp_path)
        ).collect()
        return {
            row.check_name for row in check_results if not row.passed
        }, check_results[0].exported_rows

    today = DEFAULTS.run_time
    one_day = timedelta(days=1)
    assert run_export(today, min_rows=3) == ({"min_rows"}, 0) and not any(
        tmp_path.iterdir()
    )
    assert run_export(today, min_rows=2) == (set(), 2)
    export_mtimes = get_part_file_mtimes(tmp_path)
    assert {path.parent.name for path in export_mtimes} == {
        "content_roi_p14d_2025-11-04",
        "content_roi_latest",
    }
    assert run_export(today + one_day, min_rows=2) == ({"freshness"}, 0)
    assert run_export(today - one_day, min_rows=3) == ({"freshness", "min_rows"}, 0)
    assert get_part_file_mtimes(tmp_path) == export_mtimes


def test_checks_report_missing_columns_nulls_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(1, "", 1.0), (1, "x", float("nan"))],
        "wp_post_id long, note string, sentiment double",
    )
    assert_rows_equal(
        run_roi_checks(df),
        [("non_empty", "*", "2", True), ("required_columns", "*", "19", False)],
    )
    null_checks_df = quality.check_no_nulls(df, ["note", "sentiment"])
    assert_rows_equal(
        null_checks_df,
        [("no_nulls", "note", "0", True), ("no_nulls", "sentiment", "1", False)],
    )
    quality.enforce_checks(quality.check_unique_key(df, ["note"]))
    with pytest.raises(quality.QualityError, match="unique_key"):
        quality.enforce_checks(quality.check_unique_key(df, ["wp_post_id"]))


def test_backfill_recomputes_only_incomplete_snapshot(spark, small_data, tmp_path):
    roi_snapshot_backfill(
        spark,
        small_data,
        output_dir=str(tmp_path),
        days=DateRange.ending_on(date(2025, 11, 1), 4),
    )
    incomplete_dir = tmp_path / "run_date=2025-11-01"
    (incomplete_dir / "_SUCCESS").unlink()
    completed = {
        path: mtime
        for path, mtime in get_part_file_mtimes(tmp_path).items()
        if path.parent != incomplete_dir
    }
    snapshots_df = read_snapshots(
        spark, str(tmp_path), DateRange.ending_on(date(2025, 11, 4), 7)
    )
    assert max(row.run_date for row in snapshots_df.collect()) == date(2025, 10, 31)

    resumed_df = roi_snapshot_backfill(spark, small_data, output_dir=str(tmp_path))
    assert_matches_sql(resumed_df, small_data, load_sql("roi_snapshot_backfill"))
    assert completed.items() <= get_part_file_mtimes(tmp_path).items()


def test_history_upsert_is_resumable_and_idempotent(
    spark, small_data, tmp_path, monkeypatch
):
    original_update = VersionedTable.update

    def interrupt_third_load(table, df, mark):
        original_update(table, df, mark)
        if len(list_commits(table.path)) == 3:
            delete_last_commit(table.path)
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "update", interrupt_third_load)
        roi_history_upsert(spark, small_data, output_dir=str(tmp_path))
    roi_history_upsert(spark, small_data, output_dir=str(tmp_path))
    mtimes_before_rerun = get_part_file_mtimes(tmp_path)
    rerun_df = roi_history_upsert(spark, small_data, output_dir=str(tmp_path))
    assert_matches_sql(rerun_df, small_data, load_sql("roi_history_upsert"))
    assert get_part_file_mtimes(tmp_path) == mtimes_before_rerun


def test_late_arriving_events_update_history_on_next_day(spark, make_data, tmp_path):
    late = [
        make_event(
            "ad_click", revenue=2.0, user_id=user, received_at=datetime(2025, 11, 4, 20)
        )
        for user in "uw"
    ]
    roi_history_upsert(
        spark,
        make_data(client_events=[make_event()], post_metadata=[post()]),
        output_dir=str(tmp_path),
    )
    next_day_data = make_data(
        client_events=[make_event(), *late], post_metadata=[post()]
    )
    history_df = roi_history_upsert(
        spark,
        next_day_data,
        Settings(run_time=datetime(2025, 11, 5, 11)),
        str(tmp_path),
    )
    assert collect_rows(
        history_df.select("dt_event", "total_revenue", "total_users")
    ) == [("2025-10-28", 4.0, 2)]


def test_history_reflects_metadata_and_site_list_changes(spark, make_data, tmp_path):
    def upsert_and_list_posts(posts: list[dict], **settings) -> list[tuple]:
        events = [
            make_event(),
            make_event(at=later(days=-20), wp_post_id=2),
            make_event(property_name="b"),
        ]
        data_dir = make_data(
            client_events=events,
            post_metadata=posts,
            site_settings=[site("a"), site("b")],
        )
        history_df = roi_history_upsert(
            spark, data_dir, Settings(**settings), str(tmp_path)
        )
        return sorted(collect_rows(history_df.select("property_name", "wp_post_id")))

    assert upsert_and_list_posts(
        [post(1), post(1, property_name="b")], sites=["a"]
    ) == [("a", 1)]
    updated_posts = [post(1, post_type="page"), post(2), post(1, property_name="b")]
    assert upsert_and_list_posts(updated_posts, run_time=datetime(2025, 11, 5, 11)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_sketch_rollup_rerun_for_one_site_preserves_other_sites(
    spark, make_data, tmp_path
):
    two_site_data = make_data(
        client_events=[make_event(), make_event(property_name="b")]
    )
    audience_sketch_rollup(spark, two_site_data, output_dir=str(tmp_path))
    rerun_data = make_data(client_events=[make_event(), make_event(user_id="w")])
    df = audience_sketch_rollup(
        spark, rerun_data, Settings(sites=["a"]), str(tmp_path)
    ).filter("grain = 'day'")
    assert_rows_equal(
        df.select("property_name", "events", "approx_users"),
        [("a", 2, 2), ("b", 1, 1), (None, 3, 2)],
    )


def test_daily_load_writes_each_row_exactly_once_across_reruns(
    spark, awkward_data, tmp_path
):
    table_dir = str(tmp_path / "client_events.parquet")
    client_events_daily_load(spark, awkward_data, output_dir=table_dir)
    Path(table_dir, "_loads/finished-until-2025-11-03").unlink()
    for day_offset in (0, 2, -5):
        client_events_daily_load(
            spark,
            awkward_data,
            Settings(run_time=DEFAULTS.run_time + timedelta(day_offset)),
            table_dir,
        )
        assert_rows_equal(
            read_event_table(spark, table_dir).select(*CLIENT_EVENTS),
            Tables(spark, awkward_data).client_events(),
        )

    # Corrupt the other days' files so that a single-day read succeeds only if partition pruning skips them.
    for path in get_part_file_mtimes(tmp_path):
        if "event_date=2025-10-28" not in str(path) and "event_date=2024" not in str(
            path
        ):
            path.write_text("spoilt for this test")
    time_range = datetime(2025, 10, 28), NOON
    assert_rows_equal(
        Tables(spark, str(tmp_path)).client_events(*time_range),
        Tables(spark, awkward_data).client_events(*time_range),
    )


def test_reading_recent_arrivals_prunes_backlog_partition(spark, make_data, tmp_path):
    today = datetime(2025, 11, 4)
    data_dir = make_data(
        client_events=[make_event(), make_event(user_id="late", received_at=today)]
    )
    client_events_daily_load(
        spark, data_dir, output_dir=str(tmp_path / "client_events.parquet")
    )
    (backlog_file,) = tmp_path.rglob("arrived=before-*/part-*")
    backlog_file.write_text("spoilt for this test")
    assert [
        row.user_id
        for row in Tables(spark, str(tmp_path)).arrivals(today, None).collect()
    ] == ["late"]


def test_ingest_quarantines_bad_lines_and_skips_already_ingested_lines(
    spark, make_data, tmp_path
):
    valid = '{"timestamp":"2025-10-05 23:59:59","property_name":"a"}'
    lines = [
        {"line_id": n, "received_at": NOON, "payload": text}
        for n, text in enumerate([valid, "{", valid, "{}"])
    ]
    for count in (2, 4, 4):
        ingested_df = client_events_ingest(
            spark, make_data(event_lines=lines[:count]), output_dir=str(tmp_path)
        )
        assert sorted(row.line_id for row in ingested_df.collect()) == list(
            range(count)
        )
    assert [path.name for path in tmp_path.glob("events/event_date=*")] == [
        "event_date=2025-10-05"
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_id", "status", "payload"
    )
    assert_rows_equal(quarantine_df, [(1, "malformed", "{"), (3, "invalid", "{}")])


def test_validation_quarantines_each_invalid_row_once(spark, make_data, tmp_path):
    data_dir = make_data(
        client_events=[
            make_event(),
            make_event(user_id="000", revenue=-1.0),
            make_event(is_bot=None),
        ]
    )
    for _ in range(2):
        client_events_validation(spark, data_dir, output_dir=str(tmp_path))
    actual_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "user_id", "broken_rules"
    )
    assert_rows_equal(
        actual_df,
        [
            ("000", ["no_user", "negative_revenue", "stray_revenue"]),
            ("u", ["no_bot_flag"]),
        ],
    )


def test_interrupted_upsert_preserves_previous_lookup_table(
    spark, awkward_data, tmp_path
):
    tables = Tables(spark, awkward_data)
    post_metadata_upsert(spark, awkward_data, output_dir=str(tmp_path))
    delete_last_commit(tmp_path)
    assert_rows_equal(
        open_lookup_table(tables, str(tmp_path))
        .read()
        .select(tables.post_metadata().columns),
        tables.post_metadata(),
    )
    for _ in range(2):
        merged_df = post_metadata_upsert(spark, awkward_data, output_dir=str(tmp_path))
        assert_matches_sql(merged_df, awkward_data, load_sql("post_metadata_upsert"))


def test_lookup_table_with_duplicate_key_is_not_published(spark, make_data, tmp_path):
    data_dir = make_data(
        post_metadata=[post(7), post(7, post_type="page")],
        post_revisions=[make_revision(1)],
    )
    with pytest.raises(quality.QualityError, match="unique_key"):
        post_metadata_upsert(spark, data_dir, output_dir=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_only_newer_revision_restores_deleted_post(spark, make_data, tmp_path):
    def upsert_revision(revision: dict) -> list[int]:
        active_df = post_metadata_upsert(
            spark,
            make_data(post_metadata=[post()], post_revisions=[revision]),
            output_dir=str(tmp_path),
        )
        return [row.revision_id for row in active_df.collect()]

    assert upsert_revision(make_revision(5, is_deleted=True)) == []
    assert upsert_revision(make_revision(9, later(hours=-1))) == []
    assert upsert_revision(make_revision(6)) == [6]

"""Tests for reruns and failure recovery in the morning refresh, gated release and reader erasure jobs."""

import csv
import gzip
import json
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from inkmeter import Settings, storage
from inkmeter.jobs import morning_refresh
from inkmeter.jobs.erasure import reader_erasure
from inkmeter.jobs.event_ingest import client_events_ingest
from inkmeter.jobs.morning_refresh import roi_morning_refresh
from inkmeter.jobs.roi_release import roi_release
from inkmeter.operators.quality import QualityError
from inkmeter.plans.roi.table import ROI_COLUMNS
from inkmeter.sinks.releases import superseded_releases
from inkmeter.sinks.versions import superseded
from inkmeter.sources.schemas import EVENT_FIELDS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    collect_rows,
)
from tests.madeup import NOON, make_event, later, post, make_revision, site
from tests.stored import count_latest_version_rows

HISTORY_WITH_PROVENANCE_SQL = """
SELECT history.* EXCLUDE (revision_id), coalesce(loaded, 0) AS loaded_events, revision_id
FROM ${roi_history_upsert} history
LEFT JOIN (SELECT property_name, wp_post_id, strftime(timestamp, '%Y-%m-%d') AS dt_event, count(line_id) AS loaded
           FROM client_events WHERE NOT is_bot AND url <> '' GROUP BY ALL) USING (property_name, wp_post_id, dt_event)
"""


def line(line_id: int, event: dict) -> dict:
    payload = json.dumps({name: event[name] for name in EVENT_FIELDS}, default=str)
    return {"line_id": line_id, "received_at": NOON, "payload": payload}


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_morning_refresh_matches_roi_over_merged_inputs(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    client_events_ingest(spark, data_dir).filter("status = 'ok'").write.parquet(
        f"{tmp_path}/lines"
    )
    merged_input_queries = {
        "client_events": f"FROM client_events UNION ALL BY NAME FROM '{tmp_path}/lines/*.parquet'",
        "post_metadata": "FROM ${post_metadata_upsert}",
        "site_settings": "FROM site_settings",
    }
    for name, sql in merged_input_queries.items():
        run_duckdb_query(data_dir, f"COPY ({sql}) TO '{tmp_path}/{name}.parquet'")
    assert_matches_sql(
        roi_morning_refresh(spark, data_dir), str(tmp_path), HISTORY_WITH_PROVENANCE_SQL
    )


def test_incremental_refresh_restates_only_affected_rows(
    spark, make_data, tmp_path, monkeypatch
):
    events = [
        make_event(),
        make_event(at=later(days=-9), wp_post_id=2),
        make_event(at=later(days=-5), wp_post_id=3),
    ]
    events.append(make_event(wp_post_id=4))
    base_tables = {
        "client_events": events,
        "post_metadata": [post(1), post(2), post(4)],
    }

    def run_refresh(**feeds) -> list[tuple]:
        history_df = roi_morning_refresh(
            spark, make_data(**base_tables, **feeds), output_dir=str(tmp_path)
        )
        result_df = history_df.select(
            "wp_post_id", "total_users", "loaded_events", "revision_id", "blended_eCPM"
        )
        return sorted(collect_rows(result_df))

    assert [row[0] for row in run_refresh()] == [1, 2, 4]
    feeds = {
        "event_lines": [
            line(1, make_event()),
            line(2, make_event(user_id="w")),
            {"line_id": 3, "received_at": NOON},
        ],
        "post_revisions": [
            make_revision(7, wp_post_id=2, is_deleted=True),
            make_revision(8, wp_post_id=3),
        ],
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(morning_refresh, "_restate_history", None)
        run_refresh(**feeds)
    for expected_rows_written in (3, 0):
        assert run_refresh(**feeds) == [
            (1, 2, 2, None, 5.0),
            (3, 1, 0, 8, 5.0),
            (4, 1, 0, None, 5.0),
        ]
        assert count_latest_version_rows(tmp_path / "history") == expected_rows_written
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert {row[-1] for row in run_refresh(site_settings=[site("a", 6.0)])} == {6.0}


def test_blocked_or_interrupted_release_preserves_previous_release(
    spark, make_data, tmp_path, monkeypatch
):
    def run_release(posts: list[dict], day: int, null_gate: bool) -> tuple:
        data_dir = make_data(
            client_events=[make_event(wp_post_id=post_id) for post_id in (2, 1)],
            post_metadata=posts,
        )
        log_entry_df = roi_release(
            spark,
            data_dir,
            Settings(run_time=datetime(2025, 11, day, 11)),
            str(tmp_path),
            null_gate,
        )
        return tuple(log_entry_df.select("status", "logged_rows", "null_cells").first())

    def read_published_release() -> tuple[str, list[str]]:
        manifest = json.loads((tmp_path / "manifest.json").read_text())
        records = [
            row
            for name in manifest["files"]
            for row in csv.DictReader(gzip.open(tmp_path / name, "rt"))
        ]
        assert all(list(record) == ROI_COLUMNS for record in records)
        return manifest["release_date"], [record["wp_post_id"] for record in records]

    complete_post = post(
        1, author_display_name="", article_title="", lexeme_count=1, sentiment=0.0
    )
    assert run_release([complete_post], 1, null_gate=True) == ("published", 1, 0)
    assert run_release([complete_post, post(2)], 2, null_gate=True) == ("blocked", 2, 4)
    assert run_release([], 2, null_gate=True) == ("blocked", 0, 0)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(storage, "write_text", None)
        run_release([complete_post, post(2)], 3, null_gate=False)
    assert read_published_release() == ("2025-11-01", ["1"])
    assert run_release([complete_post, post(2)], 3, null_gate=False) == (
        "published",
        2,
        None,
    )
    assert read_published_release() == ("2025-11-03", ["1", "2"])
    assert len(superseded_releases(spark, str(tmp_path))) == 2
    assert spark.read.parquet(str(tmp_path / "log")).count() == 4


def test_erasure_removes_entire_sessions_from_all_files(spark, make_data, tmp_path):
    erased = [
        make_event(),
        make_event(user_id="renamed"),
        make_event(at=later(days=1), property_name="b", session_id=None),
    ]
    retained = [
        make_event(user_id="renamed", session_id="t"),
        make_event(property_name="b", user_id="x"),
    ]
    retained += [
        make_event(user_id=user_id, session_id=None) for user_id in ("000", "", None)
    ]
    retained += [make_event(at=later(days=2), user_id="later", session_id="")] * 2
    data_dir = make_data(client_events=erased + retained)
    table_path = tmp_path / "events"

    def run_erasure(*user_ids: str | None):
        requests_df = spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id string"
        )
        return reader_erasure(
            spark, data_dir, output_dir=str(table_path), requests=requests_df
        )

    def read_ids_on_disk() -> list[tuple]:
        rows = (
            row
            for file in table_path.rglob("*.parquet")
            for row in pq.ParquetFile(file).read().to_pylist()
        )
        return [(row["user_id"], row["session_id"]) for row in rows]

    for _ in range(2):
        assert_rows_equal(
            run_erasure("u", "u", "000", "", None).select("user_id", "session_id"),
            read_ids_on_disk(),
        )
        assert_rows_equal(
            read_ids_on_disk(),
            [(row["user_id"], row["session_id"]) for row in retained],
        )
    assert [folder.name for folder in table_path.glob("version=1-*/for_day=*")] == [
        "for_day=2025-10-30"
    ]

    assert reader_erasure(spark, data_dir, output_dir=str(table_path)).count() == len(
        retained
    )
    with pytest.raises(QualityError, match="not complete until"):
        run_erasure("later")
    for folder in superseded(spark, str(table_path)):
        shutil.rmtree(folder)
    assert run_erasure("later").count() == len(read_ids_on_disk()) == len(retained) - 2

"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or mid-commit failures."""

import random
import threading
import time
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from inkmeter import Settings, catalog
from inkmeter.plans.roi.table import ROI_KEY, content_roi
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sqltext import load_sql
from inkmeter.streaming.runner import StreamJob
from inkmeter.streaming.totals import stream_content_roi, stream_daily_traffic
from inkmeter.streaming.visits import stream_inactivity_sessions
from tests import madeup
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.madeup import NOON, make_event, later, post, make_revision, site
from tests.stored import delete_last_commit, count_latest_version_rows

STREAMING_JOBS = {
    name: job for name, job in catalog.jobs().items() if name.startswith("stream_")
}
INPUT_TABLE_OVERRIDES = {
    "stream_post_metadata": "post_revisions",
    "stream_weekly_engagement": "analytics_events",
}


def append_input_file(data_dir: str, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    madeup.write_rows(table_dir / "_arriving", table, rows)
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, make_data, tmp_path, monkeypatch, name
):
    table = INPUT_TABLE_OVERRIDES.get(name, "client_events")
    tables = madeup.generate_edge_case_tables(seed=2, events=1500)
    rows = random.Random(3).sample(tables[table], len(tables[table]))
    data_dir = make_data(**{**tables, table: None})
    for chunk in (rows[3::3], rows[4::3], rows[5::3]):
        append_input_file(data_dir, table, chunk)
    original_run = StreamJob.run

    def run_until_failure(failing_batch_id: int, partial_write: bool) -> None:
        """Inject a failure after the job processes a batch but before Spark commits it to the checkpoint."""

        def failing_run(job, stream, apply):
            def apply_then_fail(batch_df, batch_id):
                apply(batch_df, batch_id)
                if batch_id == failing_batch_id:
                    if partial_write:
                        delete_last_commit(
                            tmp_path
                            / ("totals" if name == "stream_content_roi" else "table")
                        )
                    raise InterruptedError("stopped by the test")

            original_run(job, stream, apply_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(StreamJob, "run", failing_run)
            STREAMING_JOBS[name](spark, data_dir, output_dir=str(tmp_path))

    run_until_failure(2, partial_write=False)
    run_until_failure(3, partial_write=True)
    append_input_file(data_dir, table, rows[:3])
    append_input_file(data_dir, table, [])
    assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, output_dir=str(tmp_path)),
        data_dir,
        load_sql(name),
    )


def test_late_event_merges_multi_day_visits(spark, make_data, tmp_path):
    data_dir = make_data(client_events=None)

    def append_and_collect_visits(half_hour_offsets) -> list[tuple]:
        append_input_file(
            data_dir,
            "client_events",
            [make_event(at=later(minutes=30 * offset)) for offset in half_hour_offsets],
        )
        visits_df = stream_inactivity_sessions(
            spark, data_dir, output_dir=str(tmp_path)
        )
        return sorted(
            collect_rows(visits_df.select("visit_start", "visit_end", "events"))
        )

    separate_visits = [
        (NOON, later(hours=99.5), 200),
        (later(hours=100.5), later(hours=200), 200),
    ]
    assert (
        append_and_collect_visits(offset for offset in range(401) if offset != 200)
        == separate_visits
    )
    assert append_and_collect_visits([200]) == [(NOON, later(hours=200), 401)]
    assert append_and_collect_visits([401]) == [(NOON, later(hours=200.5), 402)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_page_ad_match",
        "stream_inactivity_sessions",
        "stream_event_dedupe",
        "stream_post_metadata",
    ],
)
def test_single_row_batch_writes_one_row(spark, make_data, tmp_path, name):
    table = INPUT_TABLE_OVERRIDES.get(name, "client_events")
    if table == "client_events":
        initial_rows = [
            make_event(user_id=f"u{n}", page_view_id=f"v{n}") for n in range(3000)
        ]
        overrides = {"type": "ad_impression"}
    else:
        initial_rows = [make_revision(n, wp_post_id=n) for n in range(3000)]
        overrides = {"revision_id": 5000}
    data_dir = make_data(**{table: None})
    for rows in (initial_rows, [initial_rows[7] | overrides]):
        append_input_file(data_dir, table, rows)
        STREAMING_JOBS[name](spark, data_dir, output_dir=str(tmp_path))
        assert count_latest_version_rows(tmp_path / "table") == len(rows)


def test_streaming_roi_reflects_metadata_site_and_time_range_changes(
    spark, make_data, tmp_path
):
    data_dir = make_data(client_events=None, site_settings=[site("a", 5.0), site("b")])

    def assert_stream_matches_batch(
        events: list[dict], posts: list[dict], **options
    ) -> None:
        append_input_file(data_dir, "client_events", events)
        madeup.write_rows(
            Path(data_dir, "post_metadata.parquet"), "post_metadata", posts
        )
        result_df = stream_content_roi(
            spark, data_dir, Settings(**options), str(tmp_path)
        )
        assert_rows_equal(result_df, content_roi(spark, data_dir, Settings(**options)))

    page_views = [
        make_event(
            at=later(hours=hours),
            user_id=f"u{hours}",
            property_name=name,
            wp_post_id=post_id,
        )
        for hours, name, post_id in product([-168, -146, -144, -120, 0], "ab", (1, 2))
    ]
    assert_stream_matches_batch(page_views, [post(1), post(1, property_name="b")])
    late_events = [{**view, "user_id": "late"} for view in page_views]
    assert_stream_matches_batch(
        late_events, [post(2)], run_time=later(days=8, hours=-1), sites=["a"]
    )
    output_table = VersionedTable(
        spark,
        str(tmp_path / "table"),
        content_roi(spark, data_dir).schema,
        ROI_KEY,
        "dt_event",
    )
    assert output_table.read().filter("property_name = 'b'").count() == 4
    assert_stream_matches_batch(
        [], [post(2), post(2, property_name="b")], run_time=later(days=8, hours=-1)
    )
    assert_stream_matches_batch([], [post(1)])


def test_polling_stream_picks_up_new_files(spark, make_data, tmp_path):
    def wait_for_commit(version: int) -> None:
        deadline = time.monotonic() + 90
        while not (tmp_path / f"table/_commits/{version}.json").exists():
            assert time.monotonic() < deadline and stream_thread.is_alive()
            time.sleep(0.1)

    data_dir = make_data(client_events=None)
    append_input_file(data_dir, "client_events", [make_event()])
    options = {"output_dir": str(tmp_path), "every": timedelta(seconds=0.2)}
    stream_thread = threading.Thread(
        target=stream_daily_traffic, args=(spark, data_dir), kwargs=options
    )
    stream_thread.start()
    try:
        wait_for_commit(1)
        append_input_file(
            data_dir, "client_events", [make_event(), make_event(session_id="next")]
        )
        wait_for_commit(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_rows(
        stream_daily_traffic(spark, data_dir, output_dir=str(tmp_path))
    ) == [("a", NOON.date(), 3, 2, 1.5)]


def test_existing_table_without_checkpoint_raises(spark, make_data, tmp_path):
    VersionedTable(spark, str(tmp_path / "table"), spark.range(0).schema).update(
        spark.range(0), mark=1
    )
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        stream_daily_traffic(
            spark, make_data(client_events=[make_event()]), output_dir=str(tmp_path)
        )


def test_stream_preserves_session_config(spark, make_data):
    original_conf = spark.conf.getAll
    stream_daily_traffic(spark, make_data(client_events=[make_event()]))
    assert spark.conf.getAll == original_conf

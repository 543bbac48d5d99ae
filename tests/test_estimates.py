"""Check that sketches and samples stay within their documented error bounds."""

import math

import pytest

from inkmeter import Tables
from inkmeter.jobs.audience_sketches import audience_sketch_rollup
from inkmeter.periods import DateRange
from inkmeter.plans.audience.estimates import (
    approx_post_audience,
    estimate_post_audience,
)
from inkmeter.plans.audience.readers import reader_sample
from inkmeter.plans.engagement.sessions import approx_engagement_quantiles
from inkmeter.plans.traffic.profiles import approx_heavy_urls
from tests import madeup
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.madeup import NOON, make_analytics_event, make_event, later


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write a dataset where the cardinality of a single group exceeds the capacity of every sketch."""

    def make_url(n: int) -> str:
        return f"/rare/{n}" if n % 4 else f"/often/{int(math.sqrt(n // 4))}?q={n}"

    events = [
        make_event(
            user_id=f"u{n // 2}",
            page_view_id=f"v{n}",
            session_id=f"s{n // 9}",
            url=make_url(n),
        )
        for n in range(80_000)
    ]
    engagement_events = [
        make_analytics_event(
            "user_engagement", ga_session_id=n, engagement_time_msec=n * n % 99_991
        )
        for n in range(60_000)
    ]
    return madeup.write_tables(
        tmp_path_factory.mktemp("crowded"),
        client_events=events,
        analytics_events=engagement_events,
    )


@pytest.fixture(params=["medium_data", "awkward_data", "crowded_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_post_audience(spark, data_dir):
    sql = """SELECT property_name, wp_post_id, timestamp::DATE, count(*), count(DISTINCT user_id),
                    count(DISTINCT page_view_id), count(DISTINCT session_id)
             FROM client_events WHERE NOT is_bot AND wp_post_id <> 0 GROUP BY ALL"""
    row_pairs = zip(
        sorted(collect_rows(approx_post_audience(spark, data_dir))),
        sorted(run_duckdb_query(data_dir, sql).fetchall()),
        strict=True,
    )
    for approx, exact in row_pairs:
        assert approx[:4] == exact[:4]
        for estimate, count in zip(approx[4:], exact[4:]):
            assert abs(estimate - count) <= max(2, 0.05 * count) and (
                estimate == 0
            ) == (count == 0)


def test_duplicates_and_row_order_do_not_affect_estimates(spark, crowded_data):
    events_df = Tables(spark, crowded_data).client_events()
    baseline_df = estimate_post_audience(events_df)
    duplicated_df = estimate_post_audience(events_df.union(events_df).repartition(5))
    assert_rows_equal(
        duplicated_df, baseline_df.withColumn("events", baseline_df["events"] * 2)
    )


def test_audience_rollup(spark, data_dir):
    sql = """SELECT if(property_name IS NULL, 'network', 'site'), property_name, grain, start,
                    count(*), count(DISTINCT user_id)
             FROM (SELECT *, date_trunc(grain, timestamp)::DATE AS start
                   FROM ${human_events}, unnest(['day', 'week', 'month']) AS grains(grain) WHERE has_reader)
             GROUP BY grain, start, ROLLUP (property_name)"""
    exact = {row[:5]: row[5] for row in run_duckdb_query(data_dir, sql).fetchall()}
    approx = collect_rows(audience_sketch_rollup(spark, data_dir))
    assert len(approx) == len(exact)
    assert all(
        abs(row[5] - exact[row[:5]]) <= max(3, 0.04 * exact[row[:5]]) for row in approx
    )


def test_single_day_update_preserves_sketches_for_other_days(
    spark, make_data, tmp_path
):
    audience_sketch_rollup(
        spark,
        make_data(client_events=[make_event(at=later(days=1))]),
        output_dir=str(tmp_path),
    )
    single_day_dir = make_data(
        client_events=[make_event(), make_event(user_id="other")]
    )
    rollup_df = audience_sketch_rollup(
        spark,
        single_day_dir,
        output_dir=str(tmp_path),
        days=DateRange.ending_on(NOON.date(), 1),
    )
    assert collect_rows(
        rollup_df.filter("scope = 'site' AND grain = 'week'").select(
            "events", "approx_users"
        )
    ) == [(3, 2)]


def test_engagement_quantiles(spark, data_dir):
    sql = """SELECT property_name, week, list(msec ORDER BY msec)
             FROM (SELECT property_name, date_trunc('week', event_date)::DATE AS week, session_key,
                          sum(engagement_time_msec) AS msec
                   FROM ${analytics_params_flatten} WHERE event_name = 'user_engagement' GROUP BY ALL)
             WHERE session_key IS NOT NULL AND msec IS NOT NULL GROUP BY ALL"""
    exact = {
        (site, week): durations
        for site, week, durations in run_duckdb_query(data_dir, sql).fetchall()
    }
    approx = collect_rows(approx_engagement_quantiles(spark, data_dir))
    assert len(approx) == len(exact)
    for site, week, session_count, *quantiles, max_duration in approx:
        durations, tolerance = exact[site, week], 0.005 * session_count + 1
        assert (session_count, max_duration) == (
            len(durations),
            durations[-1],
        ) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = durations.index(value) + 1
            assert (
                min_rank - tolerance
                <= probability * session_count
                <= min_rank + durations.count(value) - 1 + tolerance
            )


def test_heavy_urls(spark, data_dir):
    sql = """SELECT regexp_extract(url, '^[^?#]*'), count(*) FROM client_events
             WHERE NOT is_bot AND type = 'page_impression' AND url <> '' GROUP BY ALL"""
    exact = dict(run_duckdb_query(data_dir, sql).fetchall())
    total = sum(exact.values())
    approx = collect_rows(approx_heavy_urls(spark, data_dir))
    assert {page for page, views in exact.items() if views >= total / 1000} <= {
        row[0] for row in approx
    }
    for page, views, total_views in approx:
        assert (
            total_views == total
            and exact[page] >= total / 2000
            and abs(views - exact[page]) <= total / 2000
        )


def test_sample_includes_all_events_of_sampled_users(spark, data_dir):
    events = run_duckdb_query(
        data_dir, "SELECT * FROM client_events WHERE regexp_matches(user_id, '[^0]')"
    ).fetchall()
    sample = collect_rows(reader_sample(spark, data_dir))
    sampled_user_ids = {row[6] for row in sample}
    user_count = len({row[6] for row in events})
    assert (
        abs(len(sampled_user_ids) - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1
    )
    assert_rows_equal(sample, [row for row in events if row[6] in sampled_user_ids])


def test_sampling_depends_only_on_user_id(spark, make_data):
    small_dir = make_data(
        client_events=[make_event(user_id=f"u{n}") for n in range(300)]
    )
    large_dir = make_data(
        client_events=[
            make_event("ad_click", user_id=f"u{n}", property_name="b")
            for n in reversed(range(600))
        ]
    )
    small_sample, large_sample = (
        {int(row.user_id[1:]) for row in reader_sample(spark, path).collect()}
        for path in (small_dir, large_dir)
    )
    assert small_sample == {n for n in large_sample if n < 300} != set()

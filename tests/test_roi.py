"""Tests for the ROI table and its settings, using hand-calculated expected values."""

from dataclasses import replace
from datetime import timedelta

import pytest

from inkmeter import Settings, Tables
from inkmeter.functions.dates import MICROSECOND, in_time_range
from inkmeter.plans.roi.audits import roi_exclusion_waterfall
from inkmeter.plans.roi.table import ROI_COLUMNS, RoiRules, content_roi
from inkmeter.session import session_options
from inkmeter.settings import DEFAULTS
from tests.compare import assert_rows_equal, collect_rows
from tests.madeup import make_event, later, post, site


def test_revenue_and_impressions(spark, make_data):
    events = [
        make_event("ad_impression", revenue=amount) for amount in (2.0, 0.0, -1.0)
    ]
    events += [
        make_event("ad_click", revenue=4.0),
        make_event(revenue=8.0, user_id="", session_id=None),
    ]
    (row,) = content_roi(
        spark, make_data(client_events=events, post_metadata=[post()])
    ).collect()
    assert list(row.asDict()) == ROI_COLUMNS
    assert (
        row.total_ad_impressions,
        row.ad_impressions_with_revenue,
        row.total_revenue,
    ) == (3, 1, 5.0)
    assert (row.total_revenue_blended_ecpm, row.total_users, row.total_sessions) == (
        0.005,
        2,
        1,
    )


def test_ratios_without_page_view_ids(spark, make_data):
    (row,) = content_roi(
        spark,
        make_data(
            client_events=[make_event(page_view_id=None)], post_metadata=[post()]
        ),
    ).collect()
    assert (row.total_revenue, row.monetizable_imp_per_pv, row.pageviews_per_visit) == (
        0.0,
        None,
        0.0,
    )


def test_time_range_has_inclusive_start_and_no_upper_bound(spark, make_data):
    timestamps = [DEFAULTS.roi_start - MICROSECOND, DEFAULTS.roi_start, later(days=400)]
    data_dir = make_data(
        client_events=[make_event("ad_impression", ts) for ts in timestamps],
        post_metadata=[post()],
    )
    daily_df = content_roi(spark, data_dir).select("dt_event", "total_ad_impressions")
    assert collect_rows(daily_df) == [("2026-12-02", 1), ("2025-10-21", 1)]
    assert (
        content_roi(spark, data_dir, Settings(roi_days=15))
        .collect()[1]
        .total_ad_impressions
        == 2
    )


def test_sites_rates_and_post_types_are_configurable(spark, make_data):
    data_dir = make_data(
        client_events=[
            make_event(property_name=name, wp_post_id=post_id)
            for name in "abc"
            for post_id in (1, 2)
        ],
        post_metadata=[
            post(post_id, property_name=name, post_type=post_type)
            for name in "abc"
            for post_id, post_type in ((1, "post"), (2, "page"))
        ],
        site_settings=[site("a", 5.0), site("b", 7.0, in_roi=False)],
    )

    def collect_roi(**settings) -> list[tuple]:
        return collect_rows(
            content_roi(spark, data_dir, Settings(**settings)).select(
                "property_name", "wp_post_id", "blended_eCPM"
            )
        )

    assert collect_roi() == [("a", 1, 5.0)]
    assert collect_roi(sites=["b", "c"]) == [("b", 1, 7.0), ("c", 1, 0.0)]
    assert collect_roi(sites=["a", "c"], rates={"c": 2}, default_rate=1) == [
        ("a", 1, 1.0),
        ("c", 1, 2.0),
    ]
    assert collect_roi(excluded_post_types=["post"]) == [("a", 2, 5.0)]
    assert collect_roi(excluded_post_types=[]) == [("a", 1, 5.0), ("a", 2, 5.0)]
    assert collect_roi(sites=[]) == []


def test_posts_without_metadata_are_dropped_unless_keep_unmatched(spark, make_data):
    data_dir = make_data(client_events=[make_event()])
    assert content_roi(spark, data_dir).isEmpty()
    assert (
        content_roi(spark, data_dir, Settings(keep_unmatched=True))
        .first()
        .website_category
        == "homepage"
    )


def test_rows_are_sorted_by_date_descending_then_site_and_post(spark, medium_data):
    keys = [
        (row.dt_event, row.property_name, row.wp_post_id)
        for row in content_roi(spark, medium_data).collect()
    ]
    assert keys == sorted(sorted(keys), key=lambda key: key[0], reverse=True)


def test_results_are_independent_of_partitioning_and_session_time_zone(
    spark, medium_data
):
    tables = Tables(spark, medium_data)
    rules = RoiRules.read(tables, DEFAULTS)
    events_df = tables.client_events()
    baseline_rows = collect_rows(rules.table(events_df))
    with session_options(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    ):
        assert set(collect_rows(rules.table(events_df.repartition(7)))) == set(
            baseline_rows
        )
    assert len({row[:3] for row in baseline_rows}) == len(baseline_rows)


@pytest.mark.parametrize(
    "settings", [DEFAULTS, Settings(keep_unmatched=True, sites=["a", "A"])]
)
def test_waterfall_retained_revenue_matches_roi_table(spark, awkward_data, settings):
    retained_df = roi_exclusion_waterfall(spark, awkward_data, settings).filter(
        "reason = 'kept'"
    )
    totals_df = (
        content_roi(spark, awkward_data, settings)
        .groupBy("property_name")
        .sum("total_revenue")
    )
    assert_rows_equal(retained_df.select("property_name", "revenue"), totals_df)


def test_single_pass_snapshots_match_separate_runs(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    rules = RoiRules.read(tables, DEFAULTS)
    events_df = tables.client_events()
    run_times = [
        DEFAULTS.run_time - timedelta(hours=6 * run_index) for run_index in range(63)
    ]
    snapshot_rows = collect_rows(rules.snapshots(events_df, run_times))
    for run_index in (0, 31, 62):
        single_run_rules = replace(
            rules, settings=Settings(run_time=run_times[run_index])
        )
        expected_df = single_run_rules.table(
            events_df.filter(in_time_range("received_at", None, run_times[run_index]))
        )
        assert_rows_equal(
            [row[1:] for row in snapshot_rows if row[0] == run_index], expected_df
        )

"""Small test cases with hand-computed results, covering ties and boundary values."""

from datetime import date, datetime, timedelta

from inkmeter import catalog
from tests.compare import assert_rows_equal
from tests.madeup import NOON, make_event, later, post, make_revision

ANALYSES = catalog.get_analyses()


def ad(revenue: float | None, at: datetime = NOON, **overrides) -> dict:
    return make_event("ad_impression", at, revenue=revenue, **overrides)


def test_clicks_are_attributed_to_latest_impression_at_or_before_click_time(
    spark, make_data
):
    clicks = [
        make_event("ad_click", later(seconds=s), revenue=0.5)
        for s in (-1, 0, 0, 0.999999, 1, 10, 86_410)
    ]
    events = [
        ad(None),
        ad(None, later(seconds=10)),
        ad(None, later(seconds=-5), page_view_id="other"),
        *clicks,
    ]
    actual_df = ANALYSES["ad_click_attribution"](spark, make_data(client_events=events))
    expected = [
        (later(seconds=-1), 1, 0.5, None, None, "orphan"),
        (NOON, 2, 1.0, NOON, 0.0, "instant"),
        (later(seconds=0.999999), 1, 0.5, NOON, 0.999999, "instant"),
        (later(seconds=1), 1, 0.5, NOON, 1.0, "ok"),
        (later(seconds=10), 1, 0.5, later(seconds=10), 0.0, "instant"),
        (later(seconds=86_410), 1, 0.5, later(seconds=10), 86_400.0, "ok"),
    ]
    assert_rows_equal(actual_df.drop("property_name", "page_view_id"), expected)


def test_yield_is_anomalous_only_beyond_five_median_absolute_deviations(
    spark, make_data
):
    ecpm_by_days_ago = {15: 500, 14: 8, 6: 9, 5: 9, 4: 10, 3: 11, 2: 11, 1: 12}
    current_ecpm_by_site = {"at top": 15, "above": 16, "at bottom": 5, "below": 4}
    events = [
        ad(ecpm / 1000, later(days=-days_ago), property_name=site)
        for site, current_ecpm in current_ecpm_by_site.items()
        for days_ago, ecpm in {**ecpm_by_days_ago, 0: current_ecpm}.items()
    ]
    events += [
        ad(0.01, later(days=-days_ago), property_name="six days")
        for days_ago in range(7)
    ]
    actual_df = ANALYSES["ad_yield_anomalies"](
        spark, make_data(client_events=events)
    ).filter("day = DATE '2025-10-28'")
    labels = {
        "at top": "normal",
        "above": "high",
        "at bottom": "normal",
        "below": "low",
    }
    expected = [
        *((site, 10.0, 1.0, label) for site, label in labels.items()),
        ("six days", None, None, "unknown"),
    ]
    assert_rows_equal(
        actual_df.select("property_name", "median_ecpm", "mad", "anomaly"), expected
    )


def test_outage_requires_six_consecutive_hours_without_events(spark, make_data):
    first_hour = datetime(2025, 9, 15, 4)
    hour = timedelta(hours=1)
    # Each hour from 11:00 to 17:00 occurs on 50 days in the range, 49 with an event; the final hours occur on 51.
    empty_hours = {*range(7, 13), *range(110, 115), *range(1201, 1207)}
    events = [
        make_event(at=first_hour + offset * hour)
        for offset in range(1208)
        if offset not in empty_hours
    ]
    expected = [
        ("a", datetime(2025, 9, 15, 11), datetime(2025, 9, 15, 17), 6, 0, 6 * 49 / 50),
        ("a", datetime(2025, 11, 4, 5), datetime(2025, 11, 4, 11), 6, 0, 6 * 50 / 51),
    ]
    assert_rows_equal(
        ANALYSES["tracking_outages"](spark, make_data(client_events=events)), expected
    )


def test_cohort_weeks_start_at_local_midnight_and_empty_weeks_are_skipped(
    spark, make_data
):
    monday = datetime(2025, 10, 13, 4)
    sunday = monday - timedelta(microseconds=1)
    events = [
        ad(1.0, sunday),
        ad(3.0, sunday, user_id="w"),
        ad(-0.5, monday),
        ad(2.5, later(), user_id="w"),
    ]
    events += [
        make_event(at=monday, user_id="new"),
        make_event(at=monday, user_id="000"),
    ]
    actual_df = ANALYSES["retention_cohorts"](
        spark, make_data(client_events=events)
    ).drop("property_name")
    expected = [
        (date(2025, 10, 6), 0, 2, 2, 1.0, 4.0, 2.0),
        (date(2025, 10, 6), 1, 2, 1, 0.5, -0.5, 1.75),
        (date(2025, 10, 6), 3, 2, 1, 0.5, 2.5, 3.0),
        (date(2025, 10, 13), 0, 1, 1, 1.0, 0.0, 0.0),
    ]
    assert_rows_equal(actual_df, expected)


def test_rolling_active_user_windows_cover_exactly_7_and_28_days(spark, make_data):
    visits = {"u": [0, 0], "w": [6, 7, 27, 28]}
    events = [
        make_event(at=later(days=day - 28), user_id=user)
        for user, days in visits.items()
        for day in days
    ]
    actual_df = ANALYSES["rolling_active_users"](
        spark, make_data(client_events=events)
    ).drop("property_name")
    expected = {0: (1, 1, 1, 1, 1.0), 6: (1, 2, 2, 1, 0.5), 7: (1, 1, 2, 0, 0.5)}
    expected |= {27: (1, 1, 2, 0, 0.5), 28: (1, 1, 1, 0, 1.0)}
    assert_rows_equal(
        actual_df,
        [(later(days=day - 28).date(), *metrics) for day, metrics in expected.items()],
    )


def test_revenue_concentration_80_percent_threshold_is_inclusive(spark, make_data):
    revenues = {
        "a": [0.4, 0.4, 0.1, 0.1, 0.0, -1.0],
        "eleven": [1.0] * 11,
        "one": [2.0],
    }
    events = [
        ad(x, property_name=site, wp_post_id=n)
        for site, xs in revenues.items()
        for n, x in enumerate(xs, 1)
    ]
    expected = [
        ("a", 4, 1.0, 0.4, 0.4, 2, 0.3),
        ("eleven", 11, 11.0, 1 / 11, 2 / 11, 9, 0.0),
    ]
    expected.append(("one", 1, 2.0, 1.0, 1.0, 1, 0.0))
    assert_rows_equal(
        ANALYSES["revenue_concentration"](spark, make_data(client_events=events)),
        expected,
    )


def test_simultaneous_touches_are_ordered_by_post_id(spark, make_data):
    tied = [
        make_event(wp_post_id=2),
        make_event(wp_post_id=1),
        make_event(wp_post_id=3),
        ad(9.0, wp_post_id=0),
        ad(-3.0),
    ]
    revisits = [
        make_event(at=later(minutes=i), wp_post_id=n, session_id="t")
        for i, n in enumerate([2, 1, 2])
    ]
    events = [
        *tied,
        *revisits,
        ad(1.0, session_id="t"),
        ad(100.0, session_id="no touch"),
    ]
    actual_df = ANALYSES["session_revenue_attribution"](
        spark, make_data(client_events=events)
    )
    expected = [
        ("a", 1, 2, 1, 6.0, 0.0, 2.5),
        ("a", 2, 2, 1, 1.0, 1.0, 2.5),
        ("a", 3, 1, 0, 0.0, 6.0, 2.0),
    ]
    assert_rows_equal(actual_df, expected)


def test_history_breaks_ties_merges_unchanged_versions_and_leaves_gaps_for_deletes(
    spark, make_data
):
    revisions = [
        make_revision(1, article_title="lost in a tie"),
        *[make_revision(2, article_title="kept")] * 2,
        make_revision(9, later(hours=1), article_title="kept", lexeme_count="7"),
        make_revision(4, later(hours=2), is_deleted=True),
        make_revision(3, later(hours=3), article_title="kept"),
        make_revision(5, later(hours=4), article_title=None),
    ]
    actual_df = ANALYSES["post_metadata_history"](
        spark, make_data(post_revisions=revisions)
    )
    expected = [
        (1, NOON, later(hours=2), "kept"),
        (2, later(hours=3), later(hours=4), "kept"),
    ]
    expected.append((3, later(hours=4), None, None))
    assert_rows_equal(
        actual_df.select("version", "valid_from", "valid_to", "article_title"), expected
    )


def test_revenue_trend_handles_exact_threshold_gaps_and_negative_baseline(
    spark, make_data
):
    revenues = {"a": {7: 0.1, 6: 0.11, 1: -2.0, 0: -1.0}, "b": {1: 0.0, 0: 5.0}}
    events = [
        ad(x, later(weeks=-n), property_name=site)
        for site, weeks in revenues.items()
        for n, x in weeks.items()
    ]
    actual_df = ANALYSES["weekly_revenue_trend"](
        spark, make_data(client_events=events)
    ).drop("week_start")
    expected = [("a", 0.1, 0.1, 0, 0.0, "normal"), ("a", 0.11, 0.1, 1, 10.0, "normal")]
    expected += [
        ("a", -2.0, -2.0, 0, 0.0, "normal"),
        ("a", -1.0, -2.0, 1, 50.0, "high"),
    ]
    expected += [("b", 0.0, 0.0, 0, 0.0, "normal"), ("b", 5.0, 0.0, 1, 0.0, "normal")]
    assert_rows_equal(actual_df, expected)


def test_audit_reports_each_post_defect_with_affected_events_and_revenue(
    spark, make_data
):
    def make_complete_post(post_id: int, **overrides) -> dict:
        defaults = {
            "author_display_name": "",
            "article_title": "",
            "lexeme_count": 0,
            "sentiment": 0.0,
        }
        return post(
            post_id,
            **{**defaults, "permalink": f"https://a.example/{post_id}", **overrides},
        )

    posts = [
        make_complete_post(
            1,
            wp_publish_date=datetime(2025, 11, 4, 23, 59),
            permalink="https://https://a.example/2",
        ),
        make_complete_post(2, wp_publish_date=datetime(2025, 11, 5), post_type=None),
        make_complete_post(3, permalink="", sentiment=float("nan")),
        make_complete_post(4, permalink=""),
        make_complete_post(5),
        make_complete_post(5, property_name="b"),
    ]
    events = [ad(2.0, wp_post_id=2), make_event(wp_post_id=2), make_event(wp_post_id=9)]
    data = make_data(post_metadata=posts, client_events=events)
    expected = [
        (2, defect, 2, 2.0) for defect in ("no_type", "future_date", "shared_permalink")
    ]
    expected += [
        (1, "shared_permalink", 0, 0.0),
        (3, "null_attribute", 0, 0.0),
        (9, "no_metadata", 1, 0.0),
    ]
    expected += [(post_id, "bad_permalink", 0, 0.0) for post_id in (3, 4)]
    assert_rows_equal(
        ANALYSES["post_metadata_audit"](spark, data).drop("property_name"), expected
    )

"""Tests for report metrics and rendered pages, using hand-calculated expected values."""

import email
import email.policy
import html
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from inkmeter import Settings, Tables
from inkmeter.jobs.reports import (
    daily_report_documents,
    weekly_report_documents,
    weekly_report_outbox,
    weekly_report_routing,
)
from inkmeter.periods import DateRange
from inkmeter.plans.engagement.summary import engagement_summary, summarize_engagement
from inkmeter.plans.reports.confidence import weekly_trend_confidence
from inkmeter.plans.reports.mail import MailRouting
from inkmeter.plans.reports.summaries import (
    daily_summary,
    summarize_week,
    weekly_summary,
)
from inkmeter.plans.steps.reports import weekly_report_preview
from inkmeter.plans.traffic.daily import daily_traffic
from inkmeter.sources.schemas import SourceValidationError
from inkmeter.sources.shards import write_date_shards
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.madeup import (
    EDGE_CASE_SITE_NAMES,
    make_analytics_event,
    make_event,
    later,
    site,
)


def views(weeks_ago: int, count: int, **overrides) -> list[dict]:
    return [make_event(at=later(weeks=-weeks_ago), **overrides)] * count


def test_traffic_requires_event_and_session_start_within_local_day(spark, make_data):
    start = datetime(2025, 11, 2, 4)
    end = datetime(2025, 11, 3, 5)
    one_second = timedelta(seconds=1)
    events = [
        make_event(at=start),
        make_event(at=end - one_second),
        make_event(at=end, session_start=start),
    ]
    events.append(make_event(at=start, session_start=start - one_second))
    daily_df = daily_traffic(
        spark,
        make_data(client_events=events),
        days=DateRange.ending_on(date(2025, 11, 2), 1),
    )
    assert collect_rows(daily_df) == [("a", date(2025, 11, 2), 2, 1, 2.0)]


def test_traffic_is_sorted_and_filtered_by_site(spark, awkward_data):
    keys = [
        row[:2]
        for row in daily_traffic(
            spark, awkward_data, Settings(sites=["b", "A"])
        ).collect()
    ]
    assert keys == sorted(keys) and {site_name for site_name, _ in keys} == {"A", "b"}


def test_engagement_when_users_share_a_session_id(spark, make_data):
    event_names = ("session_start", "user_engagement")
    rows = [
        make_analytics_event(
            name, user=user, ga_session_id=7, engagement_time_msec=60_000
        )
        for name in event_names
        for user in "pq"
    ]
    data_dir = make_data(analytics_events=rows)
    assert collect_rows(engagement_summary(spark, data_dir)) == [
        ("a", 0, 2, 0.0, 2.0, 120.0, 60.0)
    ]
    assert (
        engagement_summary(spark, data_dir, Settings(sessions_by_user=True)).first()[5]
        == 60.0
    )
    all_sites_df = summarize_engagement(
        Tables(spark, data_dir).analytics_events(), keys=[]
    )
    assert collect_rows(all_sites_df) == [(0, 2, 0.0, 2.0, 120.0, 60.0)]


def test_baseline_skips_missing_weeks_and_respects_settings(spark, make_data):
    data_dir = make_data(
        client_events=views(0, 120) + views(1, 100) + views(3, 80) + views(4, 180)
    )

    def get_trend(**settings) -> tuple:
        row = weekly_summary(spark, data_dir, Settings(**settings)).first()
        return row.pv_percent_change, row.pv_trend, row.baseline_weeks

    assert get_trend() == (33.3, "high", 2)
    assert get_trend(history_days=35) == (0.0, "normal", 3)
    assert get_trend(lookback=2, threshold_pct=20) == (20.0, "normal", 1)


def test_summary_rounds_half_to_even(spark, make_data):
    events = (
        views(0, 1)
        + [make_event("scroll", session_id=f"s{n}") for n in range(7)]
        + views(1, 16)
    )
    engagement_events = [
        make_analytics_event(
            "user_engagement", ga_session_id=1, engagement_time_msec=150_000
        )
    ]
    row = weekly_summary(
        spark, make_data(client_events=events, analytics_events=engagement_events)
    ).first()
    assert (row.latest_pps, row.total_engaged_minutes, row.pv_percent_change) == (
        0.12,
        2,
        -93.8,
    )
    assert row.avg_engagement_time == "2:30"


def test_week_can_end_on_any_day(spark, make_data):
    data_dir = make_data(
        client_events=[make_event(at=later(days=-days_ago)) for days_ago in (0, 6, 7)]
    )
    summary = summarize_week(
        daily_traffic(spark, data_dir),
        engagement_summary(spark, data_dir),
        date(2025, 10, 28),
    ).first()
    assert (
        summary.week_start,
        summary.latest_pageviews,
        summary.pv_percent_change,
    ) == (date(2025, 10, 22), 2, 100.0)


def test_engagement_trend_is_computed_when_enabled(spark, make_data):
    engagement_events = [
        make_analytics_event(
            "user_engagement",
            later(weeks=-n).date(),
            engagement_time_msec=1000 * (n + 1),
        )
        for n in (0, 1)
    ]
    data_dir = make_data(client_events=views(0, 1), analytics_events=engagement_events)
    assert weekly_summary(spark, data_dir).first().engaged_minutes_trend == "high"
    assert (
        weekly_summary(spark, data_dir, Settings(measure_engagement_trend=True))
        .first()
        .engaged_minutes_trend
        == "low"
    )


def test_weekly_report_text_and_html_escaping(spark, make_data, tmp_path):
    site_name = "a<B&'é\""
    data_dir = make_data(
        client_events=views(0, 97, property_name=site_name)
        + views(1, 100, property_name=site_name)
    )
    (row,) = weekly_report_documents(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert (
        row.subject
        == f"Weekly analytics report for {site_name} (October 27 - November 02, 2025)"
    )
    assert row.heading == "Weekly Analytics Report for A&lt;b&amp;&#39;é&#34;"
    assert row.baseline_line == "Pageviews vs baseline: -3.0% (Normal)"
    assert row.html.startswith("<!DOCTYPE html>") and row.html.rstrip().endswith(
        "</html>"
    )
    assert (
        row.html.count("<td>n/a</td>") == 2
        and "compared with 1 earlier week)" in row.html
    )
    (report_path,) = tmp_path.glob("week_start=2025-10-27/*/report.html")
    assert report_path.read_text(encoding="utf-8") == row.html


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_report_html_contains_all_summary_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    html_by_site = {
        row.property_name: row.html
        for row in weekly_report_documents(spark, data_dir).collect()
    }
    previews = weekly_report_preview(spark, data_dir).collect()
    assert html_by_site == {row.property_name: row.html + "\n" for row in previews}
    for row in previews:
        cells = [
            f"<td>{'n/a' if value is None else value}</td>"
            for value in (row.latest_pageviews, row.total_engaged_minutes)
        ]
        for expected_text in (
            row.heading,
            row.report_date,
            row.baseline_line,
            "Total engaged time trend: High",
            *cells,
        ):
            assert expected_text in row.html

    daily_df = daily_report_documents(spark, data_dir)
    assert_rows_equal(
        daily_df.drop("html"),
        daily_summary(spark, data_dir).drop("day", "baseline_weeks"),
    )
    for *values, report_html in daily_df.collect():
        assert all(
            str(value) in html.unescape(report_html)
            for value in values
            if value is not None
        )


def test_email_subject_and_body_round_trip(spark, make_data, tmp_path):
    # The addresses and the site name that attempts header injection are synthetic test data.
    routing = MailRouting(
        "Reports <reports@a.example>",
        "one@a.example, two@a.example",
        {"a": "own@a.example"},
    )
    site_names = ["a", "😀é" * 6, "x\nBcc: spy@b.example"]
    data_dir = make_data(
        client_events=[make_event(property_name=name) for name in site_names]
    )
    previews_by_site = {
        row.property_name: row
        for row in weekly_report_preview(spark, data_dir).collect()
    }
    outbox_rows = weekly_report_outbox(
        spark, data_dir, output_dir=str(tmp_path), routing=routing
    ).collect()
    assert (
        len(outbox_rows) == len(list(tmp_path.rglob("report.eml"))) == len(site_names)
    )
    for row in outbox_rows:
        message = email.message_from_string(row.eml, policy=email.policy.default)
        preview = previews_by_site[row.property_name]
        recipients = routing.site_recipients.get(row.property_name, routing.recipients)
        assert (message["From"], message["To"], message["Bcc"]) == (
            routing.sender,
            recipients,
            None,
        )
        assert message["Date"] == "Tue, 04 Nov 2025 11:00:00 +0000"
        assert (message["Subject"], message.get_content()) == (
            preview.subject,
            preview.html,
        )
        assert row.eml.isascii() and max(map(len, row.eml.splitlines())) <= 76


def test_emails_have_default_headers_and_recipients_are_validated(spark, make_data):
    message = email.message_from_string(
        weekly_report_outbox(spark, make_data(client_events=[make_event()])).first().eml
    )
    assert all(message[header] for header in ("From", "To", "Date", "Subject"))
    for recipients in ("", " , ", "a@b.example\nBcc: c@d.example"):
        with pytest.raises(ValueError, match="addresses"):
            MailRouting("reports@a.example", recipients)


@pytest.mark.parametrize(
    "job", [weekly_report_documents, daily_report_documents, weekly_report_outbox]
)
def test_reports_preserve_edge_case_site_names(spark, make_data, tmp_path, job):
    events = [
        make_event(at=ts, property_name=name)
        for name in EDGE_CASE_SITE_NAMES
        for ts in (later(), later(days=6))
    ]
    report_rows = job(
        spark, make_data(client_events=events), output_dir=str(tmp_path)
    ).collect()
    assert sorted(row.property_name for row in report_rows) == sorted(
        EDGE_CASE_SITE_NAMES
    )
    assert sorted(row[-1] for row in report_rows) == sorted(
        path.read_text() for path in tmp_path.rglob("report.*")
    )


def test_routing_reads_analytics_from_shards_and_flags_sites_without_traffic(
    spark, make_data, tmp_path
):
    site_names = ["a", "A", "网" * 100 + "\nBcc: x"]
    event_params = {"ga_session_id": 1, "engagement_time_msec": 90_000}
    engagement_events = [
        make_analytics_event("user_engagement", later(days=day).date(), **event_params)
        for day in (0, 1, 7)
    ]
    analytics_df = Tables(
        spark,
        make_data(
            analytics_events=[
                *engagement_events,
                make_analytics_event("x", site_name="idle"),
            ]
        ),
    ).analytics_events()
    write_date_shards(analytics_df, str(tmp_path / "shards"))
    events = [make_event(property_name=name) for name in site_names]
    data_dir = make_data(
        client_events=events,
        analytics_events=None,
        site_settings=[site("a"), site("idle")],
    )
    # These addresses are synthetic test data.
    routing = MailRouting(
        "from@n.example", "desk@n.example", {"a": "z@a.example,b@a.example"}
    )
    result_df = weekly_report_routing(
        spark, data_dir, routing=routing, shard_dir=str(tmp_path / "shards")
    )

    subjects = [
        f"Weekly analytics report for {name} (October 27 - November 02, 2025)"
        for name in site_names
    ]
    site_a_fields = (
        "ready",
        routing.sender,
        "z@a.example, b@a.example",
        subjects[0],
        1,
        3,
        "3:00",
    )
    expected = [
        ("a", "z@a.example", 2, *site_a_fields),
        ("a", "b@a.example", 2, *site_a_fields),
    ]
    expected.append(("idle", routing.recipients, 1, "no_traffic", *[None] * 6))
    for name, subject in zip(site_names[1:], subjects[1:]):
        headers = routing.sender, routing.recipients, subject
        expected.append((name, routing.recipients, 0, "ready", *headers, 1, None, None))
    assert_rows_equal(result_df.drop("html"), expected)


def test_routed_emails_match_weekly_previews(spark, medium_data):
    columns = (
        "property_name",
        "subject",
        "latest_pageviews",
        "total_engaged_minutes",
        "avg_engagement_time",
        "html",
    )
    routed_df = (
        weekly_report_routing(spark, medium_data)
        .filter("status = 'ready'")
        .select(*columns)
        .distinct()
    )
    assert_rows_equal(
        routed_df, weekly_report_preview(spark, medium_data).select(*columns)
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_trend_confidence_intervals_match_per_visit_bootstrap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT property_name, list([current, earlier]) FROM (
                 SELECT property_name, count(*) FILTER (session_day >= '2025-10-27') AS current,
                        count(*) FILTER (session_day < '2025-10-27') AS earlier
                 FROM (SELECT *, row_number() OVER () AS number FROM ${human_events})
                 WHERE type = 'page_impression' AND session_day BETWEEN '2025-10-06' AND '2025-11-02'
                   AND local_time::DATE BETWEEN '2025-10-06' AND '2025-11-02'
                 GROUP BY property_name, session_id, if(session_id <> '', 0, number)) GROUP BY 1"""
    visits_by_site = dict(run_duckdb_query(data_dir, sql).fetchall())
    baseline_weeks = dict(
        run_duckdb_query(
            data_dir, "SELECT property_name, baseline_weeks FROM ${weekly_summary}"
        ).fetchall()
    )
    actual = weekly_trend_confidence(spark, data_dir).collect()
    assert sorted(row.property_name for row in actual) == sorted(baseline_weeks)
    assert sorted(actual) == sorted(weekly_trend_confidence(spark, data_dir).collect())
    for row in actual:
        site_visits = np.array(visits_by_site.get(row.property_name, [])).reshape(-1, 2)
        weights = np.vstack(
            [
                np.ones(len(site_visits)),
                np.random.default_rng(1).poisson(1, (20_000, len(site_visits))),
            ]
        )
        current, baseline = (weights @ site_visits).T
        pct_changes = np.where(
            baseline > 0,
            100
            * (current * baseline_weeks[row.property_name] - baseline)
            / baseline.clip(min=1),
            0,
        )
        assert (row.visits, row.percent_change) == (
            len(site_visits),
            pytest.approx(pct_changes[0]),
        )
        bounds = np.percentile(pct_changes, [1, 5, 95, 99]) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert (
            bounds[0] <= row.change_low <= bounds[1]
            and bounds[2] <= row.change_high <= bounds[3]
        )
        assert row.beyond_chance == (row.change_low > 0 or row.change_high < 0)


def test_rerun_overwrites_only_targeted_partitions(spark, make_data, tmp_path):
    def read_reports() -> dict[str, str]:
        paths = (
            path for path in tmp_path.rglob("*.html") if "_superseded" not in path.parts
        )
        return {
            str(path.parent.relative_to(tmp_path)): path.read_text() for path in paths
        }

    both_sites_dir = make_data(
        client_events=[
            row
            for name in "ab"
            for weeks_ago in (0, 1)
            for row in views(weeks_ago, 1, property_name=name)
        ]
    )
    site_a_dir = make_data(client_events=views(0, 555))
    weekly_report_documents(
        spark, both_sites_dir, Settings(run_time=later(days=0)), str(tmp_path)
    )
    weekly_report_documents(spark, both_sites_dir, output_dir=str(tmp_path))
    original_reports = read_reports()
    assert len(original_reports) == 4

    weekly_report_documents(
        spark, site_a_dir, Settings(sites=["a"]), str(tmp_path), template="$pageviews"
    )
    assert read_reports() == {
        **original_reports,
        "week_start=2025-10-27/site=a": "555\n",
    }
    weekly_report_documents(spark, site_a_dir, output_dir=str(tmp_path))
    assert read_reports().keys() == original_reports.keys() - {
        "week_start=2025-10-27/site=b"
    }
    (superseded_path,) = tmp_path.glob("_superseded/*/site=b/report.html")
    assert (
        superseded_path.read_text() == original_reports["week_start=2025-10-27/site=b"]
    )


def test_missing_source_fails_report_without_writing_output(spark, make_data, tmp_path):
    with pytest.raises(SourceValidationError, match="analytics_events"):
        weekly_report_documents(
            spark,
            make_data(client_events=views(0, 1), analytics_events=None),
            output_dir=str(tmp_path),
        )
    assert not any(tmp_path.iterdir())

"""Pipeline steps from daily traffic to rendered report pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, lit

from inkmeter.functions.dates import format_period_label, local_day, utc_day
from inkmeter.functions.numbers import round_quotient
from inkmeter.functions.text import capitalize_label
from inkmeter.keys import SITE
from inkmeter.operators.baselines import with_weekly_baseline
from inkmeter.operators.filters import filter_session_range, filter_week
from inkmeter.periods import DateRange, report_ranges
from inkmeter.plans.engagement.summary import engagement_summary
from inkmeter.plans.reports.pages import render_weekly_pages
from inkmeter.plans.reports.summaries import join_traffic_engagement, weekly_summary
from inkmeter.plans.traffic.daily import (
    SITE_DAY_KEY,
    agg_weekly_traffic,
    all_daily_traffic,
    daily_traffic,
)
from inkmeter.plans.traffic.trends import weekly_traffic_trend
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def report_history_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events whose timestamp and session start both fall within the report's traffic history range."""
    history, _ = report_ranges(settings.report_week.last, settings.history_days)
    start = settings.clock.midnight(history.start)
    end = settings.clock.midnight(history.end)
    return filter_session_range(
        Tables(spark, data_dir, settings.sites).client_events(start, end), start, end
    )


def report_input_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date range and per-site row count of each source read by the weekly report."""

    def count_by_site(source: str, df: DataFrame, days: DateRange) -> DataFrame:
        labels = {
            "source": lit(source),
            "range_start": lit(days.start),
            "range_end": lit(days.end),
        }
        return df.groupBy(SITE).agg(count("*").alias("events")).withColumns(labels)

    history, week = report_ranges(settings.report_week.last, settings.history_days)
    traffic_counts = count_by_site(
        "client_events", report_history_events(spark, data_dir, settings), history
    )
    analytics = Tables(spark, data_dir, settings.sites).analytics_events(week)
    return traffic_counts.unionByName(
        count_by_site("analytics_events", analytics, week)
    )


def session_day_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by site, UTC event day and local session day, to reconcile ROI dates with report dates."""
    day_cols = utc_day().alias("event_day"), local_day(
        "session_start", settings.clock
    ).alias("session_day")
    events = Tables(spark, data_dir, settings.sites).client_events()
    return events.groupBy(SITE, *day_cols).agg(count("*").alias("events"))


def report_week_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily traffic for the report week."""
    return filter_week(
        daily_traffic(spark, data_dir, settings), settings.report_week.last
    )


def report_week_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's traffic for the last complete week, with its start (Monday) and end (Sunday) dates."""
    weekly = agg_weekly_traffic(report_week_days(spark, data_dir, settings))
    return weekly.withColumn("week_end", lit(settings.report_week.last))


def report_week_figures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the report week's traffic and engagement metrics, before final rounding and formatting."""
    traffic = report_week_traffic(spark, data_dir, settings)
    return join_traffic_engagement(
        traffic, engagement_summary(spark, data_dir, settings)
    )


def weekly_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate page views and sessions by site and week over the full history."""
    return agg_weekly_traffic(all_daily_traffic(spark, data_dir, settings))


def weekly_session_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly pages per session to 2 decimal places, using both half-up and half-even rounding."""
    views = col("page_views")
    sessions = col("sessions")
    return weekly_traffic(spark, data_dir, settings).withColumns(
        {
            "pps_half_up": round_quotient(views, sessions, 2),
            "pps_half_even": round_quotient(views, sessions, 2, True),
        }
    )


def week_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly traffic with the period label used in reports."""
    label = format_period_label(col("week_start"), date_add("week_start", 6))
    return weekly_traffic(spark, data_dir, settings).withColumn("report_date", label)


def weekly_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the page view baseline per site and week, and the number of weeks used to compute it."""
    return weekly_traffic_trend(spark, data_dir, settings).select(
        SITE, "week_start", "baseline", "baseline_weeks"
    )


def _daily_trend(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    daily = all_daily_traffic(spark, data_dir, settings)
    trends = with_weekly_baseline(
        daily, [SITE], "day", "page_views", settings.lookback, settings.threshold_pct
    )
    return trends.select(*SITE_DAY_KEY, "page_views", *columns)


def daily_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's daily page views with the trailing four-week same-weekday mean, over the full history."""
    return _daily_trend(spark, data_dir, settings, "baseline", "baseline_weeks")


def daily_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the unrounded percent change from baseline in each site's daily page views."""
    return _daily_trend(spark, data_dir, settings, "percent_change")


def daily_trend_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each site's daily page views as high, normal or low."""
    return _daily_trend(spark, data_dir, settings, "trend")


def site_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct site in the events with its display name for report headings."""
    sites = (
        Tables(spark, data_dir, settings.sites).client_events().select(SITE).distinct()
    )
    return sites.withColumn("label", capitalize_label(col(SITE)))


def weekly_report_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly summary with its rendered subject lines and pages, without saving them."""
    return render_weekly_pages(weekly_summary(spark, data_dir, settings))

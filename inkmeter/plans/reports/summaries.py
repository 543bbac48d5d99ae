"""Compute the weekly and daily report metrics for all sites at once."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, count, date_add, lit, when, zeroifnull

from inkmeter.functions.dates import (
    REFERENCE_MONDAY,
    format_day_label,
    format_duration,
    format_period_label,
    week_start,
)
from inkmeter.functions.numbers import round_quotient
from inkmeter.keys import SITE
from inkmeter.operators.baselines import with_weekly_baseline
from inkmeter.operators.filters import filter_week
from inkmeter.periods import DateRange, report_ranges
from inkmeter.plans.engagement.sessions import SITE_WEEK_KEY
from inkmeter.plans.engagement.summary import (
    engagement_metrics,
    engagement_totals,
    summarize_engagement,
)
from inkmeter.plans.traffic.daily import (
    agg_daily_traffic,
    agg_weekly_traffic,
    read_daily_traffic,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

# Fallback label for the weekly report's engaged time trend when that trend is not measured.
FIXED_ENGAGEMENT_TREND = "high"


def join_traffic_engagement(traffic: DataFrame, engagement: DataFrame) -> DataFrame:
    """Left join engagement metrics to traffic on site, and also on week if ``engagement`` has that column."""
    return traffic.join(
        engagement, [key for key in SITE_WEEK_KEY if key in engagement.columns], "left"
    )


def _engaged_time_columns() -> list[Column]:
    return [
        bround("total_engaged_minutes").cast("long").alias("total_engaged_minutes"),
        format_duration(col("avg_engagement_time_per_session_sec")).alias(
            "avg_engagement_time"
        ),
    ]


def _page_view_trend_columns() -> list[Column]:
    return [
        col("rounded_change").alias("pv_percent_change"),
        col("trend").alias("pv_trend"),
    ]


def summarize_weeks(
    daily_traffic: DataFrame,
    engagement: DataFrame,
    settings: Settings = DEFAULTS,
    aligned_to: date = REFERENCE_MONDAY,
) -> DataFrame:
    """Return one row per site and week in ``daily_traffic``. Weeks start on the weekday of ``aligned_to``."""
    # The input has only one row per site and day, so one shuffle by site can serve both the aggregation and the baseline.
    weekly_traffic = agg_weekly_traffic(daily_traffic.repartition(SITE), aligned_to)
    trends = with_weekly_baseline(
        weekly_traffic,
        [SITE],
        "week_start",
        "page_views",
        settings.lookback,
        settings.threshold_pct,
    )
    pages_per_session = round_quotient(
        col("page_views"), col("sessions"), 2, half_even=True
    )
    has_engagement_trend = "engaged_trend" in engagement.columns
    return join_traffic_engagement(trends, engagement).select(
        *SITE_WEEK_KEY,
        format_period_label(col("week_start"), date_add("week_start", 6)).alias(
            "report_date"
        ),
        col("page_views").alias("latest_pageviews"),
        col("sessions").alias("latest_sessions"),
        zeroifnull(pages_per_session).alias("latest_pps"),
        *_engaged_time_columns(),
        *_page_view_trend_columns(),
        (
            col("engaged_trend")
            if has_engagement_trend
            else lit(FIXED_ENGAGEMENT_TREND)
        ).alias("engaged_minutes_trend"),
        "baseline_weeks",
    )


def summarize_week(
    daily_traffic: DataFrame,
    engagement: DataFrame,
    week_end: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the seven days ending on ``week_end`` (any weekday) for each site with traffic in that period.

    ``daily_traffic`` must also cover the baseline weeks; ``engagement`` only needs to cover this week.
    """
    start = DateRange.ending_on(week_end, 7).start
    return summarize_weeks(
        daily_traffic, engagement, settings, aligned_to=start
    ).filter(col("week_start") == start)


def engagement_by_week(analytics: DataFrame, settings: Settings) -> DataFrame:
    """Compute engagement metrics and ``engaged_trend`` per site and week in a single scan.

    The trend is null for weeks without engagement.
    """
    events_with_week = analytics.withColumn("week_start", week_start("event_date"))
    totals = engagement_totals(
        events_with_week, SITE_WEEK_KEY, settings.sessions_by_user
    )
    totals = totals.withColumn(
        "msec", when(col("has_engagement"), zeroifnull("engaged_msec"))
    )
    trends = with_weekly_baseline(
        totals, [SITE], "week_start", "msec", settings.lookback, settings.threshold_pct
    )
    engaged_trend = when(col("has_engagement"), col("trend")).alias("engaged_trend")
    return trends.select(*SITE_WEEK_KEY, *engagement_metrics(), engaged_trend)


def summarize_report_week(
    tables: Tables, read_analytics: Callable[[DateRange], DataFrame], settings: Settings
) -> DataFrame:
    """Summarize the last complete week, using ``read_analytics`` to load analytics events for a date range."""
    history, week = report_ranges(settings.report_week.last, settings.history_days)
    if settings.measure_engagement_trend:
        engagement = engagement_by_week(read_analytics(history), settings)
    else:
        engagement = summarize_engagement(
            read_analytics(week), sessions_by_user=settings.sessions_by_user
        )
    return summarize_week(
        read_daily_traffic(tables, history, settings.clock),
        engagement,
        week.last,
        settings,
    )


def weekly_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's traffic, engagement and trend against the baseline for the last complete week."""
    tables = Tables(spark, data_dir, settings.sites)
    return summarize_report_week(tables, tables.analytics_events, settings)


def weekly_summary_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly report metrics for every site and week, with full baselines and a measured engagement trend."""
    tables = Tables(spark, data_dir, settings.sites)
    daily_traffic = agg_daily_traffic(tables.client_events(), settings.clock)
    return summarize_weeks(
        daily_traffic, engagement_by_week(tables.analytics_events(), settings), settings
    )


def summarize_day(
    daily_traffic: DataFrame,
    engagement: DataFrame,
    day: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize ``day`` for each site with traffic on it, compared with the same weekday in earlier weeks."""
    trends = with_weekly_baseline(
        daily_traffic,
        [SITE],
        "day",
        "page_views",
        settings.lookback,
        settings.threshold_pct,
    )
    return join_traffic_engagement(trends.filter(col("day") == day), engagement).select(
        SITE,
        "day",
        format_day_label(lit(day)).alias("report_date"),
        col("page_views").alias("pageviews"),
        *_page_view_trend_columns(),
        *_engaged_time_columns(),
        "baseline_weeks",
    )


def daily_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's metrics for yesterday, compared with the same weekday in the previous four weeks by default."""
    tables = Tables(spark, data_dir, settings.sites)
    day = settings.report_day
    history = DateRange.ending_on(day, 7 * settings.lookback + 1)
    daily_traffic = read_daily_traffic(tables, history, settings.clock).filter(
        col("day").isin(history.days()[::7])
    )
    analytics = tables.analytics_events(DateRange.ending_on(day, 1))
    engagement = summarize_engagement(
        analytics, sessions_by_user=settings.sessions_by_user
    )
    return summarize_day(daily_traffic, engagement, day, settings)


def check_week_coverage(
    sites: DataFrame, daily_traffic: DataFrame, analytics: DataFrame, week_end: date
) -> DataFrame:
    """Count the days with data in the week for each of ``sites``. A site passes with at least one day of traffic."""

    def count_days(site_days: DataFrame, output_column: str) -> DataFrame:
        return (
            filter_week(site_days, week_end)
            .groupBy(SITE)
            .agg(count("*").cast("int").alias(output_column))
        )

    analytics_days = analytics.select(SITE, col("event_date").alias("day")).distinct()
    return (
        sites.select(
            SITE, lit(DateRange.ending_on(week_end, 7).start).alias("week_start")
        )
        .join(count_days(daily_traffic, "traffic_days"), SITE, "left")
        .join(count_days(analytics_days, "analytics_days"), SITE, "left")
        .fillna(0)
        .withColumn("passed", col("traffic_days") > 0)
    )


def week_coverage_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each configured site has the data required for its weekly report."""
    tables = Tables(spark, data_dir, settings.sites)
    week = settings.report_week
    history, _ = report_ranges(week.last, settings.history_days)
    daily_traffic = read_daily_traffic(tables, history, settings.clock)
    return check_week_coverage(
        tables.site_settings(), daily_traffic, tables.analytics_events(week), week.last
    )

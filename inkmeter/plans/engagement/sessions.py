"""Engaged time metrics: weekly trends, per-session quantiles and breakdown by traffic source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import week_start
from inkmeter.functions.numbers import MSEC_PER_MINUTE, safe_ratio
from inkmeter.functions.params import (
    ENGAGEMENT_EVENT,
    PAGE_VIEW_EVENT,
    SESSION_START_EVENT,
    is_event_named,
)
from inkmeter.functions.text import referrer_source
from inkmeter.keys import SITE
from inkmeter.operators.baselines import with_weekly_baseline
from inkmeter.operators.filters import filter_event_name
from inkmeter.plans.engagement.summary import flatten_params, when_engaged
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

SITE_WEEK_KEY = [SITE, "week_start"]
USER_SESSION_KEY = ["user_pseudo_id", "ga_session_id"]
PERCENTILES = (50, 90, 99)


def _engagement_by_week(analytics: DataFrame) -> DataFrame:
    engagement = flatten_params(filter_event_name(analytics, ENGAGEMENT_EVENT))
    return engagement.withColumn("week_start", week_start("event_date"))


def compute_weekly_engagement_trend(
    analytics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the trend for each site and week with engagement events. Sessions are keyed by user and session id."""
    weekly_totals = (
        _engagement_by_week(analytics)
        .groupBy(*SITE_WEEK_KEY)
        .agg(
            zeroifnull(F.sum("engagement_time_msec")).alias("msec"),
            count_distinct(*USER_SESSION_KEY).alias("engaged_sessions"),
        )
    )
    trends = with_weekly_baseline(
        weekly_totals,
        [SITE],
        "week_start",
        "msec",
        settings.lookback,
        settings.threshold_pct,
    )
    return trends.select(
        *SITE_WEEK_KEY,
        (col("msec") / MSEC_PER_MINUTE).alias("engaged_minutes"),
        "engaged_sessions",
        safe_ratio("msec", col("engaged_sessions") * 1000).alias("seconds_per_session"),
        (col("baseline") / MSEC_PER_MINUTE).alias("baseline"),
        "percent_change",
        "trend",
    )


def weekly_engagement_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's weekly engaged time and its trend against a trailing baseline, over the full history."""
    return compute_weekly_engagement_trend(
        Tables(spark, data_dir, settings.sites).analytics_events(), settings
    )


def session_time_quantiles(analytics: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate session time quantiles. Each is an observed value with relative rank error at most ``1/accuracy``."""
    quantiles = percentile_approx(
        "msec", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        _engagement_by_week(analytics)
        .groupBy(*SITE_WEEK_KEY, *USER_SESSION_KEY)
        .agg(F.sum("engagement_time_msec").alias("msec"))
        .dropna()
        .groupBy(*SITE_WEEK_KEY)
        .agg(
            count("*").alias("sessions"),
            *(
                quantiles[i].alias(f"p{percentile}_msec")
                for i, percentile in enumerate(PERCENTILES)
            ),
            F.max("msec").alias("max_msec"),
        )
    )


def approx_engagement_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return median and tail engaged time per session for each site and week, exposing skew that a mean hides."""
    return session_time_quantiles(
        Tables(spark, data_dir, settings.sites).analytics_events()
    )


def engagement_by_source(analytics: DataFrame) -> DataFrame:
    """Aggregate sessions that have a start event by source, using the minimum referrer among their start events."""
    is_session_start = is_event_named(SESSION_START_EVENT)
    sessions = (
        flatten_params(
            filter_event_name(
                analytics, SESSION_START_EVENT, PAGE_VIEW_EVENT, ENGAGEMENT_EVENT
            )
        )
        .dropna(subset=USER_SESSION_KEY)
        .groupBy(SITE, *USER_SESSION_KEY)
        .agg(
            bool_or(is_session_start).alias("started"),
            F.min(when(is_session_start, col("page_referrer"))).alias("referrer"),
            count_if(is_event_named(PAGE_VIEW_EVENT)).alias("page_views"),
            F.sum(when_engaged("engagement_time_msec")).alias("msec"),
        )
        .filter("started")
    )
    total_msec = zeroifnull(F.sum("msec"))
    return sessions.groupBy(SITE, referrer_source(col("referrer")).alias("source")).agg(
        count("*").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        (total_msec / MSEC_PER_MINUTE).alias("engaged_minutes"),
        (total_msec / 1000 / count("*")).alias("seconds_per_session"),
    )


def referrer_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sessions, page views and engaged time per site and traffic source."""
    return engagement_by_source(
        Tables(spark, data_dir, settings.sites).analytics_events()
    )

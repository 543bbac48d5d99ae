"""Pipeline steps from analytics events to engagement metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from inkmeter.functions.dates import format_duration
from inkmeter.functions.params import (
    ENGAGEMENT_EVENT,
    PAGE_VIEW_EVENT,
    SESSION_START_EVENT,
)
from inkmeter.keys import SITE
from inkmeter.operators.filters import filter_event_name
from inkmeter.plans.engagement.summary import (
    analytics_params_flatten,
    engagement_measures,
    summarize_engagement,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

SHARD_KEY = [SITE, "event_date"]
EVENT_KEY = [*SHARD_KEY, "event_name", "user_pseudo_id", "event_timestamp"]


def counted_analytics_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the page view, session start and engagement events used by the reports."""
    analytics = Tables(spark, data_dir, settings.sites).analytics_events()
    return filter_event_name(
        analytics, PAGE_VIEW_EVENT, SESSION_START_EVENT, ENGAGEMENT_EVENT
    )


def integer_params(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the session ID and engagement time from each analytics event's parameters."""
    return analytics_params_flatten(spark, data_dir, settings).select(
        *EVENT_KEY, "ga_session_id", "engagement_time_msec"
    )


def started_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count session starts per site and session key; the key is null if the user or session ID is missing."""
    session_starts = filter_event_name(
        analytics_params_flatten(spark, data_dir, settings), SESSION_START_EVENT
    )
    return session_starts.groupBy(SITE, "session_key").agg(count("*").alias("starts"))


def engagement_with_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each engagement event with the page view and session totals across all sites."""
    flattened = analytics_params_flatten(spark, data_dir, settings)
    totals = (
        flattened.agg(*engagement_measures().aggregates())
        .select(struct("pageviews", "total_sessions"))
        .scalar()
    )
    engagement = filter_event_name(flattened, ENGAGEMENT_EVENT).withColumn(
        "totals", totals
    )
    return engagement.select(*EVENT_KEY, "engagement_time_msec", "totals.*")


def _metric_per_shard(
    spark: SparkSession, data_dir: str, settings: Settings, metric_col: str
) -> DataFrame:
    analytics = Tables(spark, data_dir, settings.sites).analytics_events()
    return summarize_engagement(analytics, SHARD_KEY, settings.sessions_by_user).select(
        *SHARD_KEY, metric_col
    )


def shard_page_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the third-party tracker's page views per site and day."""
    return _metric_per_shard(spark, data_dir, settings, "pageviews")


def shard_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct started sessions, keyed by user and session ID, per site and day."""
    return _metric_per_shard(spark, data_dir, settings, "total_sessions")


def shard_session_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute page views per started session by site and day."""
    return _metric_per_shard(spark, data_dir, settings, "pageviews_per_session")


def shard_engaged_minutes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total engagement time in minutes by site and day."""
    return _metric_per_shard(spark, data_dir, settings, "total_engaged_minutes")


def shard_time_per_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute average engagement time per session, in seconds, by site and day."""
    return _metric_per_shard(
        spark, data_dir, settings, "avg_engagement_time_per_session_sec"
    )


def shard_time_per_user(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute average engagement time per user, in seconds, by site and day."""
    return _metric_per_shard(
        spark, data_dir, settings, "avg_engagement_time_per_user_sec"
    )


def shard_time_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return average engagement time per session by site and day, formatted as in the reports."""
    label = format_duration(col("avg_engagement_time_per_session_sec"))
    return shard_time_per_session(spark, data_dir, settings).withColumn(
        "avg_engagement_time", label
    )

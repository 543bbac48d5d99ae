"""Engagement metrics for reports, and flattening of analytics event parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when

from inkmeter.functions import params
from inkmeter.functions.numbers import MSEC_PER_MINUTE, round_quotient
from inkmeter.functions.params import (
    ENGAGEMENT_EVENT,
    PAGE_VIEW_EVENT,
    SESSION_START_EVENT,
    is_event_named,
)
from inkmeter.keys import SITE
from inkmeter.operators.measures import Measures
from inkmeter.periods import DateRange
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def flatten_params(analytics: DataFrame) -> DataFrame:
    """Flatten ``event_params`` into one column per parameter. Spark prunes any that are unused downstream."""
    param_columns = {
        "ga_session_id": params.tracker_session_id(),
        "engagement_time_msec": params.engaged_msec(),
        "page_location": params.page_location(),
        "page_referrer": params.page_referrer(),
    }
    return (
        analytics.withColumns(param_columns)
        .withColumn(
            "session_key",
            params.session_key(col("user_pseudo_id"), col("ga_session_id")),
        )
        .drop("event_params")
    )


def analytics_params_flatten(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all analytics events with flattened parameters and a session key."""
    return flatten_params(Tables(spark, data_dir, settings.sites).analytics_events())


def when_engaged(column: str) -> Column:
    """Return the column's value for engagement events, and null otherwise."""
    return when(is_event_named(ENGAGEMENT_EVENT), col(column))


def engagement_measures() -> Measures:
    """Return the measures to aggregate over flattened analytics events."""
    return Measures(
        counts={"pageviews": is_event_named(PAGE_VIEW_EVENT)},
        sums={"engaged_msec": when_engaged("engagement_time_msec")},
        distinct={
            "total_sessions": when(
                is_event_named(SESSION_START_EVENT), col("session_key")
            ),
            "engaged_users": when_engaged("user_pseudo_id"),
        },
    )


def engagement_totals(
    analytics: DataFrame, keys: Sequence[str], sessions_by_user: bool
) -> DataFrame:
    """Aggregate the inputs to :func:`engagement_metrics` per group in a single scan.

    Engaged sessions are counted by distinct session id, which collides for users whose sessions began in the
    same second. Set ``sessions_by_user`` to count those sessions separately.
    """
    engaged_session_id = when_engaged(
        "session_key" if sessions_by_user else "ga_session_id"
    )
    return (
        flatten_params(analytics)
        .groupBy(*keys)
        .agg(
            *engagement_measures().aggregates(),
            count_distinct(engaged_session_id).alias("engaged_sessions"),
            bool_or(is_event_named(ENGAGEMENT_EVENT)).alias("has_engagement"),
        )
    )


def engagement_metrics() -> list[Column]:
    """Return the six report metric columns. Ratios are rounded to 2 decimal places, or null if undefined."""
    engaged_msec = col("engaged_msec")
    return [
        col("pageviews"),
        col("total_sessions"),
        round_quotient(col("pageviews"), col("total_sessions"), 2).alias(
            "pageviews_per_session"
        ),
        round_quotient(engaged_msec, lit(MSEC_PER_MINUTE), 2).alias(
            "total_engaged_minutes"
        ),
        round_quotient(engaged_msec, col("engaged_sessions") * 1000, 2).alias(
            "avg_engagement_time_per_session_sec"
        ),
        round_quotient(engaged_msec, col("engaged_users") * 1000, 2).alias(
            "avg_engagement_time_per_user_sec"
        ),
    ]


def summarize_engagement(
    analytics: DataFrame, keys: Sequence[str] = (SITE,), sessions_by_user: bool = False
) -> DataFrame:
    """Compute the six engagement metrics per group."""
    return engagement_totals(analytics, keys, sessions_by_user).select(
        *keys, *engagement_metrics()
    )


def engagement_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Return page views, sessions and engaged time per site for ``date_range``, defaulting to the report week."""
    analytics = Tables(spark, data_dir, settings.sites).analytics_events(
        date_range or settings.report_week
    )
    return summarize_engagement(analytics, sessions_by_user=settings.sessions_by_user)

"""Page views and sessions per site and local day, with weekly rollups.

All events in a session are attributed to the day it started, so sessions are not split at midnight.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from inkmeter.functions.dates import REFERENCE_MONDAY, local_day, week_start
from inkmeter.functions.events import is_page_impression
from inkmeter.functions.numbers import safe_ratio
from inkmeter.keys import SITE
from inkmeter.operators.filters import filter_human_traffic, filter_session_range
from inkmeter.operators.measures import Measures
from inkmeter.periods import DateRange, LocalClock, report_ranges
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

SITE_DAY_KEY = [SITE, "day"]


def traffic_measures() -> Measures:
    return Measures(
        counts={"page_views": is_page_impression()},
        distinct={"sessions": col("session_id")},
    )


def with_session_day(events: DataFrame, clock: LocalClock) -> DataFrame:
    """Keep non-bot events with a non-null ``session_start`` and add its local date as ``day``."""
    session_events = filter_human_traffic(events).filter(isnotnull("session_start"))
    return session_events.withColumn("day", local_day("session_start", clock))


def with_pages_per_session(daily: DataFrame) -> DataFrame:
    return daily.select(
        *SITE_DAY_KEY,
        "page_views",
        "sessions",
        safe_ratio("page_views", "sessions").alias("pps")
    )


def agg_daily_traffic(events: DataFrame, clock: LocalClock) -> DataFrame:
    """Aggregate non-bot events to one row per site and day. Days without such events are omitted."""
    metrics = (
        with_session_day(events, clock)
        .groupBy(*SITE_DAY_KEY)
        .agg(*traffic_measures().aggregates())
    )
    return with_pages_per_session(metrics)


def agg_weekly_traffic(
    daily: DataFrame, anchor_date: date = REFERENCE_MONDAY
) -> DataFrame:
    """Roll up daily traffic by site and week. Weeks start on the weekday of ``anchor_date``."""
    return daily.groupBy(SITE, week_start("day", anchor_date).alias("week_start")).agg(
        F.sum("page_views").alias("page_views"), F.sum("sessions").alias("sessions")
    )


def sort_daily_traffic(daily: DataFrame) -> DataFrame:
    return daily.orderBy(*SITE_DAY_KEY)


def read_daily_traffic(tables: Tables, days: DateRange, clock: LocalClock) -> DataFrame:
    """Compute daily traffic from events whose timestamp and session start fall within ``days``, in local time."""
    start = clock.midnight(days.start)
    end = clock.midnight(days.end)
    return agg_daily_traffic(
        filter_session_range(tables.client_events(start, end), start, end), clock
    )


def daily_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: DateRange | None = None,
) -> DataFrame:
    """Compute page views, sessions and pages per session by site and day, over ``days`` or the report's history."""
    history, _ = report_ranges(settings.report_week.last, settings.history_days)
    tables = Tables(spark, data_dir, settings.sites)
    return sort_daily_traffic(
        read_daily_traffic(tables, days or history, settings.clock)
    )


def all_daily_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute page views, sessions and pages per session by site and local day, over the full history."""
    return agg_daily_traffic(
        Tables(spark, data_dir, settings.sites).client_events(), settings.clock
    )

"""Row filters shared by the ROI table and the reports. By default, rows with a null in a filtered column are dropped."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from inkmeter.functions.dates import in_date_range, in_time_range
from inkmeter.functions.events import has_post, has_text, is_human
from inkmeter.keys import SITE
from inkmeter.periods import DAY, DateRange


def filter_sites(df: DataFrame, sites: Sequence[str] | None) -> DataFrame:
    """Keep rows for the given sites, or all rows if ``sites`` is ``None``."""
    return df if sites is None else df.filter(col(SITE).isin(list(sites)))


def filter_human_traffic(events: DataFrame) -> DataFrame:
    return events.filter(is_human())


def filter_content_events(events: DataFrame) -> DataFrame:
    """Keep events that have both a post ID and a URL."""
    return events.filter(has_post() & has_text("url"))


def is_article(excluded_types: Sequence[str]) -> Column:
    return col("post_type").isNotNull() & ~col("post_type").isin(list(excluded_types))


def filter_post_types(
    df: DataFrame, excluded_types: Sequence[str], keep_untyped: bool = False
) -> DataFrame:
    """Drop posts of the excluded types and, unless ``keep_untyped`` is set, posts with a null type."""
    is_allowed_type = is_article(excluded_types)
    return df.filter(
        is_allowed_type | col("post_type").isNull() if keep_untyped else is_allowed_type
    )


def filter_trailing_days(
    events: DataFrame, now: datetime, days: int, end: datetime | None = None
) -> DataFrame:
    """Keep events since ``days`` * 24 hours before ``now``. Without ``end``, events after ``now`` are also kept."""
    return events.filter(in_time_range("timestamp", now - days * DAY, end))


def filter_session_range(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep events whose timestamp and session start both fall in ``[start, end)``."""
    return events.filter(
        in_time_range("timestamp", start, end)
        & in_time_range("session_start", start, end)
    )


def filter_event_name(analytics: DataFrame, *event_names: str) -> DataFrame:
    return analytics.filter(col("event_name").isin(*event_names))


def filter_week(daily: DataFrame, week_end: date) -> DataFrame:
    """Keep rows for the seven days ending on ``week_end``."""
    return daily.filter(in_date_range("day", DateRange.ending_on(week_end, 7)))

"""Traffic trends against historical baselines, per site and per article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from inkmeter.functions.dates import in_time_range
from inkmeter.functions.events import is_article_view
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.baselines import with_weekly_baseline
from inkmeter.operators.ordered import top_n_per_group
from inkmeter.periods import WEEK
from inkmeter.plans.traffic.daily import (
    agg_daily_traffic,
    agg_weekly_traffic,
    with_session_day,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def compute_weekly_traffic_trend(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare weekly page views with their baseline. Partial weeks at either end are treated as full weeks."""
    weekly = agg_weekly_traffic(agg_daily_traffic(events, settings.clock))
    trends = with_weekly_baseline(
        weekly,
        [SITE],
        "week_start",
        "page_views",
        settings.lookback,
        settings.threshold_pct,
    )
    return trends.select(
        *weekly.columns, "baseline", "baseline_weeks", "percent_change", "trend"
    )


def weekly_traffic_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's weekly traffic and its trend against the preceding weeks, over the full history."""
    return compute_weekly_traffic_trend(
        Tables(spark, data_dir, settings.sites).client_events(), settings
    )


def compute_daily_post_trend(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each post's daily page views with its same-weekday baseline, which excludes days without views."""
    views = with_session_day(events.filter(is_article_view()), settings.clock)
    daily = views.groupBy(*POST_KEY, "day").agg(count("*").alias("page_views"))
    trends = with_weekly_baseline(
        daily, POST_KEY, "day", "page_views", settings.lookback, settings.threshold_pct
    )
    baseline_days = col("baseline_weeks").alias("baseline_days")
    return trends.select(
        *daily.columns, "baseline", baseline_days, "percent_change", "trend"
    )


def post_same_weekday_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each article's daily page views with its last four same weekdays, over the full history."""
    return compute_daily_post_trend(
        Tables(spark, data_dir, settings.sites).client_events(), settings
    )


def find_top_movers(
    events: DataFrame, posts: DataFrame, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return each site's ``top_n`` largest week-over-week page view gains and losses for the report week."""
    week = settings.report_week
    prev_start, start, end = map(
        settings.clock.midnight, (week.start - WEEK, week.start, week.end)
    )
    delta = col("this_week") - col("last_week")
    view_deltas = (
        events.filter(
            is_article_view() & in_time_range("session_start", prev_start, end)
        )
        .groupBy(*POST_KEY)
        .agg(
            count_if(in_time_range("session_start", start, end)).alias("this_week"),
            count_if(in_time_range("session_start", prev_start, start)).alias(
                "last_week"
            ),
        )
        .filter(delta != 0)
        .withColumns(
            {"delta": delta, "direction": when(delta > 0, "up").otherwise("down")}
        )
    )
    top_movers = top_n_per_group(
        view_deltas, [SITE, "direction"], [F.abs("delta").desc(), "wp_post_id"], top_n
    )
    return top_movers.join(posts, POST_KEY, "left").select(
        SITE,
        "direction",
        "position",
        "wp_post_id",
        "article_title",
        "this_week",
        "last_week",
        "delta",
    )


def weekly_article_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the articles that gained and lost the most page views in the report week, to explain its trend."""
    tables = Tables(spark, data_dir, settings.sites)
    return find_top_movers(tables.client_events(), tables.post_metadata(), settings)

"""Traffic breakdowns by daypart and page URL."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, weekday

from inkmeter.functions.dates import local_time
from inkmeter.functions.events import (
    has_text,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import safe_ratio
from inkmeter.functions.text import page_address
from inkmeter.keys import SITE
from inkmeter.operators.frequent import find_heavy_hitters
from inkmeter.periods import LocalClock
from inkmeter.plans.traffic.daily import traffic_measures
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def profile_dayparts(events: DataFrame, clock: LocalClock) -> DataFrame:
    """Aggregate non-bot traffic by site, local weekday (Monday = 1) and hour.

    When an hour repeats at the end of daylight saving time, both occurrences count towards that hour.
    """
    site_views = F.sum("page_views").over(Window.partitionBy(SITE))
    return (
        events.filter(is_human())
        .withColumn("local", local_time("timestamp", clock))
        .groupBy(
            SITE,
            (weekday("local") + 1).alias("weekday"),
            hour("local").alias("local_hour"),
        )
        .agg(*traffic_measures().aggregates(), total_ad_revenue().alias("revenue"))
        .withColumn("page_view_share", safe_ratio("page_views", site_views))
    )


def daypart_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute traffic and revenue by local weekday and hour, to help schedule publishing and ad sales."""
    return profile_dayparts(
        Tables(spark, data_dir, settings.sites).client_events(), settings.clock
    )


def find_heavy_hitter_pages(
    events: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find pages with at least ``1 / inverse_support`` of all non-bot page views.

    Counts are approximate and may be overestimated by less than half of that share.
    """
    views = events.filter(is_human() & is_page_impression() & has_text("url"))
    return find_heavy_hitters(views, page_address("url"), inverse_support).toDF(
        "page", "approx_views", "total_views"
    )


def approx_heavy_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the page URLs that account for at least 0.1% of all non-bot page views."""
    return find_heavy_hitter_pages(
        Tables(spark, data_dir, settings.sites).client_events()
    )

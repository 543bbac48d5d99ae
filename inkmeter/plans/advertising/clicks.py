"""Attribute ad clicks to the impressions that preceded them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from inkmeter.functions.dates import seconds_between, time_bucket
from inkmeter.functions.events import (
    has_text,
    is_ad_click,
    is_ad_event,
    is_ad_impression,
    is_human,
)
from inkmeter.functions.numbers import money_sum
from inkmeter.keys import PAGE_VIEW_KEY
from inkmeter.operators.joins import distinct_key_hashes, split_by_key_hash
from inkmeter.operators.ordered import max_before, with_running_aggregates
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df, scratch_table


def attribute_clicks(
    events: DataFrame, instant_threshold_seconds: float = 1.0
) -> DataFrame:
    """Return one row per page view and click time, with the latest impression at or before the click.

    Few page views have a click, so the rest are filtered out before sorting.
    """
    ad_events = events.filter(is_human() & has_text("page_view_id") & is_ad_event())
    clicked_view_hashes = scratch_table(
        distinct_key_hashes(ad_events.filter(is_ad_click()), PAGE_VIEW_KEY), "clicked"
    )
    clicked_view_events, _ = split_by_key_hash(
        ad_events, PAGE_VIEW_KEY, clicked_view_hashes
    )
    events_by_timestamp = checkpoint_df(
        clicked_view_events.groupBy(*PAGE_VIEW_KEY, "timestamp").agg(
            count_if(is_ad_click()).alias("click_rows"),
            money_sum(when(is_ad_click(), col("revenue"))).alias("click_revenue"),
            F.max(when(is_ad_impression(), col("timestamp"))).alias("shown_now"),
        )
    )
    timeline = with_running_aggregates(
        events_by_timestamp,
        PAGE_VIEW_KEY,
        ["timestamp"],
        time_bucket("timestamp"),
        shown_earlier=max_before(col("shown_now")),
    )
    impression_at = coalesce("shown_now", "shown_earlier")
    delay = seconds_between(impression_at, col("timestamp")).cast("double")
    click_status = (
        when(impression_at.isNull(), "orphan")
        .when(delay < instant_threshold_seconds, "instant")
        .otherwise("ok")
    )
    return timeline.filter(col("click_rows") > 0).select(
        *PAGE_VIEW_KEY,
        col("timestamp").alias("clicked_at"),
        "click_rows",
        "click_revenue",
        impression_at.alias("impression_at"),
        delay.alias("delay_seconds"),
        click_status.alias("verdict"),
    )


def ad_click_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each ad click to its preceding impression, flagging orphan and implausibly fast clicks."""
    return attribute_clicks(Tables(spark, data_dir, settings.sites).client_events())

"""Predict the click probability of page views with ads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    hour,
    log,
    lower,
    when,
)

from inkmeter.functions.dates import local_time, in_time_range
from inkmeter.functions.events import (
    has_text,
    is_ad_click,
    is_ad_event,
    is_ad_impression,
    is_human,
)
from inkmeter.functions.text import post_category
from inkmeter.keys import PAGE_VIEW_KEY, POST_KEY, SITE
from inkmeter.models.classify import with_features, with_probability
from inkmeter.operators.joins import skew_join
from inkmeter.periods import LocalClock
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df, scratch_table

CONTEXT_COLUMNS = [SITE, "category", "post_type", "quarter_of_day"]


def build_ad_page_views(
    events: DataFrame, posts: DataFrame, clock: LocalClock
) -> DataFrame:
    """Return one row per page view with ads. Only ``clicked`` uses click events, which prevents label leakage."""
    page_views = (
        events.filter(is_human() & has_text("page_view_id") & is_ad_event())
        .groupBy(*PAGE_VIEW_KEY)
        .agg(
            count_if(is_ad_impression()).alias("ad_impressions"),
            bool_or(is_ad_click()).alias("clicked"),
            F.min(when(is_ad_impression(), col("timestamp"))).alias("shown_at"),
            F.max(when(is_ad_impression(), col("wp_post_id"))).alias("wp_post_id"),
        )
        .filter(col("ad_impressions") > 0)
    )
    articles = posts.select(
        *POST_KEY, "post_type", lower(post_category()).alias("category")
    )
    quarter_of_day = floor(hour(local_time("shown_at", clock)) / 6).cast("string")
    return skew_join(page_views, articles, POST_KEY, "left").withColumn(
        "quarter_of_day", quarter_of_day
    )


def _with_click_features(df: DataFrame) -> DataFrame:
    ad_load_features = {
        "log_ads": log("ad_impressions"),
        "inverse_ads": 1 / col("ad_impressions"),
    }
    return with_features(
        df.withColumns(ad_load_features), list(ad_load_features), CONTEXT_COLUMNS
    )


def predict_clicks(page_views: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on page views before ``cutoff`` and score the rest.

    Page views with the same features and label become one weighted row, so the training set barely grows with traffic.
    """
    page_views = scratch_table(page_views, "page-views")
    train_df = (
        page_views.filter(in_time_range("shown_at", None, cutoff))
        .groupBy(*CONTEXT_COLUMNS, "ad_impressions", col("clicked").alias("label"))
        .agg(count("*").alias("weight"))
    )
    scoring_df = _with_click_features(
        page_views.filter(in_time_range("shown_at", cutoff, None))
    )
    scored = with_probability(
        scoring_df, _with_click_features(checkpoint_df(train_df)), "click_probability"
    )
    return scored.select(
        *PAGE_VIEW_KEY, "ad_impressions", "clicked", "click_probability"
    )


def ad_click_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the click probability of each page view in the ROI period from site, article, time and ad load."""
    tables = Tables(spark, data_dir, settings.sites)
    page_views = build_ad_page_views(
        tables.client_events(), tables.post_metadata(), settings.clock
    )
    return predict_clicks(page_views, settings.roi_start)

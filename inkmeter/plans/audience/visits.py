"""Session facts and article revenue attribution for human traffic, keyed by the tracker's session ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from inkmeter.functions.events import (
    has_post,
    has_text,
    is_ad_event,
    is_ad_impression,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import money_sum
from inkmeter.keys import POST_KEY, SESSION_KEY
from inkmeter.operators.joins import skew_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table


def _touchpoint(timestamp_col: str, condition: Column) -> Column:
    """Return a struct that sorts by timestamp and then post id, or null where ``condition`` is not met."""
    return when(condition, struct(col(timestamp_col).alias("at"), "wp_post_id"))


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by session. Entry and exit posts use min/max, which avoids sorting long sessions."""
    touchpoint = _touchpoint(
        "timestamp", is_page_impression() & isnotnull("wp_post_id")
    )
    return (
        events.filter(is_human() & has_text("session_id"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
            count_if(is_page_impression()).alias("page_views"),
            count_if(is_ad_impression()).alias("ad_impressions"),
            F.min(touchpoint)["wp_post_id"].alias("entry_post_id"),
            F.max(touchpoint)["wp_post_id"].alias("exit_post_id"),
            total_ad_revenue().alias("revenue"),
        )
        .withColumn("bounced", col("page_views") <= 1)
    )


def session_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per human session with its time range, page depth, entry and exit posts, and revenue."""
    return summarize_sessions(Tables(spark, data_dir, settings.sites).client_events())


def attribute_session_revenue(events: DataFrame) -> DataFrame:
    """Attribute each session's revenue, from all its pages, to its viewed posts. Sessions with none are dropped."""
    is_post_view = is_page_impression() & has_post()
    has_post_id = isnotnull("wp_post_id")
    # One row per session and viewed post, plus a row with a null post id for the session's ad events.
    session_posts = (
        events.filter(
            is_human() & has_text("session_id") & (is_post_view | is_ad_event())
        )
        .groupBy(
            *SESSION_KEY, when(is_post_view, col("wp_post_id")).alias("wp_post_id")
        )
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            total_ad_revenue().alias("earned"),
        )
    )
    session_posts = scratch_table(session_posts, "session-parts")
    sessions = session_posts.groupBy(*SESSION_KEY).agg(
        money_sum("earned").alias("revenue"),
        count("wp_post_id").alias("posts"),
        F.min(_touchpoint("first", has_post_id))["wp_post_id"].alias("entry_post"),
        F.max(_touchpoint("last", has_post_id))["wp_post_id"].alias("exit_post"),
    )
    revenue = col("revenue")
    is_entry, is_exit = (
        col("wp_post_id") == col(column) for column in ("entry_post", "exit_post")
    )
    return (
        skew_join(session_posts.filter(has_post_id), sessions, SESSION_KEY)
        .groupBy(*POST_KEY)
        .agg(
            count("*").alias("sessions"),
            count_if(is_entry).alias("entry_sessions"),
            money_sum(when(is_entry, revenue)).alias("first_touch_revenue"),
            money_sum(when(is_exit, revenue)).alias("last_touch_revenue"),
            money_sum(revenue / col("posts")).alias("split_revenue"),
        )
    )


def session_revenue_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return session ad revenue per article under first-touch, last-touch and linear (equal split) attribution."""
    return attribute_session_revenue(
        Tables(spark, data_dir, settings.sites).client_events()
    )

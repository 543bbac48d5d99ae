"""Attribute revenue to each article's byline as of the time the revenue was earned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from inkmeter.functions.dates import utc_day
from inkmeter.functions.events import has_post, is_ad_event, is_human
from inkmeter.functions.numbers import money_sum
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.joins import as_of_join, salted_join
from inkmeter.plans.posts.revisions import REVISION_ORDER
from inkmeter.plans.roi.breakdowns import UNKNOWN_AUTHOR
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df


def _revenue_between_revisions(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Pre-aggregate ad events by post and day, keeping exact timestamps only on days when the post was revised."""
    revision_days = revisions.select(
        *POST_KEY, utc_day("revised_at").alias("day"), lit(True).alias("edited")
    ).distinct()
    ad_events = events.filter(is_human() & is_ad_event() & has_post()).withColumn(
        "day", utc_day()
    )
    earned_at = when(col("edited"), col("timestamp")).otherwise(
        col("day").cast("timestamp_ntz")
    )
    return (
        salted_join(ad_events, revision_days, [*POST_KEY, "day"], "left")
        .groupBy(*POST_KEY, earned_at.alias("earned_at"))
        .agg(count("*").alias("ad_events"), money_sum("revenue").alias("revenue"))
    )


def attribute_revenue_to_authors(
    events: DataFrame, posts: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate ad revenue by site and point-in-time byline.

    Before a post's first revision, the byline comes from ``posts``. While a post is deleted, its author is unknown.
    """
    earnings = checkpoint_df(_revenue_between_revisions(events, revisions))
    author_name = when(~col("is_deleted"), col("author_display_name")).alias("name")
    author_revisions = revisions.select(
        *POST_KEY, *REVISION_ORDER, author_name
    ).distinct()
    attributed_revenue = (
        as_of_join(
            earnings, author_revisions, POST_KEY, "earned_at", REVISION_ORDER, "edit"
        )
        .groupBy(*POST_KEY, isnull("edit").alias("unedited"), "edit.name")
        .agg(
            F.sum("ad_events").alias("ad_events"), money_sum("revenue").alias("revenue")
        )
    )
    effective_author = when(col("unedited"), col("author_display_name")).otherwise(
        col("name")
    )
    byline = when(effective_author != "", effective_author).otherwise(UNKNOWN_AUTHOR)
    return (
        attributed_revenue.join(posts, POST_KEY, "left")
        .groupBy(SITE, byline.alias("byline"))
        .agg(
            F.sum("ad_events").alias("ad_events"),
            count_distinct("wp_post_id").alias("posts"),
            money_sum("revenue").alias("revenue"),
        )
    )


def author_revenue_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ad revenue per site and byline, using the byline in effect when the revenue was earned."""
    tables = Tables(spark, data_dir, settings.sites)
    return attribute_revenue_to_authors(
        tables.client_events(), tables.post_metadata(), tables.post_revisions()
    )

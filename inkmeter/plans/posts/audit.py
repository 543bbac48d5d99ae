"""Audit post metadata for defects that affect the ROI table or its export, for editors to fix."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnan,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    when,
)

from inkmeter.functions.dates import utc_day
from inkmeter.functions.events import has_post, has_text, is_human, total_ad_revenue
from inkmeter.functions.text import clean_url
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.joins import skew_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.schemas import POST_ATTRIBUTES
from inkmeter.sources.tables import Tables

ADDRESS = [SITE, "cleaned_url"]


def list_defects(posts: DataFrame, today: date) -> DataFrame:
    """Return each post's key with a ``defects`` array, which may be empty."""
    posts = posts.withColumn("cleaned_url", clean_url("permalink"))
    duplicate_urls = (
        posts.filter(has_text("cleaned_url"))
        .groupBy(*ADDRESS)
        .count()
        .filter(col("count") > 1)
    )
    null_checks = [isnull(name) for name in POST_ATTRIBUTES if name != "post_type"]
    checks = {
        "no_type": isnull("post_type"),
        "null_attribute": reduce(or_, null_checks, isnan("sentiment")),
        "future_date": utc_day("wp_publish_date") > today,
        "bad_permalink": regexp_count("cleaned_url", lit("://")) != 1,
        "shared_permalink": isnotnull("count"),
    }
    defects = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return skew_join(posts, duplicate_urls, ADDRESS, "left").select(
        *POST_KEY, defects.alias("defects")
    )


def audit_posts(events: DataFrame, posts: DataFrame, today: date) -> DataFrame:
    """Return one row per post and defect, with the post's all-time non-bot event count and ad revenue."""
    post_totals = (
        events.filter(is_human() & has_post())
        .groupBy(*POST_KEY)
        .agg(count("*").alias("events"), total_ad_revenue().alias("revenue"))
    )
    defect = explode(coalesce("defects", lit(["no_metadata"]))).alias("defect")
    return (
        list_defects(posts, today)
        .join(post_totals, POST_KEY, "full")
        .select(*POST_KEY, defect, "events", "revenue")
        .fillna(0)
    )


def post_metadata_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find posts whose metadata would exclude them from ROI, produce a malformed URL or fail an export check."""
    tables = Tables(spark, data_dir, settings.sites)
    return audit_posts(
        tables.client_events(), tables.post_metadata(), settings.run_date
    )

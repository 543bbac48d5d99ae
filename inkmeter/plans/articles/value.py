"""Article value metrics over the full event history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from inkmeter.functions import params
from inkmeter.functions.dates import instant, whole_days_between
from inkmeter.functions.events import (
    is_not_true,
    has_post,
    is_ad_event,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import (
    MONEY_SCALE,
    MSEC_PER_MINUTE,
    log_bucket,
    money_sum,
    to_money_units,
    safe_ratio,
)
from inkmeter.functions.text import clean_url, page_address
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.filters import filter_event_name, filter_post_types
from inkmeter.operators.joins import salted_join, skew_join
from inkmeter.operators.ordered import sum_before, with_running_aggregates
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

HORIZON_DAYS = (1, 7, 28)


def revenue_by_post(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_human() & is_ad_event())
        .groupBy(*POST_KEY)
        .agg(total_ad_revenue().alias("revenue"))
    )


def with_article_age(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Keep human events at or after their post's publish time and add the post's ``age`` in full 24-hour periods."""
    published_at = col("wp_publish_date")
    return (
        salted_join(
            events.filter(is_human() & isnotnull("wp_post_id")),
            posts.select(*POST_KEY, published_at),
            POST_KEY,
        )
        .filter(col("timestamp") >= published_at)
        .withColumn("age", whole_days_between(published_at, col("timestamp")))
    )


def compute_lifetime_value(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute lifetime metrics per post with a publish time. Half-life is the days taken to reach half its views."""
    post_window = Window.partitionBy(*POST_KEY)
    reached_half_views = 2 * F.sum("views").over(post_window.orderBy("age")) >= F.sum(
        "views"
    ).over(post_window)
    horizon_revenue = {
        f"revenue_{days}d": when(col("age") < days, col("revenue"))
        for days in HORIZON_DAYS
    }
    lifetime_metrics = (
        with_article_age(events.filter(is_page_impression() | is_ad_event()), posts)
        .groupBy(*POST_KEY, "age")
        .agg(
            total_ad_revenue().alias("revenue"),
            count_if(is_page_impression()).alias("views"),
        )
        .withColumn("past_half", reached_half_views & (col("views") > 0))
        .groupBy(*POST_KEY)
        .agg(
            *(
                money_sum(amount).alias(name)
                for name, amount in horizon_revenue.items()
            ),
            money_sum("revenue").alias("revenue_total"),
            F.sum("views").alias("page_views"),
            F.min(when(col("past_half"), col("age") + 1)).alias("half_life_days"),
        )
    )
    published_posts = posts.select(*POST_KEY, "wp_publish_date").dropna()
    return published_posts.join(lifetime_metrics, POST_KEY, "left").fillna(
        0, [*horizon_revenue, "revenue_total", "page_views"]
    )


def article_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's revenue in its first 1, 7 and 28 days, and its traffic half-life."""
    tables = Tables(spark, data_dir, settings.sites)
    return compute_lifetime_value(tables.client_events(), tables.post_metadata())


def compute_engagement_roi(
    events: DataFrame, analytics: DataFrame, posts: DataFrame
) -> DataFrame:
    """Compute ad revenue per engaged hour for each post.

    Third-party analytics events identify pages only by URL. A URL shared by several posts maps to the
    lowest post id.
    """
    url_to_post = (
        posts.groupBy(SITE, clean_url("permalink").alias("address"))
        .agg(F.min("wp_post_id").alias("wp_post_id"))
        .filter(col("address") != "")
    )
    engagement = (
        filter_event_name(analytics, params.ENGAGEMENT_EVENT)
        .groupBy(SITE, page_address(params.page_location()).alias("address"))
        .agg(
            count("*").alias("engagement_events"),
            (zeroifnull(F.sum(params.engaged_msec())) / MSEC_PER_MINUTE).alias(
                "engaged_minutes"
            ),
        )
    )
    return (
        engagement.join(url_to_post, [SITE, "address"])
        .drop("address")
        .join(revenue_by_post(events), POST_KEY, "left")
        .fillna({"revenue": 0.0})
        .withColumn(
            "revenue_per_engaged_hour",
            safe_ratio(col("revenue") * 60, "engaged_minutes"),
        )
    )


def article_engagement_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return engaged time and ad revenue per article, matching the two trackers by page URL."""
    tables = Tables(spark, data_dir, settings.sites)
    return compute_engagement_roi(
        tables.client_events(), tables.analytics_events(), tables.post_metadata()
    )


def _ceil_div(numerator: Column, denominator: Column) -> Column:
    return call_function("div", numerator + denominator - 1, denominator)


def compute_revenue_concentration(events: DataFrame) -> DataFrame:
    """Compute concentration metrics over each site's posts with positive revenue, in exact integer money units.

    Posts with equal revenue are grouped into one level. All metrics derive from the cumulative post count and
    revenue above each level, which avoids sorting a whole site in one task or comparing posts pairwise.
    """
    amount = col("amount")
    post_count = col("count")
    revenue_levels = checkpoint_df(
        revenue_by_post(events.filter(has_post()))
        .groupBy(
            SITE, to_money_units(col("revenue")).cast("decimal(24,0)").alias("amount")
        )
        .count()
        .filter(amount > 0)
        .withColumn("richest_first", -amount)
    )
    site_totals = revenue_levels.groupBy(SITE).agg(
        F.sum(post_count).alias("earning_posts"),
        F.sum(amount * post_count).alias("total"),
    )
    ranked_levels = with_running_aggregates(
        revenue_levels,
        [SITE],
        ["richest_first"],
        log_bucket(col("richest_first")),
        posts_above=sum_before(post_count),
        amount_above=sum_before(amount * post_count),
    )

    total_posts = col("earning_posts")
    total_amount = col("total")
    posts_above = col("posts_above")
    posts_below = total_posts - posts_above - post_count
    top_decile_posts = greatest(
        lit(0), least(post_count, _ceil_div(total_posts, lit(10)) - posts_above)
    )
    scaled_gap_to_80_pct = 4 * total_amount - 5 * col("amount_above")
    posts_needed = when(
        scaled_gap_to_80_pct > 0,
        least(post_count, _ceil_div(scaled_gap_to_80_pct, 5 * amount)),
    )
    total_as_double = total_amount.cast("double")
    return (
        skew_join(ranked_levels, site_totals, [SITE])
        .groupBy(SITE, total_posts, total_amount)
        .agg(
            (total_as_double / MONEY_SCALE).alias("revenue"),
            (F.max(amount) / total_as_double).alias("top_post_share"),
            (F.sum(amount * top_decile_posts) / total_as_double).alias(
                "top_decile_share"
            ),
            F.sum(posts_needed).alias("posts_for_80_percent"),
            (
                F.sum(amount * post_count * (posts_below - posts_above))
                / (total_posts * total_as_double)
            ).alias("gini"),
        )
        .drop("total")
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how concentrated each site's ad revenue is among its top articles."""
    return compute_revenue_concentration(
        Tables(spark, data_dir, settings.sites).client_events()
    )


def find_dormant_articles(
    events: DataFrame, posts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return articles published before the ROI period that have had no human views since it began."""
    cutoff = instant(settings.roi_start)
    view_stats = (
        events.filter(is_human() & is_page_impression())
        .groupBy(*POST_KEY)
        .agg(
            count("*").alias("earlier_views"),
            F.max("timestamp").alias("last_viewed_at"),
        )
    )
    return (
        filter_post_types(posts, settings.excluded_post_types)
        .filter(col("wp_publish_date") < cutoff)
        .select(*POST_KEY, "article_title", "wp_publish_date")
        .join(view_stats, POST_KEY, "left")
        .filter(is_not_true(col("last_viewed_at") >= cutoff))
        .fillna({"earlier_views": 0})
    )


def dormant_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return published articles with no human views since the ROI period began, and their last view time."""
    tables = Tables(spark, data_dir, settings.sites)
    return find_dormant_articles(
        tables.client_events(), tables.post_metadata(), settings
    )

"""ROI breakdowns by author, category, article, length and tone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnan,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from inkmeter.functions.events import is_paid_impression, total_ad_revenue
from inkmeter.functions.numbers import (
    money_sum,
    to_money_units,
    per_thousand,
    safe_ratio,
)
from inkmeter.functions.text import HOMEPAGE, post_category
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.ordered import top_n_per_group, with_rank
from inkmeter.plans.roi.table import RoiRules, aggregate_by_post_day, read_roi_inputs
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.storage import checkpoint_df

UNKNOWN_AUTHOR = "(unknown)"
MEDIUM_FROM_WORDS, LONG_FROM_WORDS = 400, 1000
NEUTRAL_TONE_LIMIT = 0.25


def rank_authors(events: DataFrame, rules: RoiRules) -> DataFrame:
    """Rank each site's authors by revenue.

    Bylines are trimmed and lowercased before grouping. Audience counts are distinct across posts and days.
    """
    normalized_byline = nullif(lower(trim("author_display_name")), lit(""))
    attributed_events = rules.label(events, "author", normalized_byline, UNKNOWN_AUTHOR)
    author_totals = attributed_events.groupBy(SITE, "author").agg(
        count_distinct("wp_post_id").alias("posts"),
        count_distinct("user_id").alias("users"),
        count_distinct("page_view_id").alias("pageviews"),
        total_ad_revenue().alias("revenue"),
    )
    yield_metrics = {
        "revenue_per_post": safe_ratio("revenue", "posts"),
        "page_rpm": per_thousand("revenue", "pageviews"),
    }
    return with_rank(
        checkpoint_df(author_totals.withColumns(yield_metrics)),
        [SITE],
        to_money_units(col("revenue")),
        "revenue_rank",
    )


def author_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's authors, ranked by article revenue over the ROI date range."""
    return rank_authors(*read_roi_inputs(spark, data_dir, settings))


def roll_up_by_category(events: DataFrame, rules: RoiRules) -> DataFrame:
    """Roll up revenue and audience to category, site and network level.

    Distinct counts are recomputed at each level, so a total can be less than the sum of its rows.
    Three distinct counts at three levels expand each row twelve times, so events are pre-aggregated to about
    one row per page view.
    """
    page_views = (
        rules.label(events, "website_category", post_category(), HOMEPAGE)
        .groupBy(SITE, "website_category", "user_id", "page_view_id", "session_id")
        .agg(
            total_ad_revenue().alias("revenue"),
            count_if(is_paid_impression()).alias("ad_impressions_with_revenue"),
        )
    )
    rollup_totals = checkpoint_df(
        rules.with_blended_revenue(page_views)
        .rollup(SITE, "website_category")
        .agg(
            get(lit(["category", "site", "network"]), bit_count(grouping_id())).alias(
                "level"
            ),
            money_sum("revenue").alias("revenue"),
            money_sum("total_revenue_blended_ecpm").alias("blended_revenue"),
            count_distinct("user_id").alias("users"),
            count_distinct("page_view_id").alias("pageviews"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    network_revenue = (
        rollup_totals.filter(col("level") == "network").select("revenue").scalar()
    )
    return rollup_totals.select(
        "level",
        *rollup_totals.drop("level").columns,
        per_thousand("revenue", "pageviews").alias("page_rpm"),
        safe_ratio("revenue", network_revenue).alias("revenue_share"),
    )


def category_roi_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and distinct audience counts per category, with site and network totals."""
    return roll_up_by_category(*read_roi_inputs(spark, data_dir, settings))


def aggregate_by_article(events: DataFrame, rules: RoiRules) -> DataFrame:
    """Sum the daily ROI metrics for each article and join its metadata."""
    totals = (
        aggregate_by_post_day(rules.in_span(events))
        .groupBy(*POST_KEY)
        .agg(
            money_sum("total_revenue").alias("revenue"),
            F.sum("total_pageviews").alias("pageviews"),
            F.sum("ad_impressions_with_revenue").alias("paid_impressions"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    return rules.with_article(totals)


def rank_articles(articles: DataFrame, count: int = 20) -> DataFrame:
    """Return each site's top ``count`` articles by revenue, breaking ties by lowest post ID.

    ``articles`` is the output of :func:`aggregate_by_article`.
    """
    output_columns = [
        "wp_post_id",
        "article_title",
        "cleaned_url",
        "revenue",
        "pageviews",
        "active_days",
    ]
    articles = checkpoint_df(articles.select(SITE, *output_columns))
    site_revenue = articles.groupBy(SITE).agg(
        money_sum("revenue").alias("site_revenue")
    )
    top_ranked = top_n_per_group(
        articles, [SITE], [to_money_units(col("revenue")).desc(), "wp_post_id"], count
    )
    cumulative_revenue = money_sum(
        "revenue", over=Window.partitionBy(SITE).orderBy("position")
    )
    return top_ranked.join(site_revenue, SITE).select(
        SITE,
        "position",
        *output_columns,
        safe_ratio(cumulative_revenue, "site_revenue").alias("cumulative_share"),
    )


def top_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's 20 highest-earning articles, with their cumulative share of site revenue."""
    return rank_articles(
        aggregate_by_article(*read_roi_inputs(spark, data_dir, settings))
    )


def yield_by_length_and_tone(articles: DataFrame) -> DataFrame:
    """Sum the output of :func:`aggregate_by_article` by site, length band and tone; ``all`` marks a subtotal."""
    length = col("lexeme_count")
    sentiment = col("sentiment")
    bands = {
        "length_band": when(length.isNull(), "unknown")
        .when(length < MEDIUM_FROM_WORDS, "short")
        .when(length < LONG_FROM_WORDS, "medium")
        .otherwise("long"),
        "tone": when(sentiment.isNull() | isnan(sentiment), "unknown")
        .when(sentiment < -NEUTRAL_TONE_LIMIT, "negative")
        .when(sentiment > NEUTRAL_TONE_LIMIT, "positive")
        .otherwise("neutral"),
    }
    grouping_sets = [
        [SITE, "length_band", "tone"],
        [SITE, "length_band"],
        [SITE, "tone"],
        [SITE],
    ]
    return (
        articles.withColumns(bands)
        .groupingSets(grouping_sets, SITE, *bands)
        .agg(
            F.count("*").alias("posts"),
            F.sum("pageviews").alias("pageviews"),
            F.sum("paid_impressions").alias("paid_impressions"),
            money_sum("revenue").alias("revenue"),
        )
        .fillna("all", list(bands))
        .withColumn("paid_per_pageview", safe_ratio("paid_impressions", "pageviews"))
        .withColumn("page_rpm", per_thousand("revenue", "pageviews"))
    )


def length_sentiment_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ad yield by article length and tone."""
    return yield_by_length_and_tone(
        aggregate_by_article(*read_roi_inputs(spark, data_dir, settings))
    )

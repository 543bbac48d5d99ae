"""Pipeline steps from tracker events to the ROI table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from inkmeter.functions.dates import format_event_day
from inkmeter.functions.events import is_page_impression, is_paid_impression
from inkmeter.functions.numbers import safe_ratio
from inkmeter.functions.text import clean_url, post_category
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators import filters
from inkmeter.plans.roi import table
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

POST_DAY_KEY = [*POST_KEY, "day"]


def all_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read all tracker events using the declared schema."""
    return Tables(spark, data_dir, settings.sites).client_events()


def roi_site_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events from the sites included in ROI."""
    tables = Tables(spark, data_dir)
    return table.RoiRules.read(tables, settings).on_roi_sites(tables.client_events())


def events_without_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events explicitly marked as non-bot traffic."""
    return filters.filter_human_traffic(all_events(spark, data_dir, settings))


def content_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events that have both a post ID and a page URL."""
    return filters.filter_content_events(all_events(spark, data_dir, settings))


def roi_span_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events since the start of the ROI lookback window."""
    return filters.filter_trailing_days(
        all_events(spark, data_dir, settings), settings.run_time, settings.roi_days
    )


def events_with_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all events, left joined with post metadata."""
    tables = Tables(spark, data_dir, settings.sites)
    return table.join_events_metadata(tables.client_events(), tables.post_metadata())


def article_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events joined with post metadata and filtered to article post types."""
    joined = events_with_metadata(spark, data_dir, settings)
    return filters.filter_post_types(
        joined, settings.excluded_post_types, settings.keep_unmatched
    )


def tracked_posts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct keys of posts with at least one event on an ROI site."""
    return table.distinct_post_keys(roi_site_events(spark, data_dir, settings))


def events_per_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events per site and ``dt_event``, which helps detect client clock skew."""
    grouped = all_events(spark, data_dir, settings).groupBy(
        SITE, format_event_day().alias("dt_event")
    )
    return grouped.agg(count("*").alias("events"))


def cleaned_permalinks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each post's raw and cleaned permalink."""
    posts = Tables(spark, data_dir, settings.sites).post_metadata()
    return posts.select(
        *POST_KEY, "permalink", clean_url("permalink").alias("cleaned_url")
    )


def post_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each post's permalink and the category extracted from it."""
    posts = Tables(spark, data_dir, settings.sites).post_metadata()
    return posts.select(
        *POST_KEY, "permalink", post_category().alias("website_category")
    )


def tracked_site_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the blended eCPM for each distinct site in the events, including unconfigured sites."""
    tables = Tables(spark, data_dir, settings.sites)
    sites = tables.client_events().select(SITE).distinct()
    return table.with_site_rate(sites, tables.site_settings(), settings, "blended_eCPM")


def paid_ads_per_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute paid impressions per page load for each post; null for posts with no page loads."""
    ratio = safe_ratio(count_if(is_paid_impression()), count_if(is_page_impression()))
    return (
        content_events(spark, data_dir, settings)
        .groupBy(*POST_KEY)
        .agg(ratio.alias("paid_per_load"))
    )


def _post_day_measures(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    """Compute metrics per post and day in the ROI lookback window, before filtering by post type."""
    events, rules = table.read_roi_inputs(spark, data_dir, settings)
    metrics = table.with_yield_ratios(
        table.aggregate_by_post_day(rules.in_span(events))
    )
    return rules.with_blended_revenue(metrics).select(*POST_DAY_KEY, *columns)


def post_day_impressions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and paid ad impressions per post and day in the ROI lookback window, for all post types."""
    return _post_day_measures(
        spark, data_dir, settings, "total_ad_impressions", "ad_impressions_with_revenue"
    )


def post_day_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum tracked ad revenue per post and day in the ROI lookback window, for all post types."""
    return _post_day_measures(spark, data_dir, settings, "total_revenue")


def post_day_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact user, page view and session counts per post and day in the ROI window, for all post types."""
    return _post_day_measures(
        spark, data_dir, settings, "total_users", "total_pageviews", "total_sessions"
    )


def post_day_blended_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue at the site's blended eCPM per post and day in the ROI lookback window, for all post types."""
    return _post_day_measures(
        spark, data_dir, settings, "blended_eCPM", "total_revenue_blended_ecpm"
    )


def post_day_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute paid impressions per page view and page views per visit by post and day in the ROI lookback window."""
    return _post_day_measures(
        spark, data_dir, settings, "monetizable_imp_per_pv", "pageviews_per_visit"
    )


def article_day_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the key and dimension columns of the ROI table, without its metrics."""
    events, rules = table.read_roi_inputs(spark, data_dir, settings)
    return rules.table(events).select(
        table.ROI_COLUMNS[: table.ROI_COLUMNS.index("blended_eCPM")]
    )

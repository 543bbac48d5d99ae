"""Audit the ROI table for excluded events, duplicate events, day-over-day changes and null values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, lit, when

from inkmeter.functions.dates import utc_day
from inkmeter.functions.events import (
    is_not_true,
    has_post,
    has_text,
    is_ad_event,
    is_human,
    total_ad_revenue,
)
from inkmeter.functions.numbers import money_sum, to_money_units
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.filters import is_article
from inkmeter.operators.joins import broadcast_if_small
from inkmeter.operators.quality import count_null_cells
from inkmeter.operators.repeats import repartition_by_keys
from inkmeter.periods import DAY
from inkmeter.plans.roi.table import (
    ROI_KEY,
    RoiRules,
    aggregate_by_post_day,
    read_roi_inputs,
    roi_measures,
    sort_roi,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.schemas import EVENT_FIELDS
from inkmeter.sources.tables import Tables


def explain_exclusions(events: DataFrame, rules: RoiRules) -> DataFrame:
    """Aggregate events and revenue by site and the first ROI rule that excludes them, or ``kept`` if none does."""
    settings = rules.settings
    event_exclusion = (
        when(is_not_true(is_human()), "bot")
        .when(is_not_true(has_post()), "no_post")
        .when(is_not_true(has_text("url")), "no_url")
    )
    post_totals = events.groupBy(*POST_KEY, event_exclusion.alias("flaw")).agg(
        count("*").alias("events"), total_ad_revenue().alias("revenue")
    )
    enriched = post_totals.join(
        rules.posts.withColumn("found", lit(True)), POST_KEY, "left"
    )
    enriched = enriched.join(
        broadcast_if_small(rules.site_settings.select(SITE, "in_roi")), SITE, "left"
    )
    is_roi_site = (
        col("in_roi")
        if settings.sites is None
        else col(SITE).isin(list(settings.sites))
    )
    reason = (
        when(is_not_true(is_roi_site), "site")
        .when(isnotnull("flaw"), col("flaw"))
        .when(isnull("post_type") & settings.keep_unmatched, "kept")
        .when(isnull("found"), "no_metadata")
        .when(~is_article(settings.excluded_post_types), "post_type")
        .otherwise("kept")
    )
    return (
        enriched.groupBy(SITE, reason.alias("reason"))
        .agg(F.sum("events").alias("events"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "event_share",
            col("events") / F.sum("events").over(Window.partitionBy(SITE)),
        )
    )


def roi_exclusion_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile tracked revenue with the ROI table, broken down by exclusion rule."""
    return explain_exclusions(*read_roi_inputs(spark, data_dir, settings))


def compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the keys whose measures differ between runs 0 (old) and 1 (new) of :meth:`RoiRules.snapshots`."""

    def get_run_value(run: int, column: str) -> Column:
        return F.max(when(col("run") == run, col(column)))

    measures = roi_measures()
    compared_measures = [
        *measures.counts,
        *measures.distinct,
        to_money_units(col("total_revenue")),
    ]
    run_values = {
        "old_revenue": get_run_value(0, "total_revenue"),
        "new_revenue": get_run_value(1, "total_revenue"),
        "old_pageviews": get_run_value(0, "total_pageviews"),
        "new_pageviews": get_run_value(1, "total_pageviews"),
    }
    change_type = (
        when(F.min("run") == 1, "added")
        .when(F.max("run") == 0, "removed")
        .when(
            greatest(*(F.min(value) != F.max(value) for value in compared_measures)),
            "restated",
        )
    )
    return (
        snapshots.groupBy(*ROI_KEY)
        .agg(
            change_type.alias("change"),
            *(value.alias(name) for name, value in run_values.items())
        )
        .filter(isnotnull("change"))
    )


def roi_snapshot_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ROI rows that today's run adds, removes or restates compared with yesterday's."""
    tables = Tables(spark, data_dir, settings.sites)
    events = tables.client_events(since=settings.roi_start - DAY)
    run_times = [settings.run_time - DAY, settings.run_time]
    return compare_snapshots(
        RoiRules.read(tables, settings).snapshots(events, run_times)
    )


def deduplicated_content_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ROI table after deduplicating events that the collector delivered more than once.

    Duplicates do not affect distinct counts, so non-ad events are first reduced to their day and IDs.
    """
    events, rules = read_roi_inputs(spark, data_dir, settings)
    ad_only_columns = {
        name: when(is_ad_event(), col(name))
        for name in ("session_start", "type", "revenue", "url")
    }
    event_time = when(is_ad_event(), col("timestamp")).otherwise(
        utc_day().cast("timestamp_ntz")
    )
    normalized = (
        rules.in_span(events)
        .select(*EVENT_FIELDS)
        .withColumns({**ad_only_columns, "timestamp": event_time})
    )
    deduplicated = repartition_by_keys(normalized, normalized.columns).distinct()
    return sort_roi(rules.describe(aggregate_by_post_day(deduplicated)))


def roi_null_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null and NaN values in each column of the ROI table. An empty table fails the check for every column."""
    events, rules = read_roi_inputs(spark, data_dir, settings)
    is_complete = (col("null_cells") == 0) & (col("total_rows") > 0)
    return count_null_cells(rules.table(events)).withColumn("passed", is_complete)

"""Audits and reconciliation of first-party and third-party tracker data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    posexplode_outer,
    sort_array,
    zeroifnull,
)

from inkmeter.functions.dates import local_day
from inkmeter.functions.events import is_human, is_page_impression
from inkmeter.functions.numbers import safe_ratio
from inkmeter.functions.params import PAGE_VIEW_EVENT, is_event_named
from inkmeter.keys import SITE
from inkmeter.operators.joins import skew_join
from inkmeter.periods import LocalClock
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df


def events_preview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_rows: int = 100,
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary events with all columns, as a smoke test of the event source."""
    return Tables(spark, data_dir, settings.sites).client_events().limit(num_rows)


def reconcile_page_views(
    events: DataFrame, analytics: DataFrame, clock: LocalClock
) -> DataFrame:
    """Compare daily page views between trackers. A tracker's counts are null, not 0, on days it sent no events."""
    client_counts = (
        events.filter(is_human())
        .groupBy(SITE, local_day("timestamp", clock).alias("day"))
        .agg(
            count_if(is_page_impression()).alias("page_impressions"),
            count_distinct("page_view_id").alias("page_view_ids"),
        )
    )
    analytics_counts = analytics.groupBy(SITE, col("event_date").alias("day")).agg(
        count_if(is_event_named(PAGE_VIEW_EVENT)).alias("analytics_page_views")
    )
    joined = client_counts.join(analytics_counts, [SITE, "day"], "full")
    return joined.withColumn(
        "analytics_ratio", safe_ratio("analytics_page_views", "page_impressions")
    )


def pageview_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the three page view definitions per site and local day."""
    tables = Tables(spark, data_dir, settings.sites)
    return reconcile_page_views(
        tables.client_events(), tables.analytics_events(), settings.clock
    )


def audit_params(analytics: DataFrame) -> DataFrame:
    """Compute coverage, duplicate and value type statistics per event name and parameter key.

    Sorting each event's parameter array makes duplicate keys adjacent. The first occurrence of a key is then
    found by comparing neighbouring entries, so events need no ID and are never shuffled. Each event is counted
    once, at its first entry, or at the null row from ``posexplode_outer`` if it has no parameters.
    """
    key, pos = col("entry.key"), col("at")
    is_first = ~get("keys", pos - 1).eqNullSafe(key)
    int_value = col("entry.value.int_value")
    string_value = col("entry.value.string_value")
    param_stats = (
        analytics.select("event_name", sort_array("event_params").alias("entries"))
        .select("event_name", "entries", col("entries.key").alias("keys"))
        .select("event_name", "keys", posexplode_outer("entries").alias("at", "entry"))
        .groupBy("event_name", key.alias("param_key"))
        .agg(
            count_if(zeroifnull(pos) == 0).alias("events_led"),
            count_if(is_first).alias("events_with_key"),
            count_if(is_first & (get("keys", pos + 1) == key)).alias(
                "events_repeating"
            ),
            count(int_value).alias("int_entries"),
            count(string_value).alias("string_entries"),
            count_if(int_value.isNull() & string_value.isNull()).alias("blank_entries"),
        )
    )
    param_stats = checkpoint_df(param_stats)
    event_counts = param_stats.groupBy("event_name").agg(
        F.sum("events_led").alias("count")
    )
    return skew_join(
        param_stats.dropna(subset="param_key"), event_counts, ["event_name"]
    ).select(
        *("event_name", "param_key", "events_with_key", "events_repeating"),
        safe_ratio("events_with_key", "count").alias("coverage"),
        *("int_entries", "string_entries", "blank_entries"),
    )


def event_param_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often each analytics parameter is present, duplicated or sent with the wrong type."""
    return audit_params(Tables(spark, data_dir, settings.sites).analytics_events())

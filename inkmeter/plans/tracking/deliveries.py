"""Detection of duplicate, late-arriving and missing events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, get, lit, row_number, sequence

from inkmeter.functions.dates import interval_literal, instant, utc_day, in_time_range
from inkmeter.functions.events import ad_revenue, is_human, total_ad_revenue
from inkmeter.functions.numbers import money_sum
from inkmeter.keys import SITE
from inkmeter.operators.repeats import repartition_by_keys
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.schemas import EVENT_FIELDS
from inkmeter.sources.tables import Tables

HOUR = timedelta(hours=1)

# Arrival delay buckets and their exclusive upper bounds. Longer delays go in the "beyond" bucket.
DELAY_BANDS = {
    "early": timedelta(0),
    "minute": timedelta(minutes=1),
    "hour": HOUR,
    "day": timedelta(days=1),
    "fortnight": timedelta(days=14),
}


def count_duplicates(events: DataFrame) -> DataFrame:
    """Compare row counts and revenue before and after deduplicating rows that differ only in ``received_at``."""
    return (
        repartition_by_keys(events.filter(is_human()), list(EVENT_FIELDS))
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("copies"), total_ad_revenue().alias("all_copies_revenue")
        )
        .groupBy(SITE, utc_day().alias("day"))
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("distinct_events"),
            F.max("copies").alias("max_copies"),
            money_sum("all_copies_revenue").alias("stored_revenue"),
            money_sum(ad_revenue()).alias("deduplicated_revenue"),
        )
    )


def duplicate_event_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate deliveries inflate event counts and ad revenue per site and UTC day."""
    return count_duplicates(Tables(spark, data_dir, settings.sites).client_events())


def profile_delays(events: DataFrame) -> DataFrame:
    """Bucket events, including bot traffic, by the delay between event time and arrival at the collector."""
    bucket_index = sum(
        (col("delay") >= interval_literal(bound)).cast("int")
        for bound in DELAY_BANDS.values()
    )
    site_window = Window.partitionBy(SITE)
    cumulative_share = F.sum("events").over(site_window.orderBy("band_number")) / F.sum(
        "events"
    ).over(site_window)
    return (
        events.withColumn("delay", col("received_at") - col("timestamp"))
        .groupBy(SITE, bucket_index.alias("band_number"))
        .agg(F.count("*").alias("events"), total_ad_revenue().alias("revenue"))
        .select(
            SITE,
            get(lit([*DELAY_BANDS, "beyond"]), "band_number").alias("band"),
            "events",
            "revenue",
            cumulative_share.alias("cumulative_share"),
        )
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile events and revenue by arrival delay, to show whether reprocessing the ROI window covers late data."""
    return profile_delays(Tables(spark, data_dir, settings.sites).client_events())


def find_outages(
    events: DataFrame,
    sites: DataFrame,
    start: datetime,
    end: datetime,
    min_hours: int = 6,
    drop_factor: int = 5,
) -> DataFrame:
    """Find runs of consecutive low-volume clock hours between ``start`` and ``end``.

    An hour is low-volume if its event count is below ``1 / drop_factor`` of the site's mean for that hour of day.
    Events are aggregated first, so the window partitions contain only one row per site and hour.
    """
    start = start.replace(minute=0, second=0, microsecond=0)
    hours = max((end - start) // HOUR, 1)
    hour, count = col("hour"), col("count")
    hour_offset = (
        datediff(utc_day(), lit(start.date())) * 24 + F.hour("timestamp") - start.hour
    )
    counts = (
        events.filter(in_time_range("timestamp", start, start + hours * HOUR))
        .groupBy(SITE, hour_offset.alias("hour"))
        .count()
    )
    hour_spine = sites.select(
        SITE, explode(sequence(lit(0), lit(hours - 1))).alias("hour")
    )

    hour_of_day_window = Window.partitionBy(SITE, hour % 24)
    baseline_cols = {
        "usual_total": F.sum(count).over(hour_of_day_window),
        "days": F.count("*").over(hour_of_day_window),
    }
    return (
        hour_spine.join(counts, [SITE, "hour"], "left")
        .fillna(0)
        .repartition(SITE)
        .withColumns(baseline_cols)
        .filter(count * drop_factor * col("days") < col("usual_total"))
        .withColumn(
            "run", hour - row_number().over(Window.partitionBy(SITE).orderBy(hour))
        )
        .groupBy(SITE, "run")
        .agg(
            (instant(start) + F.min(hour) * interval_literal(HOUR)).alias(
                "outage_start"
            ),
            (instant(start) + (F.max(hour) + 1) * interval_literal(HOUR)).alias(
                "outage_end"
            ),
            F.count("*").cast("int").alias("hours"),
            F.sum(count).alias("events"),
            F.sum(col("usual_total") / col("days")).alias("expected_events"),
        )
        .filter(col("hours") >= min_hours)
        .drop("run")
    )


def tracking_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each site's tracker outages (at least six consecutive low-volume hours), which distort trends."""
    tables = Tables(spark, data_dir, settings.sites)
    start = settings.clock.midnight(settings.tracking_start)
    events = tables.client_events(start, settings.run_time)
    return find_outages(events, tables.site_settings(), start, settings.run_time)

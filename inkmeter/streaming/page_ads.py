"""Match page loads to subsequent ad impressions.

Spark's stream-stream outer join requires a watermark, but either side can arrive weeks late. Instead, the stored
table has one row per page view and timestamp, with the aggregated events and, for page loads, the matched ads.
Each batch recomputes the matches for the affected page views and writes only the changed rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, struct, when

from inkmeter.functions.dates import days_spanned, interval_literal, utc_day
from inkmeter.functions.events import (
    has_text,
    is_ad_impression,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import combine_money, money_sum, split_money
from inkmeter.keys import PAGE_VIEW_KEY
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.operators.ordered import with_forward_window
from inkmeter.periods import DAY
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import distinct_days
from inkmeter.streaming.runner import StreamJob

AD_ATTRIBUTION_WINDOW = timedelta(minutes=10)
PAGE_TIMESTAMP_KEYS = [*PAGE_VIEW_KEY, "timestamp"]


def aggregate_page_events(events: DataFrame) -> DataFrame:
    """Aggregate events into a page load flag, ad count and ad revenue per page view and timestamp."""
    return events.groupBy(*PAGE_TIMESTAMP_KEYS).agg(
        bool_or(is_page_impression()).alias("loaded"),
        count_if(is_ad_impression()).alias("ads"),
        total_ad_revenue().alias("earned"),
    )


def with_ad_matches(page_events: DataFrame, window: timedelta) -> DataFrame:
    """Add a ``match`` struct summarizing the ads shown within ``window`` after each page load."""
    units, remainder = split_money(col("earned"))
    sums = {"ad_impressions": col("ads"), "units": units, "rest": remainder}
    matched = with_forward_window(
        page_events,
        PAGE_VIEW_KEY,
        "timestamp",
        window,
        sums,
        {"first_ad_at": col("ads") > 0},
    )
    match = struct(
        "ad_impressions",
        combine_money(col("units"), col("rest")).alias("revenue"),
        "first_ad_at",
    )
    return matched.select(
        *page_events.columns, when(col("loaded"), match).alias("match")
    )


def upsert_page_ad_matches(
    job: StreamJob, events: DataFrame, window: timedelta = AD_ATTRIBUTION_WINDOW
) -> DataFrame:
    """Upsert page loads and their ad matches, and return all loads, including those without ads."""
    impressions = events.filter(
        is_human()
        & has_text("page_view_id")
        & (is_page_impression() | is_ad_impression())
    )
    impressions = impressions.select(*PAGE_TIMESTAMP_KEYS, "type", "revenue")
    table = job.table(
        with_ad_matches(aggregate_page_events(impressions), window).schema,
        PAGE_TIMESTAMP_KEYS,
        "timestamp",
    )

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        incoming = job.stage(aggregate_page_events(batch_df), "arrived")
        # An ad just after midnight can match a load from the previous day, which then needs ads from both days.
        event_time = col("timestamp")
        load_days = distinct_days(
            incoming,
            explode(days_spanned(event_time - interval_literal(window), event_time)),
        )
        ad_days = {
            day + offset * DAY for day in load_days for offset in range(window.days + 2)
        }
        page_events = (
            table.read(ad_days, make_key_prefilter(incoming, PAGE_VIEW_KEY, job.stage))
            .unionByName(
                incoming.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .groupBy(*PAGE_TIMESTAMP_KEYS)
            .agg(
                bool_or("loaded").alias("loaded"),
                F.sum("ads").alias("ads"),
                money_sum("earned").alias("earned"),
                bool_or("is_new").alias("is_new"),
                F.max("match").alias("stored_match"),
            )
        )
        is_changed = col("is_new") | (
            utc_day().isin(load_days) & ~col("match").eqNullSafe(col("stored_match"))
        )
        table.update(
            with_ad_matches(page_events, window).filter(is_changed), batch_number
        )

    job.run_into(table, impressions, merge_batch)
    return (
        job.result(table)
        .filter("loaded")
        .select(*PAGE_VIEW_KEY, col("timestamp").alias("loaded_at"), "match.*")
    )


def stream_page_ad_match(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table matching each page load to the ad impressions in the following ten minutes."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    return upsert_page_ad_matches(job, job.read("client_events"))

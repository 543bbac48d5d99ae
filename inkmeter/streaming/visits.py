"""Sessionize reader activity into visits by inactivity gap, without relying on the tracker's session IDs.

Spark's ``session_window`` needs a watermark to close a session. Here a late event can always extend a visit
or merge it with the next one, so the stored table serves as the state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode

from inkmeter.functions.dates import (
    days_spanned,
    interval_literal,
    time_bucket,
    utc_day,
)
from inkmeter.functions.events import (
    has_reader,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import money_sum
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.plans.audience.readers import READER_KEY
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import distinct_days
from inkmeter.streaming.runner import StreamJob

INACTIVITY_GAP = timedelta(minutes=30)
VISIT_DAY_KEYS = [*READER_KEY, "visit_start", "day"]


def aggregate_activity_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events per reader and time bucket. A bucket is ``gap`` wide, so it cannot span two visits."""
    return (
        events.filter(is_human() & has_reader())
        .groupBy(*READER_KEY, time_bucket("timestamp", gap).alias("block"))
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            count("*").alias("events"),
            count_if(is_page_impression()).alias("page_views"),
            total_ad_revenue().alias("revenue"),
        )
        .drop("block")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a reader's spans that overlap or are at most ``gap`` apart. Even bots have few spans per day, limiting skew."""
    reader_window = Window.partitionBy(*READER_KEY).orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        reader_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", col("visit_start") - max_previous_end > interval_literal(gap)
        )
        .withColumn("visit", count_if("after_gap").over(reader_window))
        .groupBy(*READER_KEY, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )


def _explode_visit_days(margin: timedelta = timedelta(0)) -> Column:
    return explode(
        days_spanned(
            col("visit_start") - interval_literal(margin),
            col("visit_end") + interval_literal(margin),
        )
    )


def upsert_visits(
    job: StreamJob, events: DataFrame, gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Incrementally update the visits table and return it.

    Each visit is stored in every UTC day partition it spans. A batch can therefore find all affected visits in
    the partitions around its own events, regardless of when they started, and writes only those that change.
    """
    schema = (
        aggregate_activity_spans(events, gap)
        .withColumn("day", _explode_visit_days())
        .schema
    )
    table = job.table(schema, VISIT_DAY_KEYS, "day")

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        spans = job.stage(aggregate_activity_spans(batch_df, gap), "spans")
        stored = table.read(
            distinct_days(spans, _explode_visit_days(gap)),
            make_key_prefilter(spans, READER_KEY, job.stage),
        )
        existing_visits = job.stage(stored.drop("day").distinct(), "reopened")
        merged_visits = merge_spans(spans.unionByName(existing_visits), gap)
        table.restate(
            existing_visits.withColumn("day", _explode_visit_days()),
            merged_visits.withColumn("day", _explode_visit_days()),
            batch_number,
            job.stage,
        )

    job.run_into(
        table,
        events.select(*READER_KEY, "timestamp", "type", "revenue", "is_bot"),
        merge_batch,
    )
    return job.result(table).filter(col("day") == utc_day("visit_start")).drop("day")


def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of visits, including open ones. A visit ends after more than 30 minutes of inactivity."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    return upsert_visits(job, job.read("client_events"))

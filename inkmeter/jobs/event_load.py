"""Incrementally load events into a table partitioned as ``event_date=DAY/arrived=LOAD``.

Late-arriving events are written under their event date. Within each date, every load overwrites its own
subpartition, so repeating or restarting a load does not create duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from inkmeter.functions.dates import format_event_day, utc_day, in_time_range
from inkmeter.functions.numbers import money_sum
from inkmeter.keys import SITE
from inkmeter.periods import DAY, DateRange, utc_midnight
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import replace_partitions
from inkmeter.sources.schemas import CLIENT_EVENTS, conform_to_schema, schema_to_ddl
from inkmeter.sources.tables import Tables
from inkmeter.storage import exists, list_paths, create_scratch_dir, touch

BACKLOG_PREFIX = "before-"


def resolve_backlog_end(spark: SparkSession, table_dir: str, default_end: date) -> date:
    """Return the first date of the daily loads. It is persisted at table creation to prevent overlapping loads."""
    if markers := list_paths(spark, f"{table_dir}/_loads/daily-from-*"):
        return date.fromisoformat(markers[0].rpartition("daily-from-")[2])
    touch(spark, f"{table_dir}/_loads/daily-from-{default_end}")
    return default_end


def append_arrivals(
    events: DataFrame, table_dir: str, start: date | None, end: date | None
) -> None:
    """Write the events received on UTC dates in ``[start, end)``.

    A load with an ``end`` writes a completion marker and is never rerun. An open-ended load is redone on the next run.
    """
    spark = events.sparkSession
    marker_path = f"{table_dir}/_loads/finished-until-{end}"
    if end and exists(spark, marker_path):
        return
    in_load_window = in_time_range(
        "received_at", start and utc_midnight(start), end and utc_midnight(end)
    )
    load_id = (
        format_event_day("received_at") if start else lit(f"{BACKLOG_PREFIX}{end}")
    )
    batch_df = (
        conform_to_schema(events, CLIENT_EVENTS)
        .filter(in_load_window)
        .withColumns({"event_date": utc_day(), "arrived": load_id})
    )
    replace_partitions(batch_df, table_dir, ["event_date", "arrived"])
    if end:
        touch(spark, marker_path)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the event table. Filtering on ``event_date`` enables partition pruning."""
    return spark.read.schema(
        schema_to_ddl({**CLIENT_EVENTS, "event_date": "date", "arrived": "string"})
    ).parquet(table_dir)


def build_event_manifest(events: DataFrame) -> DataFrame:
    """Summarize events by date and site. An event is late if its UTC arrival date is after its event date."""
    return events.groupBy("event_date", SITE).agg(
        count("*").alias("events"),
        count_if(utc_day("received_at") > col("event_date")).alias("late_events"),
        money_sum("revenue").alias("revenue"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def client_events_daily_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load newly received events into a table partitioned by event date, and return a manifest of its contents.

    The first run performs three loads: the historical backfill, yesterday, and today so far. Later runs load the
    days since the previous run.
    """
    table_dir = output_dir or create_scratch_dir(spark, "events")
    events = Tables(spark, data_dir, settings.sites).client_events()
    today = settings.run_time.date()
    backlog_end = resolve_backlog_end(spark, table_dir, today - DAY)
    complete_days = DateRange(backlog_end, max(backlog_end, today))
    append_arrivals(events, table_dir, None, backlog_end)
    for day in complete_days.days():
        append_arrivals(events, table_dir, day, day + DAY)
    append_arrivals(events, table_dir, complete_days.end, None)
    return build_event_manifest(read_event_table(spark, table_dir))

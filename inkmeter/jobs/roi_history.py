"""Maintain a persistent, full-history ROI table in which late-arriving events update earlier days.

Distinct counts are not additive across loads, so any key with new events is recomputed from all of its events.
Each run therefore reads newly arrived events once and stores only the columns ROI needs, partitioned by event day
and load. Metrics are stored for all sites and posts, and metadata is joined afterwards, so later changes to a post
or to the site list apply retroactively.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from inkmeter.functions.dates import utc_day
from inkmeter.jobs.event_load import resolve_backlog_end
from inkmeter.keys import POST_KEY
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.periods import DAY, DateRange, utc_midnight
from inkmeter.plans.roi.table import (
    POST_DAY_KEY,
    RoiRules,
    filter_human_post_events,
    aggregate_by_post_day,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import read_folders, replace_partitions
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.schemas import EVENT_FIELDS, schema_to_ddl
from inkmeter.sources.tables import Tables
from inkmeter.storage import list_paths, create_scratch_dir

# The most recent days, including the run day, are loaded individually; earlier arrivals form one backlog load.
NUM_DAILY_LOADS = 4

EVENT_COLUMNS = [
    *POST_KEY,
    "timestamp",
    "type",
    "revenue",
    "user_id",
    "page_view_id",
    "session_id",
]


def _write_arrival_partitions(
    tables: Tables, path: str, since: date | None, first_daily_load: date
) -> None:
    """Write events received from ``since`` onward to ``day=DATE/arrived=DATE``. The backlog shares one arrival date."""
    last_backlog_day = resolve_backlog_end(tables.spark, path, first_daily_load) - DAY
    partition_cols = {
        "day": utc_day(),
        "arrived": greatest(utc_day("received_at"), lit(last_backlog_day)),
    }
    new_events = filter_human_post_events(
        tables.arrivals(since and utc_midnight(since), None)
    )
    replace_partitions(
        new_events.withColumns(partition_cols).select(*EVENT_COLUMNS, *partition_cols),
        path,
        list(partition_cols),
    )


def _list_arrival_partitions(spark: SparkSession, path: str) -> dict[str, list[date]]:
    """Map each partition path to its event day and arrival date. The result grows with dates, not data volume."""
    partition_dirs = list_paths(spark, f"{path}/day=*/arrived=*")
    return {
        p: [date.fromisoformat(part.split("=")[1]) for part in p.split("/")[-2:]]
        for p in partition_dirs
    }


def _compute_load_metrics(
    spark: SparkSession, partitions: dict[str, list[date]], load_range: DateRange
) -> DataFrame:
    """Recompute metrics for the (post, day) keys with new events in a load, using all their events up to that load."""
    new_partitions = {
        path: day
        for path, (day, arrival) in partitions.items()
        if load_range.start <= arrival < load_range.end
    }
    prior_paths = [
        path
        for path, (day, arrival) in partitions.items()
        if arrival < load_range.start and day in new_partitions.values()
    ]

    def read_events(paths: list[str]) -> DataFrame:
        schema = schema_to_ddl({name: EVENT_FIELDS[name] for name in EVENT_COLUMNS})
        return read_folders(spark, paths, schema).withColumn("day", utc_day())

    events = read_events(list(new_partitions))
    return aggregate_by_post_day(
        events.union(make_key_prefilter(events, POST_DAY_KEY)(read_events(prior_paths)))
        if prior_paths
        else events
    )


def roi_history_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert pending loads into the ROI history table in arrival order and return the table.

    The table's mark is a high-water mark on arrival time, so loads it already covers are skipped. The run day
    is still incomplete and is reloaded by any later run.
    """
    base_dir = output_dir or create_scratch_dir(spark, "roi-history")
    tables = Tables(spark, data_dir)
    schema = aggregate_by_post_day(tables.client_events()).schema
    history = VersionedTable(spark, f"{base_dir}/measures", schema, POST_DAY_KEY, "day")

    daily_load_dates = DateRange.ending_on(
        settings.run_time.date(), NUM_DAILY_LOADS
    ).days()
    load_marks = {end: end.isoformat() for end in daily_load_dates} | {
        date.max: settings.run_time.isoformat()
    }
    high_water_mark = history.mark() or ""
    start = datetime.fromisoformat(high_water_mark).date() if high_water_mark else None
    if pending_loads := {
        end: mark for end, mark in load_marks.items() if mark > high_water_mark
    }:
        _write_arrival_partitions(
            tables, f"{base_dir}/events", start, daily_load_dates[0]
        )
        partitions = _list_arrival_partitions(spark, f"{base_dir}/events")
        for end, mark in pending_loads.items():
            history.update(
                _compute_load_metrics(
                    spark, partitions, DateRange(start or date.min, end)
                ),
                mark,
            )
            start = end

    rules = RoiRules.read(tables, settings)
    return rules.describe(rules.on_roi_sites(history.read()))

"""Backfill missing daily ROI snapshots using the data available as of each run time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkmeter.periods import DAY, DateRange
from inkmeter.plans.roi.table import RoiRules
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.folders import replacing_folder
from inkmeter.sources.schemas import SourceValidationError
from inkmeter.sources.tables import Tables
from inkmeter.storage import (
    list_completed_partitions,
    create_scratch_dir,
    scratch_table,
)

RUNS_PER_BATCH = 14


def _snapshot_path(output_dir: str, run_date: date) -> str:
    return f"{output_dir}/run_date={run_date.isoformat()}"


def list_completed_run_dates(spark: SparkSession, output_dir: str) -> set[date]:
    return set(
        map(
            date.fromisoformat, list_completed_partitions(spark, output_dir, "run_date")
        )
    )


def read_snapshots(spark: SparkSession, output_dir: str, days: DateRange) -> DataFrame:
    """Read the completed snapshots in ``days``, ignoring partially written ones."""
    completed_dates = sorted(
        list_completed_run_dates(spark, output_dir).intersection(days.days())
    )
    if not completed_dates:
        raise SourceValidationError(
            f"{output_dir} has no finished snapshot from {days.start} to {days.last}"
        )
    paths = [_snapshot_path(output_dir, day) for day in completed_dates]
    snapshots = spark.read.option("basePath", output_dir).parquet(*paths)
    return snapshots.select("run_date", *snapshots.drop("run_date").columns)


def roi_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Write one ROI snapshot per run date in ``days`` (default: the last seven), skipping completed ones.

    Each run uses the time of day of ``settings.run_time``. Up to two weeks of runs share a single scan of the
    events. Each snapshot is then written separately so that it gets its own success marker.
    """
    output_dir = output_dir or create_scratch_dir(spark, "roi-snapshots")
    days = days or DateRange.ending_on(settings.run_date, 7)
    tables = Tables(spark, data_dir, settings.sites)
    rules = RoiRules.read(tables, settings)
    missing_dates = sorted(
        set(days.days()) - list_completed_run_dates(spark, output_dir)
    )
    for batch_start in range(0, len(missing_dates), RUNS_PER_BATCH):
        run_dates = missing_dates[batch_start : batch_start + RUNS_PER_BATCH]
        run_times = [settings.run_time + (day - settings.run_date) for day in run_dates]
        events = tables.client_events(since=run_times[0] - settings.roi_days * DAY)
        snapshots = scratch_table(
            rules.snapshots(events, run_times), "roi-runs", partition_by="run"
        )
        for run_index, day in enumerate(run_dates):
            with replacing_folder(
                spark, _snapshot_path(output_dir, day)
            ) as staging_path:
                snapshots.filter(col("run") == run_index).drop("run").write.parquet(
                    staging_path
                )
    return read_snapshots(spark, output_dir, days)

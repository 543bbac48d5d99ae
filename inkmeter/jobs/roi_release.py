"""Publish the ROI table to consumers under a stable name and log every run."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from inkmeter.functions.dates import instant, in_time_range
from inkmeter.operators.quality import count_null_cells
from inkmeter.periods import DateRange
from inkmeter.plans.roi.table import ROI_KEY, read_roi_inputs, sort_roi
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.releases import publish_release, read_release
from inkmeter.storage import checkpoint_df, list_paths, create_scratch_dir

log = logging.getLogger("inkmeter")

DEFAULT_RELEASE_RUNS = 3


def _build_roi_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the sorted ROI table from the events received as of the run time."""
    events, rules = read_roi_inputs(spark, data_dir, settings)
    return sort_roi(
        rules.table(
            events.filter(in_time_range("received_at", None, settings.run_time))
        )
    )


def roi_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    null_gate: bool = False,
) -> DataFrame:
    """Publish the ROI table as gzip CSV referenced by a manifest with a stable name, and return the run's log entry.

    With ``null_gate``, an empty table or any null or NaN value blocks the release, leaving the previous one in place.
    """
    release_dir = output_dir or create_scratch_dir(spark, "roi-release")
    roi = checkpoint_df(_build_roi_snapshot(spark, data_dir, settings))
    row_count, null_count = (
        count_null_cells(roi).agg(F.max("total_rows"), F.sum("null_cells")).first()
    )
    passed = not null_gate or (row_count > 0 and null_count == 0)
    if passed:
        publish_release(roi, release_dir, settings.run_date)

    status = "published" if passed else "blocked"
    log.info("ROI release of %s: %d rows, %s", settings.run_date, row_count, status)
    log_entry = {
        "run_date": lit(settings.run_date),
        "run_time": instant(settings.run_time),
        "status": lit(status),
        "logged_rows": lit(row_count).cast("long"),
        "null_cells": lit(null_count if null_gate else None).cast("long"),
        "passed": lit(passed),
    }
    log_path = f"{release_dir}/log/run={len(list_paths(spark, f'{release_dir}/log/run=*')) + 1}"
    spark.range(1, numPartitions=1).withColumns(log_entry).drop("id").write.parquet(
        log_path
    )
    return spark.read.parquet(log_path)


def roi_gated_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    days: DateRange | None = None,
    gated_days: Collection[date] | None = None,
) -> DataFrame:
    """Run the release for each day in order and return the rows visible to consumers after each run.

    Defaults to the last three days, with the null gate enabled on the second. Each run uses the time of day
    of ``settings.run_time``.
    """
    release_dir = output_dir or create_scratch_dir(spark, "roi-release")
    run_dates = (
        days or DateRange.ending_on(settings.run_date, DEFAULT_RELEASE_RUNS)
    ).days()
    gated_days = run_dates[1:2] if gated_days is None else gated_days
    schema = _build_roi_snapshot(spark, data_dir, settings).schema
    results = []
    for day in run_dates:
        run_settings = replace(
            settings, run_time=settings.run_time + (day - settings.run_date)
        )
        log_entry = roi_release(
            spark, data_dir, run_settings, release_dir, null_gate=day in gated_days
        ).drop("run_time", "passed")
        log_cols = [
            lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(log_entry.first(), log_entry.dtypes)
        ]
        release = read_release(spark, release_dir, schema)
        results.append(
            release.select(
                *log_cols, "release_date", "position", *ROI_KEY, "total_revenue"
            )
        )
    return reduce(DataFrame.unionByName, results)

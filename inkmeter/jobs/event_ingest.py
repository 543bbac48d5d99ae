"""Ingest raw JSON lines into a typed event table and quarantine invalid lines."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from inkmeter.functions.dates import utc_day
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import (
    distinct_days,
    read_date_partitions,
    write_partitions,
)
from inkmeter.sources.event_lines import OK, parse_event_lines
from inkmeter.sources.schemas import EVENT_FIELDS, schema_to_ddl
from inkmeter.sources.tables import Tables
from inkmeter.storage import exists, rename, create_scratch_dir, scratch_table

# Line ids may reset with each dump, so the deduplication key also includes the arrival time.
LINE_FIELDS = {"line_id": "bigint", "received_at": "timestamp_ntz"}
ACCEPTED_FIELDS = {**LINE_FIELDS, **EVENT_FIELDS}
REJECTED_FIELDS = {**LINE_FIELDS, "status": "string", "payload": "string"}


def _append_new_lines(
    df: DataFrame, path: str, partition_col: str, date_expr: Column
) -> None:
    """Append the lines that are not already in the table, scanning only the matching date partitions."""
    if exists(df.sparkSession, path):
        existing_keys = read_date_partitions(
            df.sparkSession,
            path,
            partition_col,
            schema_to_ddl(LINE_FIELDS),
            distinct_days(df, date_expr),
        )
        df = df.join(existing_keys, list(LINE_FIELDS), "left_anti")
    write_partitions(
        df.withColumn(partition_col, date_expr), path, [partition_col], "append"
    )


def init_event_table(tables: Tables, output_dir: str) -> None:
    """Create the ``events`` table from ``client_events`` if it does not exist. These rows have a null ``line_id``."""
    if not exists(tables.spark, f"{output_dir}/events"):
        staging_dir = f"{output_dir}/_events-{uuid.uuid4().hex[:8]}"
        events = tables.client_events().withColumns(
            {"line_id": lit(None).cast("long"), "event_date": utc_day()}
        )
        write_partitions(events, staging_dir, ["event_date"], "error")
        rename(tables.spark, staging_dir, f"{output_dir}/events")


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append ``lines`` to the ``events`` and ``quarantine`` tables in ``output_dir``, and return the valid rows.

    Lines that are already stored are skipped, so rerunning is idempotent and completes an interrupted load.
    """
    is_valid = col("status") == OK
    parsed = parse_event_lines(lines).withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    parsed = scratch_table(parsed, "parsed-lines")
    accepted = parsed.filter(is_valid).select(*ACCEPTED_FIELDS)
    rejected = parsed.filter(~is_valid).select(*REJECTED_FIELDS)
    _append_new_lines(accepted, f"{output_dir}/events", "event_date", utc_day())
    _append_new_lines(
        rejected, f"{output_dir}/quarantine", "received_date", utc_day("received_at")
    )
    return accepted


def read_ingested_events(
    spark: SparkSession, output_dir: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read the ingested events, optionally restricted to ``days``."""
    return read_date_partitions(
        spark,
        f"{output_dir}/events",
        "event_date",
        schema_to_ddl(ACCEPTED_FIELDS),
        days,
    )


def client_events_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest pending JSON lines for all sites, and return every stored line with its status and parsed fields."""
    ingest_dir = output_dir or create_scratch_dir(spark, "ingest")
    ingest_lines(Tables(spark, data_dir).event_lines(), ingest_dir)
    accepted = read_ingested_events(spark, ingest_dir).select(
        *LINE_FIELDS, lit(OK).alias("status"), *EVENT_FIELDS
    )
    quarantine = read_date_partitions(
        spark,
        f"{ingest_dir}/quarantine",
        "received_date",
        schema_to_ddl(REJECTED_FIELDS),
    )
    return accepted.unionByName(quarantine.drop("payload"), allowMissingColumns=True)

"""Deduplicate tracked events, which the collector may deliver more than once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from inkmeter.functions.dates import utc_day
from inkmeter.operators.joins import split_by_key_hash
from inkmeter.operators.repeats import find_duplicate_key_hashes
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import distinct_days
from inkmeter.sources.schemas import EVENT_FIELDS
from inkmeter.streaming.runner import StreamJob


def event_hash() -> Column:
    """SHA-256 of the event fields as a JSON array, which distinguishes null from empty. Adding 0 normalizes -0.0."""
    fields = [
        col(name) + 0.0 if dtype == "double" else col(name)
        for name, dtype in EVENT_FIELDS.items()
    ]
    return unhex(sha2(to_json(array(*(field.cast("string") for field in fields))), 256))


def write_deduplicated_events(job: StreamJob, events: DataFrame) -> DataFrame:
    """Append previously unseen events to a table partitioned by event date, and return that table.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every event indefinitely.
    The table already does, with a digest for each event. A duplicate has the same date as its original, so each
    batch reads only the digest column of the affected partitions.

    Most events are unique. Counting short hashes of the digests identifies the few candidate duplicates, and
    only those are shuffled and compared. The rest are written without a shuffle.
    """
    events = events.select(*EVENT_FIELDS, event_hash().alias("digest"))
    table = job.table(events.schema, day_column="timestamp")

    def append_new_events(batch_df: DataFrame, batch_number: int) -> None:
        incoming = job.stage(batch_df, "arrived")
        stored_digests = table.read(distinct_days(incoming, utc_day())).select("digest")
        duplicate_hashes = job.stage(
            find_duplicate_key_hashes(
                incoming.select("digest").union(stored_digests), ["digest"]
            ),
            "repeated",
        )
        candidates, unique_events = split_by_key_hash(
            incoming, ["digest"], duplicate_hashes
        )
        seen_digests = job.stage(
            split_by_key_hash(stored_digests, ["digest"], duplicate_hashes)[0], "known"
        )
        deduplicated = (
            candidates.distinct()
            .join(seen_digests, "digest", "left_anti")
            .withColumn("day", utc_day())
        )
        table.update(
            unique_events.unionByName(
                deduplicated.hint("rebalance", "day").drop("day")
            ),
            batch_number,
            regroup=False,
        )

    job.run_into(table, events, append_new_events)
    return job.result(table).drop("digest")


def stream_event_dedupe(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of tracked events, regardless of how late duplicates arrive."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    return write_deduplicated_events(job, job.read("client_events"))

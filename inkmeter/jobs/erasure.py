"""Process erasure requests by deleting the users' events and entire sessions from a stored event table.

Only the affected date partitions are rewritten. The library only deletes files written in the current run, so the
job raises an error listing superseded files from earlier runs until a retention job has removed them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, octet_length
from pyspark.sql.types import StructType

from inkmeter.functions.dates import utc_day
from inkmeter.functions.events import has_reader, has_text
from inkmeter.keys import SESSION_KEY
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.operators.quality import QualityError
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.versions import VersionedTable, superseded
from inkmeter.sources.schemas import CLIENT_EVENTS, conform_to_schema, schema_to_ddl
from inkmeter.sources.tables import Tables
from inkmeter.storage import discard, list_paths, create_scratch_dir, scratch_table

# Key columns that determine whether a row is erased.
ID_COLUMNS = ["user_id", *SESSION_KEY]

# Approximate memory limit for the erased ids in each batch of rewritten days, so that they can be broadcast.
ID_BYTES_PER_RUN = 32 * 1024 * 1024
ID_OVERHEAD_BYTES = 64


def _marked(events: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true for rows with a requested user id or in a session containing one."""
    with_user_flag = skew_join(
        events, users.withColumn("by_reader", lit(True)), ["user_id"], "left"
    )
    with_both_flags = skew_join(
        with_user_flag, sessions.withColumn("by_visit", lit(True)), SESSION_KEY, "left"
    )
    return with_both_flags.withColumn(
        "erased", coalesce("by_reader", "by_visit", lit(False))
    )


def _batch_days_by_size(bytes_by_day: Mapping[date, int]) -> list[list[date]]:
    """Group sorted days into batches of at most ``ID_BYTES_PER_RUN`` bytes. An oversized day gets its own batch."""
    batches = []
    for day in sorted(bytes_by_day):
        if (
            not batches
            or sum(map(bytes_by_day.get, [*batches[-1], day])) > ID_BYTES_PER_RUN
        ):
            batches.append([])
        batches[-1].append(day)
    return batches


def _exclude_erased_events(
    events: DataFrame, erased_ids: DataFrame, size: int
) -> DataFrame:
    """Anti-join events against ``erased_ids``. Shuffles only if their ``size`` in bytes is too large to broadcast."""
    ids = erased_ids.select(*(col(name).alias(f"erased_{name}") for name in ID_COLUMNS))
    join_conditions = [
        col(name).eqNullSafe(col(f"erased_{name}")) for name in ID_COLUMNS
    ]
    return events.join(
        broadcast(ids) if size <= ID_BYTES_PER_RUN else ids,
        join_conditions,
        "left_anti",
    )


def erase_users(table: VersionedTable, requests: DataFrame, mark: str) -> None:
    """Delete each ``user_id`` in ``requests``, and all events in their sessions, from ``table``.

    Erasure does not cascade to the other sessions of users who share one of those sessions. The keys to delete
    are computed from each day's distinct ids, so full event rows only need to be read, filtered and rewritten.
    """
    requested_ids = requests.filter(has_reader()).select("user_id").distinct()
    users = broadcast_if_small(scratch_table(requested_ids, "erased-readers"))
    daily_ids = scratch_table(
        table.read().select(utc_day().alias("day"), *ID_COLUMNS).distinct(), "seen-ids"
    )
    user_sessions = skew_join(
        daily_ids.filter(has_text("session_id")), users, ["user_id"], "left_semi"
    )
    sessions = broadcast_if_small(
        scratch_table(user_sessions.select(*SESSION_KEY).distinct(), "erased-visits")
    )
    erased_ids = scratch_table(
        _marked(daily_ids, users, sessions).filter("erased").select(daily_ids.columns),
        "erased-ids",
    )
    id_bytes = F.sum(octet_length(concat_ws("", *ID_COLUMNS)) + ID_OVERHEAD_BYTES)
    if bytes_by_day := dict(
        erased_ids.dropna(subset="day").groupBy("day").agg(id_bytes).collect()
    ):
        retained_batches = [
            _exclude_erased_events(
                table.read(days),
                erased_ids.filter(col("day").isin(days)),
                sum(map(bytes_by_day.get, days)),
            )
            for days in _batch_days_by_size(bytes_by_day)
        ]
        table.rewrite_days(bytes_by_day, retained_batches, mark, regroup=False)


def reader_erasure(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Erase the requested users and their sessions from the event table on all sites, and return the remaining rows.

    The table in ``output_dir`` is initialized from ``client_events``. ``requests`` must have a ``user_id`` column.
    If ``requests`` is omitted, no rows are erased.
    """
    table_dir = output_dir or create_scratch_dir(spark, "erasure")
    mark = settings.run_time.isoformat()
    table = VersionedTable(
        spark,
        table_dir,
        StructType.fromDDL(schema_to_ddl(CLIENT_EVENTS)),
        day_column="timestamp",
    )
    existing_versions = {
        path.split("/")[-1] for path in list_paths(spark, f"{table_dir}/version=*")
    }
    if table.mark() is None:
        table.update(Tables(spark, data_dir).client_events(), mark)
    if requests is not None:
        erase_users(
            table,
            conform_to_schema(requests, {"user_id": "string"}, "the table of requests"),
            mark,
        )

    for path in superseded(spark, table_dir):
        if path.split("/")[-2] not in existing_versions:
            discard(spark, path)
    if stale_paths := superseded(spark, table_dir):
        raise QualityError(
            f"the erasure is not complete until these {len(stale_paths)} folders are deleted: {stale_paths}"
        )
    return table.read().withColumn("event_date", utc_day())

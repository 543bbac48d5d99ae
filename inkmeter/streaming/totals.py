"""Streaming ROI, traffic and engagement totals with exact distinct counts across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, zeroifnull

from inkmeter.functions.dates import in_date_range, utc_day, week_start
from inkmeter.operators.filters import filter_trailing_days
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.operators.measures import MEMBER, Measures
from inkmeter.periods import DAY, DateRange, utc_midnight
from inkmeter.plans.engagement.sessions import SITE_WEEK_KEY
from inkmeter.plans.engagement.summary import engagement_measures, flatten_params
from inkmeter.plans.roi.table import (
    POST_DAY_KEY,
    ROI_KEY,
    RoiRules,
    filter_human_post_events,
    aggregate_by_post_day,
    roi_measures,
)
from inkmeter.plans.traffic.daily import (
    SITE_DAY_KEY,
    traffic_measures,
    with_pages_per_session,
    with_session_day,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import distinct_days
from inkmeter.sinks.versions import VersionedTable
from inkmeter.storage import exists, read_text, write_text
from inkmeter.streaming.runner import StreamJob


@dataclass(frozen=True)
class StreamingAggregation:
    """Aggregates ``measures`` over streaming ``rows`` by ``keys`` into table ``name``. Large tables need ``day_column``.

    The state store holds one small row per key and ID rather than a set per key, so hot keys are spread across
    all partitions and duplicates are pre-aggregated before the shuffle. In a streaming query, ``current_timestamp``
    is the recorded batch timestamp, so an ID is new if its first and last batch timestamps are equal.
    """

    job: StreamJob
    rows: DataFrame
    keys: Sequence[str]
    measures: Measures
    day_column: str | None = None
    name: str = "table"

    @property
    def table(self) -> VersionedTable:
        schema = self.rows.groupBy(*self.keys).agg(*self.measures.aggregates()).schema
        return self.job.table(schema, self.keys, self.day_column, self.name)

    def run(self, on_change: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Process all batches and return the totals. ``on_change`` gets each batch's updated totals at least once."""
        job = self.job
        keys = list(self.keys)
        measures = self.measures
        table = self.table
        members = (
            measures.stack_members(
                self.rows.withColumn("batch_time", current_timestamp())
            )
            .groupBy(*keys, *MEMBER)
            .agg(
                *measures.additive(),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

        def merge_batch(updated_members: DataFrame, batch_number: int) -> None:
            updates = job.stage(
                updated_members.groupBy(*keys).agg(
                    *measures.from_members(col("is_new"))
                ),
                "changed",
            )
            days = distinct_days(updates, self.day_column) if self.day_column else None
            stored = table.read(days, make_key_prefilter(updates, keys, job.stage))
            totals = updates.join(
                stored.select(*keys, struct(*measures.distinct).alias("before")),
                keys,
                "left",
            )
            totals = totals.withColumns(
                {c: col(c) + zeroifnull(col("before")[c]) for c in measures.distinct}
            )
            if on_change:
                on_change(totals := job.stage(totals.drop("before"), "totals"))
            table.update(totals, batch_number)

        job.run_into(table, members, merge_batch)
        return job.result(table)


def _get_stale_date_range(job: StreamJob, window_start: datetime) -> DateRange:
    """Record ``window_start`` and return the leading days whose totals are stale because other runs used another start."""
    path = f"{job.output_dir}/span-starts"
    previous_starts = (
        read_text(job.spark, path).split() if exists(job.spark, path) else []
    )
    starts = {window_start, *map(datetime.fromisoformat, previous_starts)}
    write_text(
        job.spark,
        path,
        f"{min(starts).isoformat()} {max(starts).isoformat()}",
        replace=True,
    )
    return DateRange(
        window_start.date(),
        window_start.date() if len(starts) == 1 else max(starts).date() + DAY,
    )


def stream_content_roi(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the ROI table as events arrive.

    Raw totals for all sites and posts are stored separately from the published table. Each run republishes them
    using its own metadata, sites and lookback window. Once the window has moved, its partial first day is
    recomputed from the source, because daily totals cannot be split at a different hour.
    """
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    rules = RoiRules.read(job.tables, settings)
    stale_range = _get_stale_date_range(job, settings.roi_start)
    events = filter_trailing_days(
        filter_human_post_events(job.read("client_events")),
        settings.run_time,
        settings.roi_days,
    )
    totals = StreamingAggregation(
        job,
        events.withColumn("day", utc_day()),
        POST_DAY_KEY,
        roi_measures(),
        "day",
        "totals",
    )
    published = job.table(
        rules.describe(totals.table.read(days=[])).schema, ROI_KEY, "dt_event"
    )

    def build_roi_rows(daily_totals: DataFrame, recompute: bool) -> DataFrame:
        daily_totals = daily_totals.filter(col("day") >= stale_range.end)
        if recompute:
            source_events = job.tables.client_events(
                settings.roi_start, utc_midnight(stale_range.end)
            )
            daily_totals = daily_totals.unionByName(
                aggregate_by_post_day(rules.countable(source_events))
            )
        return rules.describe(rules.on_roi_sites(daily_totals))

    def publish(updates: DataFrame) -> None:
        recompute = (
            bool(stale_range.days())
            and not updates.filter(in_date_range("day", stale_range)).isEmpty()
        )
        published.update(
            build_roi_rows(updates, recompute), settings.run_time.isoformat()
        )

    if published.mark() is not None:
        restated = build_roi_rows(
            totals.table.read(), recompute=bool(stale_range.days())
        )
        published.restate(
            job.result(published), restated, settings.run_time.isoformat()
        )
    totals.run(publish)
    return job.result(published)


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain page view and exact session counts per site and local day."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    events = with_session_day(job.read("client_events"), settings.clock)
    return with_pages_per_session(
        StreamingAggregation(job, events, SITE_DAY_KEY, traffic_measures()).run()
    )


def stream_weekly_engagement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain week-to-date engagement totals per site as analytics events arrive."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    analytics = flatten_params(job.read("analytics_events")).withColumn(
        "week_start", week_start("event_date")
    )
    totals = StreamingAggregation(
        job, analytics, SITE_WEEK_KEY, engagement_measures()
    ).run()
    return totals.select(
        *SITE_WEEK_KEY, "pageviews", "total_sessions", "engaged_msec", "engaged_users"
    )

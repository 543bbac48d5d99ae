"""End-to-end morning refresh: ingest pending event lines, merge post revisions and restate the ROI history.

The output directory contains ``events`` and their ``quarantine``, the ``posts`` lookup table, the ``measures`` per
post and day, and the published ``history``. Every step is idempotent, and the rows to restate are derived from the
two input feeds rather than from what a step changed, so an interrupted run can simply be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from inkmeter.functions.dates import utc_day
from inkmeter.jobs.event_ingest import (
    ingest_lines,
    read_ingested_events,
    init_event_table,
)
from inkmeter.jobs.post_lookup import merge_revisions, open_lookup_table
from inkmeter.keys import POST_KEY
from inkmeter.operators.filters import filter_sites
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.plans.posts.revisions import filter_active_posts
from inkmeter.plans.roi.table import (
    POST_DAY_KEY,
    ROI_COLUMNS,
    ROI_KEY,
    RoiRules,
    filter_human_post_events,
    aggregate_by_post_day,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.partitions import distinct_days
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.tables import Tables
from inkmeter.storage import create_scratch_dir

PROVENANCE_COLUMNS = ["loaded_events", "revision_id"]


def _aggregate_post_metrics(events: DataFrame) -> DataFrame:
    return aggregate_by_post_day(
        filter_human_post_events(events), count("line_id").alias("loaded_events")
    )


def _recompute_metrics(
    spark: SparkSession, folder: str, loaded: DataFrame, run_mark: str
) -> VersionedTable:
    """Recompute metrics for the (post, day) keys in ``loaded``, or for all keys on the first run."""
    metrics = VersionedTable(
        spark,
        f"{folder}/measures",
        _aggregate_post_metrics(loaded).schema,
        POST_DAY_KEY,
        "day",
    )
    if metrics.mark() is None:
        events = read_ingested_events(spark, folder)
    else:
        affected_day_events = read_ingested_events(
            spark, folder, distinct_days(loaded, utc_day())
        )
        events = make_key_prefilter(loaded, [*POST_KEY, utc_day()])(affected_day_events)
    metrics.update(_aggregate_post_metrics(events), run_mark)
    return metrics


def _restate_history(
    folder: str, metrics: VersionedTable, rules: RoiRules, affected_posts: DataFrame
) -> VersionedTable:
    """Insert, update and delete history rows for ``affected_posts``, or for all posts if rates or sites changed."""

    def build_roi_rows(metrics_df: DataFrame) -> DataFrame:
        return rules.describe(
            rules.on_roi_sites(metrics_df), *PROVENANCE_COLUMNS
        ).select(*ROI_COLUMNS, *PROVENANCE_COLUMNS)

    schema = build_roi_rows(metrics.read(days=[])).schema
    rules_fingerprint = rules.terms()
    history = VersionedTable(
        metrics.spark, f"{folder}/history", schema, ROI_KEY, "dt_event"
    )
    read_kwargs = (
        {"narrow": make_key_prefilter(affected_posts, POST_KEY)}
        if history.mark() == rules_fingerprint
        else {}
    )
    existing_rows = filter_sites(history.read(**read_kwargs), rules.settings.sites)
    history.restate(
        existing_rows,
        build_roi_rows(metrics.read(**read_kwargs)),
        mark=rules_fingerprint,
    )
    return history


def roi_morning_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest pending event lines, merge the change feed and update the stored ROI history from both.

    The first run bootstraps the tables from ``client_events`` and ``post_metadata``; later runs read only the
    feeds. Each row records how many of its events were ingested from lines and which post revision was applied.
    """
    folder = output_dir or create_scratch_dir(spark, "morning")
    tables = Tables(spark, data_dir)
    lines = tables.event_lines()
    revisions = tables.post_revisions()
    init_event_table(tables, folder)
    lookup = open_lookup_table(tables, f"{folder}/posts")

    loaded = filter_human_post_events(ingest_lines(lines, folder))
    metrics = _recompute_metrics(spark, folder, loaded, settings.run_time.isoformat())
    merge_revisions(lookup, revisions, lookup.mark() + 1)

    rules = RoiRules(
        filter_active_posts(lookup.read()), tables.site_settings(), settings
    )
    history = _restate_history(
        folder,
        metrics,
        rules,
        loaded.select(*POST_KEY).union(revisions.select(*POST_KEY)),
    )
    return filter_sites(history.read(), settings.sites)

"""Incrementally update the post lookup table from the CMS change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkmeter.keys import POST_KEY
from inkmeter.operators.filters import filter_sites
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.operators.quality import check_unique_key, enforce_checks
from inkmeter.plans.posts.revisions import (
    POST_STATE_SCHEMA,
    initial_state,
    filter_active_posts,
    compute_post_updates,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.schemas import schema_to_ddl
from inkmeter.sources.tables import Tables
from inkmeter.storage import StageFn, create_scratch_dir, scratch_table


def _validate_unique_posts(posts: DataFrame) -> DataFrame:
    """Raise on duplicate post keys, which would fan out downstream joins and inflate revenue."""
    enforce_checks(check_unique_key(posts, POST_KEY))
    return posts


def open_lookup_table(tables: Tables, path: str) -> VersionedTable:
    """Open the lookup table, initializing it from ``post_metadata`` with mark 0 on first use."""
    lookup = VersionedTable(
        tables.spark,
        path,
        StructType.fromDDL(schema_to_ddl(POST_STATE_SCHEMA)),
        POST_KEY,
    )
    if lookup.mark() is None:
        lookup.update(
            _validate_unique_posts(initial_state(tables.post_metadata())), mark=0
        )
    return lookup


def merge_revisions(
    lookup: VersionedTable,
    revisions: DataFrame,
    mark: int,
    stage: StageFn = scratch_table,
) -> None:
    """Validate and upsert the posts changed by ``revisions``. Unchanged posts are not shuffled or rewritten."""
    existing_posts = lookup.read(narrow=make_key_prefilter(revisions, POST_KEY, stage))
    lookup.update(
        _validate_unique_posts(
            stage(compute_post_updates(existing_posts, revisions), "revised")
        ),
        mark,
    )


def post_metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into the post lookup table and return the active posts."""
    tables = Tables(spark, data_dir)
    lookup = open_lookup_table(tables, output_dir or create_scratch_dir(spark, "posts"))
    merge_revisions(
        lookup, filter_sites(tables.post_revisions(), settings.sites), lookup.mark() + 1
    )
    return filter_sites(filter_active_posts(lookup.read()), settings.sites)

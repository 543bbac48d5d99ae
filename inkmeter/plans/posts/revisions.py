"""Cast the change feed to typed columns and derive each post's current state or SCD Type 2 history.

Revisions are ordered by ``revised_at`` and then by ``revision_id``, regardless of arrival order.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from inkmeter.functions.dates import time_bucket
from inkmeter.functions.parsing import (
    PUBLISH_TIME_PATTERN,
    parse_finite,
    parse_time,
    parse_uint32,
)
from inkmeter.keys import POST_KEY
from inkmeter.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.schemas import POST_METADATA
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

REVISION_ORDER = ["revised_at", "revision_id"]
TRACKED_ATTRIBUTES = ["post_type", "author_display_name", "article_title", "permalink"]

# A post and its latest applied revision. Deleted posts are kept as tombstones so an older revision cannot restore them.
POST_STATE_SCHEMA = {
    **POST_METADATA,
    "revision_id": "bigint",
    "revised_at": "timestamp_ntz",
    "is_deleted": "boolean",
}


def _typed_values() -> dict[str, Column]:
    return {
        "wp_publish_date": parse_time(trim("wp_publish_date"), PUBLISH_TIME_PATTERN),
        "lexeme_count": parse_uint32(trim("lexeme_count")),
        "sentiment": parse_finite(trim("sentiment"), "float"),
    }


def cast_revisions(revisions: DataFrame) -> DataFrame:
    """Cast the three columns that arrive as strings. Unparseable values become null and are counted in ``bad_values``."""
    typed_columns = _typed_values()
    parse_failures = [
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in typed_columns.items()
    ]
    return revisions.withColumn("bad_values", reduce(add, parse_failures)).withColumns(
        typed_columns
    )


def cast_post_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each revision's typed publish time, length and sentiment, with a count of parse failures."""
    revisions = Tables(spark, data_dir, settings.sites).post_revisions()
    return cast_revisions(
        revisions.select("revision_id", *POST_KEY, *_typed_values()).distinct()
    )


def initial_state(posts: DataFrame) -> DataFrame:
    """Build the post state before any revisions are applied."""
    null_revision_columns = {
        name: lit(None).cast(POST_STATE_SCHEMA[name]) for name in REVISION_ORDER
    }
    return posts.withColumns(
        {**null_revision_columns, "is_deleted": lit(False)}
    ).select(*POST_STATE_SCHEMA)


def compute_post_updates(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest state of each new or updated post, ignoring stale and already applied revisions."""
    existing = state.withColumn("is_new", lit(False))
    candidates = existing.unionByName(
        cast_revisions(revisions).select(*POST_STATE_SCHEMA, lit(True).alias("is_new"))
    )
    latest = top_n_per_group(
        candidates, POST_KEY, [*map(desc_nulls_last, REVISION_ORDER), "is_new"], 1
    )
    return latest.filter("is_new").select(*POST_STATE_SCHEMA)


def filter_active_posts(state: DataFrame) -> DataFrame:
    return state.filter(~col("is_deleted")).select(*POST_METADATA, "revision_id")


def build_scd2_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each post's tracked attributes. A deletion leaves a gap between validity periods."""
    attributes = [
        when(~col("is_deleted"), col(name)).alias(name) for name in TRACKED_ATTRIBUTES
    ]
    state = struct("is_deleted", *attributes)
    post_states = revisions.groupBy(
        *POST_KEY, col("revised_at").alias("valid_from")
    ).agg(max_by(state, "revision_id").alias("state"))
    bucket = time_bucket("valid_from")
    with_previous = with_running_aggregates(
        post_states,
        POST_KEY,
        ["valid_from"],
        bucket,
        previous=max_before(struct("valid_from", "state")),
    )
    changes = checkpoint_df(
        with_previous.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
            "previous"
        )
    )
    is_active = ~col("state.is_deleted")
    periods = with_running_aggregates(
        changes,
        POST_KEY,
        ["valid_from"],
        bucket,
        valid_to=min_after(col("valid_from")),
        earlier_versions=sum_before(is_active.cast("int")),
    )
    version = (col("earlier_versions") + 1).cast("int").alias("version")
    return (
        periods.filter(is_active)
        .select(*POST_KEY, version, "valid_from", "valid_to", "state.*")
        .drop("is_deleted")
    )


def post_metadata_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validity periods of each post's type, author, title and permalink."""
    return build_scd2_history(Tables(spark, data_dir, settings.sites).post_revisions())

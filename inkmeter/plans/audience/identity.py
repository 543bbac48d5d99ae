"""Identity resolution: link multiple browser ids to a single reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from inkmeter.functions.events import has_reader, has_text, is_human
from inkmeter.keys import SESSION_KEY
from inkmeter.operators.graphs import connected_components
from inkmeter.operators.joins import skew_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each user id to the minimum id and size of its connected component, linking ids that share a session.

    Each id is linked only to the minimum id in its session. This gives the same components as linking all
    pairs, with one edge per id in each session.
    """
    session_users = scratch_table(
        events.filter(is_human() & has_reader())
        .select(*SESSION_KEY, "user_id")
        .distinct(),
        "seen",
    )
    shared_sessions = (
        session_users.filter(has_text("session_id"))
        .groupBy(*SESSION_KEY)
        .agg(F.min("user_id").alias("target"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = skew_join(
        session_users.withColumnRenamed("user_id", "source"),
        shared_sessions,
        SESSION_KEY,
    )
    components = scratch_table(
        connected_components(edges.filter(col("source") != col("target"))), "linked"
    )
    readers = components.groupBy("label").agg(
        F.min("node").alias("reader_id"), count("*").alias("reader_size")
    )
    user_to_reader = skew_join(components, readers, ["label"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(user_to_reader, "user_id", "left")
        .select(
            "user_id",
            coalesce("reader_id", "user_id").alias("reader_id"),
            "reader_size",
        )
        .fillna({"reader_size": 1})
    )


def reader_identity_stitching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map browser ids to reader ids so that regenerated ids do not inflate user counts."""
    return stitch_identities(Tables(spark, data_dir, settings.sites).client_events())

"""Related articles and article communities, based on session co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, struct, xxhash64

from inkmeter.functions.events import has_text, is_article_view
from inkmeter.keys import POST_KEY, SESSION_KEY, SITE
from inkmeter.operators.cooccurrence import top_cooccurring_posts
from inkmeter.operators.graphs import find_communities
from inkmeter.operators.joins import skew_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table


def _session_reads(events: DataFrame) -> DataFrame:
    """Count ``views`` per session and post, and materialize the result."""
    views = events.filter(is_article_view() & has_text("session_id"))
    return scratch_table(
        views.groupBy(*SESSION_KEY, "wp_post_id").agg(count("*").alias("views")),
        "reads",
    )


def find_related_posts(
    events: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each post's ``top_n`` related posts by shared sessions. ``cosine`` normalizes for popularity."""
    reads = _session_reads(events).drop("views")
    session_counts = reads.groupBy(*POST_KEY).agg(count("*").cast("double"))
    related_pairs = top_cooccurring_posts(reads, top_n, min_shared)
    for endpoint in ("source", "target"):
        related_pairs = skew_join(
            related_pairs,
            session_counts.toDF(SITE, endpoint, f"{endpoint}_sessions"),
            [SITE, endpoint],
        )
    return related_pairs.select(
        SITE,
        col("source").alias("wp_post_id"),
        "position",
        col("target").alias("related_post_id"),
        col("shared").alias("shared_sessions"),
        (col("shared") / sqrt(col("source_sessions") * col("target_sessions"))).alias(
            "cosine"
        ),
    )


def related_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five articles most often viewed in the same session as each article."""
    return find_related_posts(Tables(spark, data_dir, settings.sites).client_events())


def build_session_graph(reads: DataFrame) -> DataFrame:
    """Build a bipartite graph of multi-post sessions and their posts, which avoids enumerating post pairs."""
    multi_post_sessions = reads.groupBy(*SESSION_KEY).count().filter(col("count") > 1)
    edge_cols = xxhash64("session_id").alias("source"), col("wp_post_id").alias(
        "target"
    )
    return skew_join(reads, multi_post_sessions, SESSION_KEY, "left_semi").select(
        SITE, *edge_cols, lit(1).alias("weight")
    )


def group_into_communities(events: DataFrame) -> DataFrame:
    """Assign each viewed post to a community, identified by the id of the community's most viewed post."""
    reads = _session_reads(events)
    labels = find_communities(build_session_graph(reads), [SITE]).toDF(
        *POST_KEY, "label"
    )
    posts = (
        reads.groupBy(*POST_KEY)
        .agg(F.sum("views").alias("views"))
        .join(labels, POST_KEY, "left")
    )
    members = scratch_table(
        posts.withColumn("label", coalesce("label", "wp_post_id")), "members"
    )
    communities = members.groupBy(SITE, "label").agg(
        F.min(struct(-col("views"), "wp_post_id"))["wp_post_id"].alias("community_id"),
        count("*").alias("community_posts"),
        F.sum("views").alias("community_views"),
    )
    return skew_join(members, communities, [SITE, "label"]).select(
        *POST_KEY, "community_id", "community_posts", "community_views", "views"
    )


def article_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return communities of articles viewed in the same sessions, as candidates for content hubs and ad packages."""
    return group_into_communities(
        Tables(spark, data_dir, settings.sites).client_events()
    )

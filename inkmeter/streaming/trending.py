"""Streaming top-N ranking of the most viewed articles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, window

from inkmeter.functions.events import is_article_view
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.joins import make_key_prefilter
from inkmeter.operators.ordered import top_n_per_group
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.versions import VersionedTable
from inkmeter.streaming.runner import StreamJob

SITE_WINDOW_KEYS = [SITE, "window_start"]


def upsert_trending_posts(
    job: StreamJob,
    events: DataFrame,
    top_n: int = 3,
    window_duration: str = "6 hours",
    slide_duration: str = "1 hour",
) -> VersionedTable:
    """Upsert the ``top_n`` most viewed posts per site and sliding window, breaking ties by lowest post ID.

    View counts never decrease, so only the previous top posts and those updated by the batch need to be ranked.
    """

    def get_top_posts(views: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            views, SITE_WINDOW_KEYS, [desc("page_views"), "wp_post_id"], top_n
        )
        return ranked.select(*SITE_WINDOW_KEYS, "position", "wp_post_id", "page_views")

    views = (
        events.filter(is_article_view())
        .groupBy(*POST_KEY, window("timestamp", window_duration, slide_duration))
        .agg(count("*").alias("page_views"))
        .select(*POST_KEY, col("window.start").alias("window_start"), "page_views")
    )
    table = job.table(get_top_posts(views).schema, [*SITE_WINDOW_KEYS, "position"])

    def merge_batch(updated_views: DataFrame, batch_number: int) -> None:
        batch_top_posts = job.stage(get_top_posts(updated_views), "challengers")
        candidates = batch_top_posts.unionByName(
            table.read(
                narrow=make_key_prefilter(batch_top_posts, SITE_WINDOW_KEYS, job.stage)
            )
        )
        latest_counts = candidates.groupBy(*SITE_WINDOW_KEYS, "wp_post_id").agg(
            F.max("page_views").alias("page_views")
        )
        table.update(get_top_posts(latest_counts), batch_number)

    job.run_into(table, views, merge_batch)
    return table


def stream_trending_articles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the top three articles per site over a six-hour window that slides hourly."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    return job.result(upsert_trending_posts(job, job.read("client_events")))

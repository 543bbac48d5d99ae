"""Incrementally update the post lookup table from the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from inkmeter.jobs.post_lookup import merge_revisions, open_lookup_table
from inkmeter.plans.posts.revisions import filter_active_posts
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.streaming.runner import StreamJob


def stream_post_metadata(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Merge incoming revisions into the post lookup table, handling duplicates and out-of-order delivery."""
    job = StreamJob.open(spark, data_dir, settings, output_dir, every)
    lookup = open_lookup_table(job.tables, f"{job.output_dir}/table")

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        merge_revisions(
            lookup, job.stage(batch_df, "revisions"), batch_number, job.stage
        )

    job.run_into(lookup, job.read("post_revisions"), merge_batch)
    return filter_active_posts(job.result(lookup))

"""Cluster readers by the categories that they read."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    lit,
    sqrt,
    when,
)

from inkmeter.functions.events import has_reader, is_human, is_page_impression
from inkmeter.functions.text import post_category, string_array_literal
from inkmeter.keys import POST_KEY
from inkmeter.models.classify import with_features
from inkmeter.operators.joins import salted_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df


def build_interest_profiles(
    events: DataFrame, posts: DataFrame, num_top_categories: int = 15
) -> DataFrame:
    """Compute each user's ``page_views`` and share of views per top category, with all other categories combined."""
    views = events.filter(is_human() & is_page_impression() & has_reader())
    categories = posts.select(*POST_KEY, post_category().alias("category"))
    user_category_counts = checkpoint_df(
        salted_join(views, categories, POST_KEY).groupBy("user_id", "category").count()
    )
    ranked_categories = (
        user_category_counts.groupBy("category")
        .agg(F.sum("count").alias("views"))
        .orderBy(desc("views"), "category")
    )
    top_categories = [
        row.category for row in ranked_categories.take(num_top_categories)
    ]
    category_index = array_position(
        string_array_literal(top_categories), col("category")
    )
    shares = [
        (
            F.sum(when(col("slot") == i, col("count")).otherwise(0)) / F.sum("count")
        ).alias(f"share_{i}")
        for i in range(len(top_categories) + 1)
    ]
    return (
        user_category_counts.withColumn("slot", category_index)
        .groupBy("user_id")
        .agg(F.sum("count").alias("page_views"), *shares)
    )


def segment_profiles(
    profiles: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Assign each user a k-means segment and compute their distance from its centroid.

    Many readers have identical profiles, so k-means is fitted on deduplicated profiles weighted by user count.
    """
    profiles = checkpoint_df(profiles)
    share_cols = profiles.drop("user_id", "page_views").columns
    distinct_profiles = with_features(
        checkpoint_df(profiles.groupBy(*share_cols).agg(count("*").alias("users"))),
        share_cols,
    )
    if distinct_profiles.count() < 2:
        return profiles.select(
            "user_id", "page_views", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    model = KMeans(
        k=num_segments,
        weightCol="users",
        predictionCol="segment",
        seed=seed,
        maxIter=50,
    ).fit(distinct_profiles)
    centroids = (
        model.transform(distinct_profiles)
        .groupBy("segment")
        .agg(
            *(
                (F.sum(col(share) * col("users")) / F.sum("users")).alias(
                    f"mean_{share}"
                )
                for share in share_cols
            )
        )
    )
    distance = sqrt(
        sum((col(share) - col(f"mean_{share}")) ** 2 for share in share_cols)
    )
    return (
        model.transform(with_features(profiles, share_cols))
        .join(broadcast(centroids.limit(num_segments)), "segment")
        .select("user_id", "page_views", "segment", distance.alias("distance"))
    )


def reader_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster readers into eight interest segments by the categories that they read."""
    tables = Tables(spark, data_dir, settings.sites)
    return segment_profiles(
        build_interest_profiles(tables.client_events(), tables.post_metadata())
    )

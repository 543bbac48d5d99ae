"""Article-to-article transitions within a session, modeled as a separate graph for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import time_bucket
from inkmeter.functions.events import has_text, is_article_view
from inkmeter.keys import POST_KEY, SESSION_KEY, SITE
from inkmeter.operators.graphs import propagate
from inkmeter.operators.joins import skew_join
from inkmeter.operators.ordered import max_before, with_running_aggregates
from inkmeter.plans.articles.value import revenue_by_post
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table

# Virtual node that redistributes the score of dangling nodes (posts with no outgoing edges). No article has this id.
FRONT_PAGE = 0


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the ``views`` of ``target`` that directly follow ``source``, which is null for a session's first view.

    Views are deduplicated and ordered by timestamp and post id within each session. The result is
    materialized for reuse.
    """
    order_cols = ["timestamp", "wp_post_id"]
    views = (
        events.filter(is_article_view() & has_text("session_id"))
        .select(*SESSION_KEY, *order_cols)
        .distinct()
    )
    paths = with_running_aggregates(
        views,
        SESSION_KEY,
        order_cols,
        time_bucket("timestamp"),
        previous=max_before(struct(*order_cols)),
    )
    edge_cols = col("previous.wp_post_id").alias("source"), col("wp_post_id").alias(
        "target"
    )
    return scratch_table(
        paths.groupBy(SITE, *edge_cols).agg(count("*").alias("views")), "transitions"
    )


def _transition_edges(transitions: DataFrame) -> DataFrame:
    """Return transitions between different posts, excluding self-loops and session starts."""
    return transitions.filter(col("source") != col("target"))


def _post_totals(transitions: DataFrame) -> DataFrame:
    """Return total ``views`` and weighted in-degree and out-degree for each viewed post."""
    edge_weight = when(col("source") != col("target"), col("views")).otherwise(0)
    endpoints = transitions.select(
        "*", posexplode(array("source", "target")).alias("arrives", "wp_post_id")
    )
    return (
        endpoints.dropna(subset="wp_post_id")
        .groupBy(*POST_KEY)
        .agg(
            F.sum(col("views") * col("arrives")).alias("views"),
            F.sum(edge_weight * col("arrives")).alias("in_weight"),
            F.sum(edge_weight * (1 - col("arrives"))).alias("out_weight"),
        )
    )


def _propagation_terms(
    df: DataFrame, source, target, weight, constant=0.0
) -> DataFrame:
    """Project ``df`` to the schema :func:`propagate` expects. Each field can be a column or a numeric literal."""
    fields = {
        "source": source,
        "target": target,
        "weight": weight,
        "constant": constant,
    }
    return df.select(SITE, *(lit(value).alias(name) for name, value in fields.items()))


def compute_pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank per site, redistributing the score of dangling nodes evenly across the site's posts.

    A virtual node tracks the total dangling score by receiving the same contributions as the dangling nodes.
    Each iteration then needs only one join and one aggregation, with no separate pass to sum that score.
    """
    post_id = col("wp_post_id")
    post_count = col("site_posts")
    post_totals = _post_totals(transitions)
    site_post_counts = post_totals.groupBy(SITE).agg(count("*").alias("site_posts"))
    posts = scratch_table(skew_join(post_totals, site_post_counts, [SITE]), "posts")

    out_edges = skew_join(
        _transition_edges(transitions),
        posts.select(SITE, post_id.alias("source"), "out_weight"),
        [SITE, "source"],
    )
    edge_terms = _propagation_terms(
        out_edges,
        col("source"),
        col("target"),
        damping * col("views") / col("out_weight"),
    )
    post_terms = edge_terms.unionByName(
        _propagation_terms(
            posts, FRONT_PAGE, post_id, damping / post_count, (1 - damping) / post_count
        )
    )
    dangling_nodes = posts.filter(col("out_weight") == 0).select(
        SITE, post_id.alias("target")
    )
    virtual_node_terms = (
        skew_join(post_terms, dangling_nodes, [SITE, "target"], "left_semi")
        .unionByName(_propagation_terms(posts, FRONT_PAGE, FRONT_PAGE, 0.0))
        .groupBy(SITE, "source", lit(FRONT_PAGE).alias("target"))
        .agg(F.sum("weight").alias("weight"), F.sum("constant").alias("constant"))
    )

    dangling_fraction = count_if(col("out_weight") == 0) / count("*")
    initial_scores = posts.select(
        SITE, post_id.alias("node"), (1 / post_count).alias("value")
    ).unionByName(
        posts.groupBy(SITE, lit(FRONT_PAGE).alias("node")).agg(
            dangling_fraction.alias("value")
        )
    )
    scores = propagate(
        initial_scores, post_terms.unionByName(virtual_node_terms), [SITE], iterations
    ).toDF(*POST_KEY, "score")
    return posts.join(scores, POST_KEY).select(
        *POST_KEY, "in_weight", "out_weight", "score"
    )


def article_pagerank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's PageRank in the transition graph. Scores sum to 1 per site."""
    return compute_pagerank(
        count_transitions(Tables(spark, data_dir, settings.sites).client_events())
    )


def compute_onward_value(events: DataFrame, steps: int = 10) -> DataFrame:
    """Compute revenue per view plus expected revenue from the next ``steps`` views, using transition probabilities."""
    post_id = col("wp_post_id")
    direct_value = col("direct_value")
    transitions = count_transitions(events)
    post_revenue = revenue_by_post(
        events.filter(has_text("session_id") & (col("revenue") > 0))
    )
    posts = scratch_table(
        _post_totals(transitions)
        .join(post_revenue, POST_KEY, "left")
        .select(
            *POST_KEY,
            "views",
            (zeroifnull("revenue") / col("views")).alias("direct_value")
        ),
        "posts",
    )
    source_views = posts.select(
        SITE, post_id.alias("source"), col("views").alias("source_views")
    )
    out_edges = skew_join(transitions, source_views, [SITE, "source"])
    edge_terms = _propagation_terms(
        out_edges, col("target"), col("source"), col("views") / col("source_views")
    )
    terms = edge_terms.unionByName(
        _propagation_terms(posts, post_id, post_id, 0.0, direct_value)
    )
    expected_values = propagate(
        posts.select(SITE, post_id.alias("node"), direct_value.alias("value")),
        terms,
        [SITE],
        steps,
    )
    return posts.join(expected_values.toDF(*POST_KEY, "expected_value"), POST_KEY)


def article_onward_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's direct revenue per view and its expected value including subsequent views."""
    return compute_onward_value(Tables(spark, data_dir, settings.sites).client_events())

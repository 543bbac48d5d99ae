"""Recommend unread articles based on what similar readers viewed.

A post's score for a reader estimates the probability that they read it next. It is a weighted sum of three signals:
co-visitation (how often other readers viewed it directly before or after the reader's own posts), its popularity on
the reader's sites, and its popularity across the network.

The result is the exact top N over *all* unread posts and all co-visitation links, without joining any reader to
every post or to every link of a popular post. Ranked link and popularity lists are only used to generate candidates.
A post that appears in no list can score at most the sum of the scores at the list cutoffs, so a reader's result is
final once their last recommendation exceeds that upper bound. For the remaining readers, the search is repeated at a
greater depth (Fagin's threshold algorithm).

Lists are shuffled by reader as arrays, and candidates are aggregated and pruned within each partition. Only the few
that can still reach the reader's top N are materialized, shuffled again or looked up in the truncated lists.
"""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    element_at,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_concat,
    map_from_entries,
    nth_value,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
    xxhash64,
    zeroifnull,
)

from inkmeter.functions.dates import (
    instant,
    seconds_between,
    time_bucket,
    in_time_range,
)
from inkmeter.functions.events import has_reader, is_article_view
from inkmeter.functions.numbers import log_bucket
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.graphs import symmetrize_edges
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.operators.ordered import (
    max_before,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from inkmeter.periods import DAY, WEEK, utc_midnight
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table

LINK_WEIGHT = 0.3
SITE_WEIGHT = 0.5
NETWORK_WEIGHT = 0.2
POPULARITY_HALF_LIFE = WEEK

# Link strengths are scaled to integers so that sums and ties are deterministic.
STRENGTH_SCALE = 10**12

# Smoothing prior added to each post's reader count, to down-weight transitions from rarely read posts.
PRIOR_READERS = 20

# Initial search depth in the ranked lists, and its growth factor per iteration. Neither affects the result.
FIRST_DEPTH, DEEPENING = 16, 8
# Many posts tie at popularity scores up to this value, so those ties are bucketed by post key range for ranking.
COMMON_POPULARITY_THRESHOLD = 4096

# These control row and partition sizes, and do not affect the result.
LINKS_PER_ROW, RANKS_PER_ROW = 1000, 64
NOMINATIONS_PER_TASK = 500_000
NOMINATIONS_PER_SHARD = 100_000

USER_POST_KEY = ["user_id", *POST_KEY]
# Columns required for scoring, in addition to link strength and the site and network popularity totals.
SCORE_COLUMNS = ["posts_read", "loyalty", "heat"]


def get_first_reads(events: DataFrame, cutoff: datetime) -> DataFrame:
    views = events.filter(
        is_article_view() & has_reader() & in_time_range("timestamp", None, cutoff)
    )
    return views.groupBy(*USER_POST_KEY).agg(F.min("timestamp").alias("read_at"))


def compute_popularity(reads: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each post's ``readers``, time-decayed popularity (``heat``), and site and network popularity shares."""
    age = seconds_between(col("read_at"), instant(cutoff)).cast("double")
    recency_weight = (
        floor(1000 * F.pow(0.5, age / POPULARITY_HALF_LIFE.total_seconds())) + 1
    )
    posts = scratch_table(
        reads.groupBy(*POST_KEY).agg(
            count("*").alias("readers"), F.sum(recency_weight).alias("heat")
        ),
        "heat",
    )
    sites = posts.groupBy(SITE).agg(F.sum("heat").alias("site_heat"))
    return skew_join(posts, sites, [SITE]).select(
        *posts.columns,
        (col("heat") / col("site_heat")).alias("site_share"),
        (col("heat") / posts.agg(F.sum("heat")).scalar()).alias("network_share"),
    )


def compute_covisitation(reads: DataFrame, popularity: DataFrame) -> DataFrame:
    """Link each post to the ``target`` posts read directly before or after it, weighted by ``strength``."""
    order_by = ["read_at", *POST_KEY]
    paths = with_running_aggregates(
        reads,
        ["user_id"],
        order_by,
        time_bucket("read_at", DAY),
        previous=max_before(struct(*order_by)),
    )
    transitions = paths.dropna(subset="previous").select(
        col("previous").dropFields("read_at").alias("source"),
        struct(*POST_KEY).alias("target"),
    )
    edge_counts = (
        symmetrize_edges(transitions)
        .select("source.*", "target")
        .groupBy(*POST_KEY, "target")
        .count()
    )
    strength = ceil(
        STRENGTH_SCALE * (col("count") / (2 * (col("readers") + PRIOR_READERS)))
    )
    return skew_join(edge_counts, popularity, POST_KEY).select(
        *POST_KEY, "target", strength.alias("strength")
    )


def _ranking_scopes() -> Column:
    """Explode a post into its two popularity ranking scopes: its site and the network."""
    return explode(array(concat(lit("site "), SITE), lit("network")))


def _rank_by_popularity(popularity: DataFrame) -> DataFrame:
    entries = popularity.select(
        *POST_KEY, (-col("heat")).alias("coldness"), _ranking_scopes().alias("chart")
    )
    tie_bucket = when(
        col("coldness") >= -COMMON_POPULARITY_THRESHOLD,
        struct("coldness", SITE, shiftright("wp_post_id", 16)),
    )
    bucket = struct(log_bucket(col("coldness")), tie_bucket)
    return with_running_aggregates(
        entries, ["chart"], ["coldness", *POST_KEY], bucket, rank=sum_before(lit(1))
    )


def _recommendation_score(strength: Column) -> Column:
    return (
        LINK_WEIGHT * (strength / col("posts_read")) / STRENGTH_SCALE
        + SITE_WEIGHT * zeroifnull("loyalty") * (col("heat") / col("site_heat"))
        + NETWORK_WEIGHT * (col("heat") / col("network_heat"))
    )


def _post_entry(post: Column, popularity: Column, strength: Column) -> Column:
    """Build the post struct shared by link lists, popularity rankings and reading history."""
    return post.withField("heat", popularity.cast("long")).withField(
        "strength", strength.cast("long")
    )


def _has_long_link_list(depth: int) -> Column:
    """Check whether a post has too many links to expand for this reader, so only the strongest become candidates."""
    return col("links") > depth * col("posts_read")


def _build_reader_profiles(
    history: DataFrame, top_links: DataFrame, depth: int
) -> DataFrame:
    """Compute each reader's reads per site, upper bound on truncated link strength, and estimated candidate count."""
    cutoffs = skew_join(
        history.filter(_has_long_link_list(depth)), top_links.drop("entries"), POST_KEY
    ).select("user_id", SITE, "cut")
    num_links = when(_has_long_link_list(depth), depth).otherwise(zeroifnull("links"))
    # Each read adds three entries: one for the post itself, and one each in the site and network popularity lists.
    num_candidates = F.sum("followed") + 3 * F.sum("reads") + depth * (count("*") + 1)
    return (
        history.select("user_id", SITE, num_links.alias("followed"))
        .unionByName(cutoffs, allowMissingColumns=True)
        .groupBy("user_id", SITE)
        .agg(
            count("followed").alias("reads"),
            F.sum("followed").alias("followed"),
            F.sum("cut").alias("cut"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("reads").alias("posts_read"),
            map_from_entries(
                collect_list(when(isnotnull(SITE), struct(SITE, "reads")))
            ).alias("site_reads"),
            zeroifnull(F.sum("cut")).alias("strength_beyond"),
            num_candidates.alias("nominations"),
            ceil(num_candidates / NOMINATIONS_PER_SHARD).alias("shards"),
        )
    )


def _with_loyalty(rows: DataFrame) -> DataFrame:
    return rows.withColumn("loyalty", col("site_reads")[col(SITE)] / col("posts_read"))


def _select_popularity_lists(readers: DataFrame, depth: int) -> DataFrame:
    """Return each reader's relevant popularity rankings, with the ``last`` rank needed for ``depth`` unread posts."""
    sites = transform_keys("site_reads", lambda site, _: concat(lit("site "), site))
    reads_by_scope = map_concat(sites, create_map(lit("network"), "posts_read"))
    return readers.select(
        "*", explode(reads_by_scope).alias("chart", "reads")
    ).withColumn("last", col("reads") + depth - 1)


def _get_popularity_candidates(
    readers: DataFrame, rankings: DataFrame, depth: int
) -> DataFrame:
    """Return the top ``entries`` of each popularity ranking relevant to a reader."""
    ranked_entry = struct(
        "rank", _post_entry(struct(*POST_KEY), -col("coldness"), lit(0)).alias("entry")
    )
    pages = rankings.groupBy(
        "chart", floor(col("rank") / RANKS_PER_ROW).alias("page")
    ).agg(sort_array(collect_list(ranked_entry))["entry"].alias("entries"))
    page = explode(sequence(lit(0), floor(col("last") / RANKS_PER_ROW)))
    reader_pages = skew_join(
        _select_popularity_lists(readers, depth).withColumn("page", page),
        pages,
        ["chart", "page"],
    )
    length = least(col("last") - col("page") * RANKS_PER_ROW + 1, lit(RANKS_PER_ROW))
    return reader_pages.withColumn("entries", F.slice("entries", 1, length.cast("int")))


def _generate_candidates(candidate_lists: DataFrame, num_partitions: int) -> DataFrame:
    """Return each reader's unread candidates, with ``strength`` from untruncated lists and bounds on total strength.

    Uses a single shuffle of arrays with dictionary-encoded sites. Readers with many candidates are sharded by post.
    """
    singleton_arrays = transform("entries", lambda entry: array(entry))
    fields = [*POST_KEY, "heat", "strength"]
    repartitioned = (
        candidate_lists.withColumn(
            "entries",
            explode(
                when(col("shards") > 1, singleton_arrays).otherwise(array("entries"))
            ),
        )
        .withColumn(
            "shard",
            pmod(xxhash64(*(col("entries")[0][key] for key in POST_KEY)), "shards"),
        )
        .withColumns({name: col("entries")[name] for name in fields})
        .withColumn("sites", array_distinct(SITE))
        .withColumn(
            SITE,
            transform(SITE, lambda site: array_position("sites", site).cast("int")),
        )
        .drop("entries", "shards")
        .repartition(num_partitions, "user_id", "shard")
    )
    entries = repartitioned.select(
        *repartitioned.drop(*fields).columns, inline(arrays_zip(*fields))
    )
    return (
        _with_loyalty(entries.withColumn(SITE, element_at("sites", col(SITE))))
        .groupBy("shard", *USER_POST_KEY)
        .agg(
            *(F.max(name).alias(name) for name in SCORE_COLUMNS),
            F.max(isnull("heat")).alias("is_read"),
            F.sum(when(col("cut") == 0, col("strength")).otherwise(0)).alias(
                "strength"
            ),
            F.sum("strength").alias("at_least"),
            (F.sum(col("strength") - col("cut")) + F.max("strength_beyond")).alias(
                "at_most"
            ),
        )
        .filter(~col("is_read"))
    )


def _prune_candidates(candidates: DataFrame, sites: DataFrame, top_n: int) -> DataFrame:
    """Drop candidates whose score upper bound is below the lower bounds of ``top_n`` others in the same shard."""
    bounded = candidates.join(sites, SITE).withColumns(
        {bound: _recommendation_score(col(bound)) for bound in ("at_least", "at_most")}
    )
    window = Window.partitionBy("user_id", "shard").orderBy(desc("at_least"))
    threshold = nth_value("at_least", top_n).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    shortlist = bounded.withColumn("to_beat", threshold).filter(
        col("at_most") >= zeroifnull("to_beat")
    )
    return shortlist.select(*USER_POST_KEY, *SCORE_COLUMNS, "strength")


def _top_candidates_at_depth(
    history: DataFrame,
    sites: DataFrame,
    links: DataFrame,
    rankings: DataFrame,
    top_n: int,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each reader's top candidates at ``depth``, and the readers for whom a deeper search could improve them."""
    entries = sort_array(
        collect_list(_post_entry(col("target"), col("heat"), col("strength")))
    ).alias("entries")
    top_links = top_n_per_group(
        links.filter(col("links") > depth),
        POST_KEY,
        [desc("strength"), "target"],
        depth,
    )
    top_links = scratch_table(
        top_links.groupBy(*POST_KEY).agg(entries, F.min("strength").alias("cut")),
        "strongest-links",
    )
    profiles = scratch_table(
        _build_reader_profiles(history, top_links, depth), "readers"
    )
    num_candidates, max_posts_read = (
        value or 0
        for value in profiles.agg(F.sum("nominations"), F.max("posts_read")).first()
    )
    readers = profiles.drop("nominations")
    rankings = rankings.filter(col("rank") < max_posts_read + depth)

    page = pmod(xxhash64("target"), ceil(col("links") / LINKS_PER_ROW))
    full_link_lists = (
        links.filter(col("links") <= depth * max_posts_read)
        .groupBy(*POST_KEY, page)
        .agg(entries)
        .select(*POST_KEY, "entries")
    )
    reads = skew_join(history.drop("posts_read"), readers, ["user_id"])
    zero_cutoff_lists = [
        skew_join(reads.filter(~_has_long_link_list(depth)), full_link_lists, POST_KEY),
        _get_popularity_candidates(readers, rankings, depth),
        reads.withColumn(
            "entries", array(_post_entry(struct(*POST_KEY), lit(None), lit(0)))
        ),
    ]
    candidate_lists = [
        rows.select(*readers.columns, "entries", lit(0).alias("cut"))
        for rows in zero_cutoff_lists
    ]
    candidate_lists.append(
        skew_join(reads.filter(_has_long_link_list(depth)), top_links, POST_KEY).select(
            *readers.columns, "entries", "cut"
        )
    )
    num_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_candidates / NOMINATIONS_PER_TASK),
    )
    shortlist = scratch_table(
        _prune_candidates(
            _generate_candidates(
                reduce(DataFrame.union, candidate_lists), num_partitions
            ),
            sites,
            top_n,
        ),
        "finalists",
    )

    high_degree_reads = history.filter(_has_long_link_list(depth)).select(
        *USER_POST_KEY
    )
    lookup_keys = skew_join(
        shortlist.select("user_id", struct(*POST_KEY).alias("target")),
        high_degree_reads,
        ["user_id"],
    )
    matched_links = skew_join(
        lookup_keys, links.filter(col("links") > depth), [*POST_KEY, "target"]
    )
    scored = (
        shortlist.unionByName(
            matched_links.select("user_id", "target.*", "strength"),
            allowMissingColumns=True,
        )
        .groupBy(*USER_POST_KEY)
        .agg(
            *(F.max(name).alias(name) for name in SCORE_COLUMNS),
            F.sum("strength").alias("strength"),
        )
        .join(sites, SITE)
        .select(*USER_POST_KEY, _recommendation_score(col("strength")).alias("score"))
    )
    top_candidates = scratch_table(
        top_n_per_group(scored, ["user_id"], [desc("score"), *POST_KEY], top_n), "best"
    )

    cutoffs = rankings.select(
        "chart", col("rank").alias("last"), SITE, (-col("coldness")).alias("heat")
    )
    cutoffs = _with_loyalty(
        skew_join(_select_popularity_lists(readers, depth), cutoffs, ["chart", "last"])
    ).join(sites, SITE)
    upper_bounds = cutoffs.groupBy("user_id").agg(
        F.max(_recommendation_score(col("strength_beyond"))).alias("bound")
    )
    unresolved_readers = (
        top_candidates.filter(col("position") == top_n)
        .join(upper_bounds, "user_id")
        .filter(col("score") <= col("bound"))
    )
    return top_candidates, scratch_table(
        unresolved_readers.select("user_id"), "unsure-readers"
    )


def rank_unread_posts(
    reads: DataFrame,
    popularity: DataFrame,
    links: DataFrame,
    top_n: int = 10,
    min_posts: int = 3,
    first_depth: int = FIRST_DEPTH,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unread posts for each user who has read at least ``min_posts`` posts."""
    links = scratch_table(links, "links")
    link_counts = links.groupBy(*POST_KEY).agg(count("*").alias("links"))
    eligible_readers = (
        reads.groupBy("user_id")
        .agg(count("*").alias("posts_read"))
        .filter(col("posts_read") >= min_posts)
    )
    history = skew_join(
        skew_join(reads.select(*USER_POST_KEY), eligible_readers, ["user_id"]),
        link_counts,
        POST_KEY,
        "left",
    )
    targets = popularity.select(struct(*POST_KEY).alias("target"), "heat")
    links = skew_join(skew_join(links, targets, ["target"]), link_counts, POST_KEY)
    rankings = scratch_table(_rank_by_popularity(popularity), "charts")
    sites = popularity.groupBy(SITE).agg(F.sum("heat").alias("site_heat"))
    sites = sites.withColumn("network_heat", popularity.agg(F.sum("heat")).scalar())
    sites = broadcast_if_small(scratch_table(sites, "sites"))

    results, depth = [], max(first_depth, top_n)
    while True:
        history = scratch_table(history, "history")
        links = scratch_table(
            skew_join(
                links, history.select(*POST_KEY).distinct(), POST_KEY, "left_semi"
            ),
            "followed-links",
        )
        top_candidates, unresolved_readers = _top_candidates_at_depth(
            history, sites, links, rankings, top_n, depth
        )
        results.append(top_candidates.join(unresolved_readers, "user_id", "left_anti"))
        if unresolved_readers.isEmpty():
            return reduce(DataFrame.union, results).select(
                "user_id", "position", *POST_KEY, "score"
            )
        history = skew_join(history, unresolved_readers, ["user_id"], "left_semi")
        depth = depth * DEEPENING


def recommend(events: DataFrame, cutoff: datetime, top_n: int = 10) -> DataFrame:
    """Train on reads before ``cutoff`` and recommend ``top_n`` posts for each regular reader."""
    reads = scratch_table(get_first_reads(events, cutoff), "reads")
    popularity = scratch_table(compute_popularity(reads, cutoff), "popularity")
    return rank_unread_posts(
        reads, popularity, compute_covisitation(reads, popularity), top_n
    )


def article_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend ten unread articles per regular reader as of a week ago, holding out the last week for evaluation."""
    cutoff = utc_midnight(settings.run_time.date() - WEEK)
    return recommend(
        Tables(spark, data_dir, settings.sites).client_events(until=cutoff), cutoff
    )

"""Category classification and cross-category topic clustering based on article titles."""

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    ifnull,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    rint,
    size,
    sort_array,
    struct,
    try_element_at,
    unwrap_udt,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import in_time_range
from inkmeter.functions.events import (
    is_not_true,
    has_reader,
    is_human,
    is_page_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import per_thousand, safe_ratio
from inkmeter.functions.text import (
    HOMEPAGE,
    plain_text,
    post_category,
    string_array_literal,
    words,
)
from inkmeter.keys import POST_KEY
from inkmeter.operators.filters import filter_post_types
from inkmeter.operators.joins import salted_join, skew_join
from inkmeter.operators.ordered import top_n_per_group
from inkmeter.periods import DAY, utc_midnight
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df, scratch_table

# A category needs at least 1 / MAX_CLASSES of the training posts to become a class, which also caps the class count.
MAX_CLASSES = 100

# Log probabilities are scaled to integers before summing so that ties are deterministic.
LOG_PROB_SCALE = 1_000_000

# Words are hashed into this many features, so clustering needs no vocabulary and has no out-of-vocabulary words.
TOPIC_FEATURES = 1 << 16
NO_TOPIC = -1
TOP_WORDS_PER_TOPIC = 6


def title_words() -> Column:
    return words(plain_text(ifnull("article_title", lit("")))).alias("words")


def with_predicted_label(titles: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the ``label`` predicted from each post's ``words`` by multinomial naive Bayes. Ties go to the lowest label.

    ``train_df`` must have ``words`` and a contiguous, zero-based ``label``. The model is a table of per-word counts
    that is joined to the titles, so the vocabulary size is not limited.
    """
    word_counts = (
        train_df.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    label_log_count = struct(
        "label", rint(LOG_PROB_SCALE * log1p("count")).cast("long")
    )
    model = word_counts.groupBy("word").agg(
        map_from_entries(collect_list(label_log_count)).alias("support")
    )
    model = scratch_table(model, "word-counts")
    vocab_size = max(model.count(), 1)
    class_stats = sorted(
        train_df.groupBy("label").agg(F.count("*"), F.sum(size("words"))).collect()
    )

    def class_cost(label: int, num_posts: int, num_words: int) -> Column:
        log_prior, log_normalizer = (
            round(LOG_PROB_SCALE * math.log(count))
            for count in (num_posts, num_words + vocab_size)
        )
        log_likelihood = F.sum(
            zeroifnull(try_element_at("support", lit(label))) - log_normalizer
        )
        return struct(
            (-log_likelihood - log_prior).alias("cost"), lit(label).alias("label")
        )

    if not class_stats:
        return titles.withColumn("label", lit(None).cast("int"))
    known_words = skew_join(
        titles.select(*POST_KEY, explode("words").alias("word")), model, ["word"]
    )
    predicted_label = array_min(array(*(class_cost(*row) for row in class_stats)))[
        "label"
    ].alias("label")
    majority_label = max(class_stats, key=lambda row: row[1])["label"]
    return titles.join(
        known_words.groupBy(*POST_KEY).agg(predicted_label), POST_KEY, "left"
    ).fillna({"label": majority_label})


def classify_titles(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on titles in common categories published before ``cutoff``, and predict a category for all other titles."""
    category = col("website_category")
    tokenized = checkpoint_df(
        posts.filter(isnotnull("article_title")).select(
            *POST_KEY,
            "wp_publish_date",
            post_category().alias("website_category"),
            title_words(),
        )
    )
    is_train_candidate = in_time_range("wp_publish_date", None, cutoff) & (
        category != HOMEPAGE
    )
    category_counts = tokenized.filter(is_train_candidate).groupBy(category).count()
    common_categories = category_counts.filter(
        col("count") * MAX_CLASSES >= category_counts.agg(F.sum("count")).scalar()
    )
    classes = [
        row.website_category
        for row in common_categories.orderBy(desc("count"), category).take(MAX_CLASSES)
    ]
    class_names = string_array_literal(classes)

    is_train = is_train_candidate & category.isin(classes)
    train_df = tokenized.filter(is_train).withColumn(
        "label", array_position(class_names, category).cast("int") - 1
    )
    predictions = with_predicted_label(
        tokenized.filter(is_not_true(is_train)), train_df
    )
    return predictions.select(
        *POST_KEY, category, get(class_names, "label").alias("predicted_category")
    )


def title_category_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a category from the title for posts since the start of last month and posts without a common category."""
    last_month_start = (settings.run_time.date().replace(day=1) - DAY).replace(day=1)
    return classify_titles(
        Tables(spark, data_dir, settings.sites).post_metadata(),
        utc_midnight(last_month_start),
    )


def _extract_informative_words(tokenized: DataFrame) -> DataFrame:
    """Return each post's words with their IDF (``rarity``), excluding single characters and words in one or all titles."""
    post_words = tokenized.select(
        *POST_KEY, explode(array_distinct("words")).alias("word")
    ).filter(length("word") > 1)
    num_titles = tokenized.count()
    doc_freqs = (
        post_words.groupBy("word")
        .count()
        .filter(col("count").between(2, num_titles - 1))
    )
    return skew_join(
        post_words,
        doc_freqs.select("word", log(num_titles / col("count")).alias("rarity")),
        ["word"],
    )


def _top_words_per_topic(post_words: DataFrame) -> DataFrame:
    """Return the top words of each ``topic``, ranked by their title count within the topic times their IDF."""
    counts = post_words.groupBy("topic", "word", "rarity").count()
    top_words = top_n_per_group(
        counts,
        ["topic"],
        [(col("count") * col("rarity")).desc(), "word"],
        TOP_WORDS_PER_TOPIC,
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )


def assign_topics(posts: DataFrame, topics: int = 12, seed: int = 7) -> DataFrame:
    """Assign each post a ``topic`` based on its title, along with that topic's ``top_words``.

    Titles are too short to model as topic mixtures, so their TF-IDF vectors are clustered by cosine distance. Markup
    is stripped. Words in only one title or in every title are uninformative; a title with no other words gets topic -1.
    """
    tokenized = checkpoint_df(
        posts.select(*POST_KEY, post_category().alias("category"), title_words())
    )
    post_words = scratch_table(_extract_informative_words(tokenized), "title-words")
    bags_of_words = tokenized.drop("words").join(
        post_words.groupBy(*POST_KEY).agg(collect_list("word").alias("bag")),
        POST_KEY,
        "left",
    )
    hashing_tf = HashingTF(
        inputCol="bag", outputCol="counts", numFeatures=TOPIC_FEATURES, binary=True
    )
    term_freqs = checkpoint_df(
        hashing_tf.transform(
            bags_of_words.withColumn("bag", coalesce("bag", string_array_literal([])))
        )
    )

    assignments = term_freqs.select(*POST_KEY, lit(NO_TOPIC).alias("topic"))
    if not post_words.isEmpty():
        tfidf = (
            IDF(inputCol="counts", outputCol="features")
            .fit(term_freqs)
            .transform(term_freqs)
        )
        tfidf = tfidf.filter(array_max(unwrap_udt("features")["values"]) > 0)
        model = KMeans(
            k=topics, distanceMeasure="cosine", predictionCol="topic", seed=seed
        ).fit(tfidf)
        assignments = scratch_table(
            model.transform(tfidf).select(*POST_KEY, "topic"), "post-topics"
        )
    post_topics = skew_join(
        assignments,
        _top_words_per_topic(post_words.join(assignments, POST_KEY)),
        ["topic"],
        "left",
    )
    return (
        tokenized.drop("words")
        .join(post_topics, POST_KEY, "left")
        .fillna({"topic": NO_TOPIC})
    )


def aggregate_topic_metrics(events: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate post counts, exact audience size and revenue for each topic from :func:`assign_topics`."""
    topics = scratch_table(topics, "topics")
    post_metrics = topics.groupBy("topic", "top_words").agg(
        F.count("*").alias("posts"), count_distinct("category").alias("categories")
    )
    traffic_metrics = (
        salted_join(
            events.filter(is_human()), topics.select(*POST_KEY, "topic"), POST_KEY
        )
        .groupBy("topic")
        .agg(
            count_if(is_page_impression()).alias("page_views"),
            count_distinct(when(has_reader(), col("user_id"))).alias("users"),
            total_ad_revenue().alias("revenue"),
        )
    )
    revenue_ratios = {
        "revenue_per_post": safe_ratio("revenue", "posts"),
        "page_rpm": per_thousand("revenue", "page_views"),
    }
    return (
        post_metrics.join(traffic_metrics, "topic", "left")
        .fillna(0)
        .withColumns(revenue_ratios)
    )


def title_topic_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster article titles into topics and report each topic's all-time revenue and audience."""
    tables = Tables(spark, data_dir, settings.sites)
    articles = filter_post_types(tables.post_metadata(), settings.excluded_post_types)
    return aggregate_topic_metrics(tables.client_events(), assign_topics(articles))

"""Predict an article's revenue for the rest of its first week from its first-day metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    lower,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import in_date_range, utc_day
from inkmeter.functions.events import ad_revenue, is_page_impression
from inkmeter.functions.numbers import money_sum
from inkmeter.functions.text import post_category
from inkmeter.keys import POST_KEY, SITE
from inkmeter.models.classify import with_features
from inkmeter.periods import DAY, DateRange, utc_midnight
from inkmeter.plans.articles.value import with_article_age
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

PRIOR_STRENGTH = 20.0

# Score the latest posts with a complete first week. To avoid leakage, the training period ends early enough
# that every training post completes its first week before the first scored post is published.
SCORED_DAYS = 8
FIRST_WEEK = 7 * DAY


def aggregate_first_week_metrics(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post's views and revenue in the first 24 hours, and its revenue in the following six days."""
    is_first_day = col("age") == 0
    aggregations = {
        "first_day_views": count_if(is_first_day & is_page_impression()),
        "first_day_revenue": money_sum(when(is_first_day, ad_revenue())),
        "later_revenue": money_sum(when(~is_first_day, ad_revenue())),
    }
    metrics = (
        with_article_age(events, posts)
        .filter(col("age") < FIRST_WEEK.days)
        .groupBy(*POST_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    post_attributes = posts.select(
        *POST_KEY,
        "post_type",
        "wp_publish_date",
        lower(post_category()).alias("category")
    )
    return post_attributes.join(metrics, POST_KEY, "left").fillna(0, list(aggregations))


def _fit_poisson(train_df: DataFrame, num_examples: int) -> PipelineModel:
    """Fit a Poisson regression, first dropping empty hash buckets, which would make the normal equations singular."""
    selector = VarianceThresholdSelector(outputCol="used")
    poisson = GeneralizedLinearRegression(
        featuresCol="used", family="poisson", regParam=PRIOR_STRENGTH / num_examples
    )
    return Pipeline(stages=[selector, poisson.setTol(1e-4)]).fit(
        checkpoint_df(train_df)
    )


def predict_first_week(
    events: DataFrame,
    posts: DataFrame,
    training_period: DateRange,
    scoring_period: DateRange,
) -> DataFrame:
    """Train on posts published in ``training_period`` and predict for those published in ``scoring_period``.

    Poisson regression models the mean directly, so predictions are non-negative and approximately sum to the
    actual total even though revenue is heavily skewed. Revenue is normalized by its mean to be independent of
    currency. Regularization keeps the fit stable for any number of posts. Fitting is skipped only if no training
    post earned revenue, in which case the prediction is 0.
    """
    is_training, is_scoring = (
        in_date_range(utc_day("wp_publish_date"), period)
        for period in (training_period, scoring_period)
    )
    metrics = checkpoint_df(
        aggregate_first_week_metrics(events, posts.filter(is_training | is_scoring))
    )
    target = greatest("later_revenue", lit(0.0))
    num_examples, mean_revenue = (
        metrics.filter(is_training).agg(count("*"), zeroifnull(avg(target))).first()
    )

    if mean_revenue == 0:
        scored = metrics.filter(is_scoring).withColumn("prediction", lit(1.0))
    else:
        first_day_features = {
            "log_views": log1p("first_day_views"),
            "log_revenue": log1p(
                greatest("first_day_revenue", lit(0.0)) / mean_revenue
            ),
        }
        features_df = with_features(
            metrics.withColumns(first_day_features),
            list(first_day_features),
            [SITE, "category", "post_type"],
            slots=256,
        )
        model = _fit_poisson(
            features_df.filter(is_training).select(
                "features", (target / mean_revenue).alias("label")
            ),
            num_examples,
        )
        scored = model.transform(features_df.filter(is_scoring))
    predicted_revenue = (col("prediction") * mean_revenue).alias("predicted_revenue")
    return scored.select(
        *POST_KEY, "first_day_revenue", "later_revenue", predicted_revenue
    )


def article_revenue_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent articles' actual revenue for days two to seven, and the revenue predicted from day one."""
    tables = Tables(spark, data_dir, settings.sites)
    scoring_period = DateRange.ending_on(
        settings.run_time.date() - FIRST_WEEK - DAY, SCORED_DAYS
    )
    training_end = scoring_period.start - FIRST_WEEK
    training_period = DateRange(
        min(settings.tracking_start + DAY, training_end), training_end
    )
    events = tables.client_events(since=utc_midnight(training_period.start))
    return predict_first_week(
        events, tables.post_metadata(), training_period, scoring_period
    )

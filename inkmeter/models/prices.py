"""Per-site regression of paid impression price on article length and sentiment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, sqrt, var_pop, when

from inkmeter.functions.events import is_human, is_paid_impression
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators.joins import skew_join
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

REGRESSION_VARIABLES = ("length", "tone", "price")

# Length and sentiment are treated as collinear if the fraction of variance in one that is not explained by
# the other (1 - r^2) is below this threshold.
COLLINEARITY_THRESHOLD = 1e-12


def _aggregate_post_prices(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate log price per post. Predictors are constant within a post, so count, mean and variance suffice."""
    log_price = log(col("revenue") * 1000)
    prices = (
        events.filter(is_human() & is_paid_impression())
        .groupBy(*POST_KEY)
        .agg(
            count("*").alias("weight"),
            avg(log_price).alias("price"),
            var_pop(log_price).alias("spread"),
        )
    )
    valid_posts = posts.filter(
        (col("lexeme_count") > 0) & (F.abs("sentiment") < float("inf"))
    )
    predictors = log("lexeme_count").alias("length"), col("sentiment").cast(
        "double"
    ).alias("tone")
    return prices.join(valid_posts.select(*POST_KEY, *predictors), POST_KEY)


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("weight") * value) / F.sum("weight")


def _covariance(x_col: str, y_col: str) -> Column:
    return _weighted_mean(
        (col(x_col) - col(f"mean_{x_col}")) * (col(y_col) - col(f"mean_{y_col}"))
    )


def fit_price_regression(
    events: DataFrame, posts: DataFrame, min_posts: int = 10
) -> DataFrame:
    """Fit an ordinary least squares regression of log CPM on log length and sentiment for each site.

    The normal equations are solved from centred moments for all sites at once. Estimates are null for sites
    with fewer than ``min_posts`` posts or without a unique solution.
    """
    post_prices = checkpoint_df(_aggregate_post_prices(events, posts))
    means = post_prices.groupBy(SITE).agg(
        *(
            _weighted_mean(col(name)).alias(f"mean_{name}")
            for name in REGRESSION_VARIABLES
        )
    )

    length_var, tone_var, price_var = (
        _covariance(name, name) for name in REGRESSION_VARIABLES
    )
    length_tone_cov = _covariance("length", "tone")
    length_price_cov = _covariance("length", "price")
    tone_price_cov = _covariance("tone", "price")
    determinant = length_var * tone_var - length_tone_cov * length_tone_cov
    is_solvable = (
        (count("*") >= min_posts)
        & (F.min("length") < F.max("length"))
        & (F.min("tone") < F.max("tone"))
        & (determinant > COLLINEARITY_THRESHOLD * length_var * tone_var)
    )
    slopes = (
        skew_join(post_prices, means, [SITE])
        .groupBy(*means.columns)
        .agg(
            F.sum("weight").alias("observations"),
            when(
                is_solvable,
                (length_price_cov * tone_var - tone_price_cov * length_tone_cov)
                / determinant,
            ).alias("length_effect"),
            when(
                is_solvable,
                (tone_price_cov * length_var - length_price_cov * length_tone_cov)
                / determinant,
            ).alias("sentiment_effect"),
            (price_var + _weighted_mean(col("spread"))).alias("variance"),
            length_price_cov.alias("length_price"),
            tone_price_cov.alias("tone_price"),
        )
    )

    def apply_coefficients(length_col: str, tone_col: str) -> Column:
        return col("length_effect") * col(length_col) + col("sentiment_effect") * col(
            tone_col
        )

    return slopes.select(
        SITE,
        "observations",
        (col("mean_price") - apply_coefficients("mean_length", "mean_tone")).alias(
            "intercept"
        ),
        "length_effect",
        "sentiment_effect",
        sqrt(
            F.abs(col("variance") - apply_coefficients("length_price", "tone_price"))
        ).alias("rmse"),
    )


def ad_price_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the effect of article length and sentiment on paid impression price for each site."""
    tables = Tables(spark, data_dir, settings.sites)
    return fit_price_regression(tables.client_events(), tables.post_metadata())

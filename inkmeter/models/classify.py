"""Logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull


def with_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    slots: int = 1024,
) -> DataFrame:
    """Add a ``features`` vector. Categorical columns are hashed, so unseen or high-cardinality values need no index."""
    if categorical_cols:
        df = FeatureHasher(
            inputCols=list(categorical_cols), outputCol="_hashed", numFeatures=slots
        ).transform(df)
    input_cols = [*numeric_cols, "_hashed"] if categorical_cols else list(numeric_cols)
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop("_hashed")
    )


def with_probability(
    df: DataFrame, train_df: DataFrame, output_col: str, prior_strength: float = 3.0
) -> DataFrame:
    """Add the positive-class probability, training on the ``features``, ``label`` and ``weight`` of ``train_df``.

    Regularization acts as a fixed prior on the coefficients, so its effect shrinks as the training set grows.
    Unless both classes are present, every row gets the smoothed positive rate.
    """
    total_weight, positive_weight = train_df.agg(
        zeroifnull(F.sum("weight")),
        zeroifnull(F.sum(when(col("label"), col("weight")))),
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, lit((positive_weight + 0.5) / (total_weight + 1))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=prior_strength / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    model = estimator.fit(train_df.withColumn("label", col("label").cast("double")))
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )

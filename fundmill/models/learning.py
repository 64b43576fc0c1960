"""Shared feature preparation and training helpers for the MLlib models."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.finance import finite_or_null
from fundmill.operators.quality import JUMP_RATIO

ROWS_PER_PARTITION = 200_000


def null_if_jump(log_return: Column) -> Column:
    """Replace returns large enough to indicate a data entry error or a unit split with null."""
    return F.when(F.abs(log_return) <= math.log(JUMP_RATIO), log_return)


def with_features(df: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column, replacing null and non-finite values with 0."""
    filled_cols = [
        F.coalesce(finite_or_null(column.cast("double")), F.lit(0.0))
        for column in feature_cols
    ]
    return df.withColumn("features", array_to_vector(F.array(*filled_cols)))


def repartition_deterministically(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions, so that training is reproducible."""
    return df.repartition(
        math.ceil(n_rows / ROWS_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    output_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the probability that ``label_col`` is true, from a logistic regression on ``train_df``.

    If the training set lacks either class, no model is fitted and all rows get the Laplace-smoothed base rate.
    """
    n_train, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_train):
        return df.withColumn(output_col, F.lit((n_positive + 1) / (n_train + 2)))
    labeled_df = repartition_deterministically(train_df, n_train, *keys).withColumn(
        "label", F.col(label_col).cast("double")
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(labeled_df)
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )

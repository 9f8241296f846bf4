"""Shared wrappers for MLlib k-means and logistic regression over an array-typed ``features`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.concurrency import map_concurrently

_ROWS_PER_TASK = 20_000
_MAX_TASKS = 10_000


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


def _repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort training rows by key, so MLlib's results do not depend on the input file layout."""
    return df.repartition(
        min(1 + row_count // _ROWS_PER_TASK, _MAX_TASKS), *key_cols
    ).sortWithinPartitions(*key_cols)


def assign_clusters(
    points: DataFrame,
    key_cols: Sequence[str],
    num_clusters: int,
    output_col: str,
    restarts: int = 1,
    max_steps: int = 100,
) -> DataFrame:
    """Add each point's k-means cluster ID as ``output_col``. Requires at least one point.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``restarts`` runs is used.
    """
    training_df = _with_feature_vector(
        _repartition_deterministically(points, key_cols, points.count())
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            featuresCol="vector",
            predictionCol=output_col,
            k=num_clusters,
            seed=seed,
            solver="row",
        )
        return kmeans.setMaxIter(max_steps).fit(training_df)

    models = map_concurrently(points.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_feature_vector(points)).drop("vector")


def predict_probability(
    labeled_df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    scoring_df: DataFrame,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression on ``labeled_df`` and add the predicted probability to ``scoring_df`` as ``chance``.

    If ``label_col`` does not contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    positives, total = labeled_df.agg(F.count_if(label_col), F.count("*")).first()
    if positives in (0, total):
        return scoring_df.withColumn("chance", F.lit((positives + 1) / (total + 2)))
    training_df = _with_feature_vector(
        _repartition_deterministically(labeled_df, key_cols, total)
    ).withColumn("label", F.col(label_col).cast("double"))
    model = LogisticRegression(
        featuresCol="vector", regParam=penalty, maxIter=30, tol=1e-4
    ).fit(training_df)
    probability = vector_to_array("probability")[1].alias("chance")
    return model.transform(_with_feature_vector(scoring_df)).select(
        *scoring_df.columns, probability
    )

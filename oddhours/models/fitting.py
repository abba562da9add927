"""MLlib training helpers that run to convergence and handle insufficient training data."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_UNLIMITED_ITERATIONS = 2**31 - 1


def feature_vector(exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'coalesce(double({expr}), 0)' for expr in exprs)})")
    )


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    l2_penalty: float,
    rising: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on `label` and return a function that adds `probability` to a DataFrame.

    With `rising`, coefficients are constrained to be non-negative, so increasing a feature never lowers the
    probability. If either class is missing from the training data, every row gets the smoothed base rate.
    """
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_rows):
        return lambda df: df.withColumn(
            "probability", lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(
        regParam=l2_penalty,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=1e-4,
        probabilityCol="chances",
    )
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0] * len(features))
        )
    model = estimator.fit(train_df.withColumn("features", feature_vector(features)))

    def predict(df: DataFrame) -> DataFrame:
        predictions = model.transform(
            df.withColumn("features", feature_vector(features))
        )
        # Round off floating-point noise, which varies with task completion order.
        return predictions.withColumn(
            "probability", F.round(vector_to_array("chances")[1], 8)
        )

    return predict


def with_clusters(df: DataFrame, num_clusters: int, seed: int = 1) -> DataFrame:
    """Run k-means on `features` and add each row's `cluster`, from 0 to `num_clusters` - 1."""
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    )
    return estimator.fit(df).transform(df)

"""Signal weights learned from labelled days."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from oddhours.config import DEFAULT_CONFIG, SIGNAL_MAXIMA, SIGNALS, ScoringConfig
from oddhours.models.fitting import feature_vector
from oddhours.sources.scratch import materialize


def learn_weights(
    scores: DataFrame,
    l2_penalty: float = 0.0005,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit a logistic regression on the label and return its coefficients alongside the configured weights.

    Each signal is scaled by its maximum, as in the composite score, so the two sets are comparable. The fit
    minimises the mean log loss plus `l2_penalty` times the sum of squared coefficients, and requires both classes.
    """
    train_df = materialize(
        scores.filter("is_insider_threat IN (0, 1)").selectExpr(
            *SIGNALS, "is_insider_threat AS label"
        )
    )
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    coefficients = ["NULL"] * (len(SIGNALS) + 1)
    if 0 < num_positives < num_rows:
        features = feature_vector(
            [f"100 * {signal} / {maximum}" for signal, maximum in SIGNAL_MAXIMA.items()]
        )
        # Double the penalty because MLlib scales its L2 term by 1/2.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-10, maxIter=200
        )
        model = estimator.fit(train_df.withColumn("features", features))
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    values_sql = ", ".join(
        f"('{term}', double({coefficient}), int({weight}), {num_rows}L, {num_positives}L)"
        for term, coefficient, weight in zip(
            [*SIGNALS, "intercept"], coefficients, [*config.weights, "NULL"]
        )
    )
    return scores.sparkSession.sql(
        f"VALUES {values_sql} AS terms(term, coefficient, hand_weight, training_rows, positive_rows)"
    )

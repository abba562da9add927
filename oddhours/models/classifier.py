"""Insider threat classification based on each user's full history."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from oddhours.config import HIGH, SIGNALS
from oddhours.functions.labels import is_labelled
from oddhours.models.fitting import fit_classifier
from oddhours.operators.baseline import user_history_window
from oddhours.session import run_concurrently
from oddhours.sources.scratch import materialize

# Raw daily activity features. The threat score adapts to a new baseline within weeks; these features do not.
DAILY_FEATURES = {
    "volume": "ln(daily_events)",
    "off_hours": "least(greatest(off_hours_events / daily_events, 0), 1)",
    "exfil": "ln(1 + downloads + exports)",
    "exfil_share": "(downloads + exports) / daily_events",
}


def behaviour_features() -> dict[str, str]:
    """Return SQL feature aggregates over a user's daily scores. None uses a label, an ID or a name."""
    features = {
        "peak_threat_score": "max(threat_score)",
        "peak_weekly_score": "max(weekly_score)",
        "score_spread": "stddev_pop(threat_score)",
        "high_day_share": f"avg(int(threat_score >= {HIGH}))",
        **{f"mean_{signal}": f"avg({signal})" for signal in SIGNALS},
    }
    for name, expr in DAILY_FEATURES.items():
        features[f"{name}_spread"] = f"stddev_pop({expr})"
        features[f"{name}_trend"] = (
            f"try_divide(covar_pop({expr}, unix_date(date)), stddev_pop(unix_date(date)))"
        )
    return features


def predict_insider_probability(
    scores: DataFrame, num_folds: int = 5, l2_penalty: float = 0.01
) -> DataFrame:
    """Predict each user's out-of-fold probability of being an insider threat."""
    features = behaviour_features()
    user_features = materialize(
        scores.withColumn(
            "weekly_score",
            F.sum("threat_score").over(user_history_window().rowsBetween(-4, 0)) / 5,
        )
        .groupBy("user_id")
        .agg(
            bool_or(is_labelled()).cast("int").alias("label"),
            *(F.expr(expr).alias(name) for name, expr in features.items()),
        )
        .withColumn("fold", F.expr(f"int(pmod(xxhash64(user_id), {num_folds}))"))
    )

    def predict_fold(fold: int) -> DataFrame:
        predict = fit_classifier(
            user_features.filter(f"fold != {fold}"), list(features), l2_penalty
        )
        predictions = predict(user_features.filter(f"fold = {fold}"))
        return predictions.select(
            "user_id", "label", "peak_threat_score", "fold", "probability"
        )

    fold_predictions = run_concurrently(
        scores.sparkSession, *(partial(predict_fold, fold) for fold in range(num_folds))
    )
    return reduce(lambda acc, df: acc.union(df), fold_predictions)

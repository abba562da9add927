"""Multivariate outlier detection on daily activity within each department."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pandas_udf

from oddhours.operators.joins import join_null_safe
from oddhours.schemas import DAY_KEYS
from oddhours.sources.scratch import materialize

_COUNT_FEATURES = (
    "daily_events",
    "downloads + exports",
    "deletes",
    "failed_logins",
    "unique_resources",
    "unique_locations",
)
_FEATURE_INDICES = range(len(_COUNT_FEATURES))
_UPPER_TRIANGLE_INDICES = list(combinations_with_replacement(_FEATURE_INDICES, 2))

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_DISTANCE = 22.46


def _invert_symmetric_matrices(triangles: pd.Series) -> pd.Series:
    """Invert symmetric matrices, each passed and returned as its flattened upper triangle."""
    rows, columns = zip(*_UPPER_TRIANGLE_INDICES)
    matrices = np.empty((len(triangles), len(_FEATURE_INDICES), len(_FEATURE_INDICES)))
    matrices[:, rows, columns] = matrices[:, columns, rows] = np.stack(triangles)
    return pd.Series(list(np.linalg.inv(matrices)[:, rows, columns]))


def find_outlier_days(
    daily: DataFrame, threshold: float = OUTLIER_DISTANCE, ridge: float = 0.01
) -> DataFrame:
    """Return days whose squared Mahalanobis distance from the department mean exceeds `threshold`.

    The distance uses six log-transformed counts. `ridge` is added to each variance, so a constant feature does
    not make the covariance matrix singular.
    """
    features_df = materialize(
        daily.selectExpr(
            *DAY_KEYS,
            *(f"ln(1 + {expr}) AS x{i}" for i, expr in enumerate(_COUNT_FEATURES)),
        )
    )
    covariance = ", ".join(
        f"covar_pop(x{i}, x{j}) + {ridge if i == j else 0}D"
        for i, j in _UPPER_TRIANGLE_INDICES
    )
    department_stats = materialize(
        features_df.groupBy("department")
        .agg(
            count("*").alias("department_rows"),
            *(avg(f"x{i}").alias(f"mean{i}") for i in _FEATURE_INDICES),
            F.expr(f"array({covariance}) AS covariance"),
        )
        .withColumn(
            "inverse",
            pandas_udf(_invert_symmetric_matrices, "array<double>")("covariance"),
        )
        .selectExpr(
            "* EXCEPT (covariance, inverse)",
            *(f"inverse[{k}] AS w{k}" for k in range(len(_UPPER_TRIANGLE_INDICES))),
        )
    )
    squared_distance = " + ".join(
        f"{1 if i == j else 2} * w{k} * (x{i} - mean{i}) * (x{j} - mean{j})"
        for k, (i, j) in enumerate(_UPPER_TRIANGLE_INDICES)
    )
    return (
        join_null_safe(features_df, department_stats, ["department"])
        .selectExpr(
            *DAY_KEYS, "department_rows", f"{squared_distance} AS squared_distance"
        )
        .where(col("squared_distance") > threshold)
    )

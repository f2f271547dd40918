"""Cross-fitting: every student is scored by a model trained without that student's outcomes.

Students are assigned to folds by a hash of their id. Each fold has its own coefficients and
course effects, estimated from the other folds only.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, pmod, xxhash64

from gradeflow.functions.numbers import total
from gradeflow.operators.joins import lookup

FOLDS = 10


def with_fold(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column by hashing the student id."""
    return df.withColumn("fold", pmod(xxhash64("id_aluno"), lit(FOLDS)).cast("int"))


def linear_term(
    features: Sequence[str], coefficients: np.ndarray, fold_col: str = "fold"
) -> Column:
    """Return the dot product of the features and the fold's row of ``coefficients``."""
    return total(
        col(name) * get(lit(weights_by_fold.tolist()), fold_col)
        for name, weights_by_fold in zip(features, coefficients.T, strict=True)
    )


def with_course_effect(
    df: DataFrame,
    training_df: DataFrame,
    residual_and_weight: Callable[[str], tuple[Column, Column]],
    shrinkage: float,
) -> DataFrame:
    """Add ``course_effect``, estimated from the course's residuals in the other folds.

    ``residual_and_weight(fold_col)`` returns a training row's residual and weight under the model
    indexed by the column ``fold_col``. The effect is ``sum(residual) / (sum(weight) + shrinkage)``,
    which shrinks the effects of small courses towards zero.
    """
    residual, weight = residual_and_weight("model")
    effects = (
        training_df.withColumn("model", explode(lit(list(range(FOLDS)))))
        .filter(col("model") != col("fold"))
        .groupBy("cod_disc", "model")
        .agg((F.sum(residual) / (F.sum(weight) + shrinkage)).alias("course_effect"))
        .withColumnRenamed("model", "fold")
    )
    return lookup(df, effects, ["cod_disc", "fold"], "left").fillna(
        0.0, ["course_effect"]
    )

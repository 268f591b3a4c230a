"""Risk scoring with logistic regression on categorical features."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import or_zero
from starmart.scratch import materialize, new_scratch_dir

HASHED_FEATURES = 2**15
COMBINATIONS_PER_TASK = 250_000
# Training stops once the relative improvement in loss falls below this value.
TOLERANCE = 1e-4
# Round scores well above the noise that floating-point summation order causes in the coefficients.
SCORE_DECIMALS = 6


def score_risk(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    score_col: str,
) -> DataFrame:
    """Add `score_col` to `scoring_df` with the probability that the boolean `label_col` is true.

    An L2-regularized logistic regression is fitted on distinct feature combinations weighted by
    count, so the training data is scanned once regardless of the number of iterations. Feature
    hashing avoids building a vocabulary, and null or unseen values add nothing to the log-odds.
    """
    combinations_df = materialize(
        training_df.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        ).count()
    )
    combination_count, row_count, positive_count = combinations_df.agg(
        F.count("*"),
        or_zero(F.sum("count")),
        or_zero(F.sum(F.col("count") * F.col("label"))),
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            score_col, F.lit((positive_count + 1) / (row_count + 2))
        )

    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
    )
    num_partitions = math.ceil(combination_count / COMBINATIONS_PER_TASK)
    sorted_df = combinations_df.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*feature_cols, "label")
    regression = LogisticRegression(
        weightCol="count", regParam=1 / row_count, standardization=False, tol=TOLERANCE
    )
    model = _strip_training_summary(
        training_df.sparkSession, regression.fit(hasher.transform(sorted_df))
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, probability.alias(score_col)
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be sent to executors.

    The summary references the session, which Spark cannot serialize once any of its jobs has used
    an `Observation`, as backups do.
    """
    model_dir = new_scratch_dir(spark, "model")
    model.write().session(spark).save(model_dir)
    return LogisticRegressionModel.read().session(spark).load(model_dir)

"""K-means segmentation of members on heavy-tailed behavioural features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize

SEED = 1
MAX_ITERATIONS = 100
# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def assign_segments(
    members_df: DataFrame,
    feature_cols: Sequence[str],
    num_segments: int,
    segment_col: str,
) -> DataFrame:
    """Add a 1-based segment number using k-means on log-transformed, standardized `feature_cols`.

    The log transform prevents a few large outliers from forming their own clusters. Segments are
    numbered in descending order of their centroid's value for the last feature.
    """
    members_df = materialize(members_df)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_cols
    ]
    feature_stats = members_df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features
        )
    ).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return members_df.withColumn(segment_col, F.lit(1))

    scaled_features = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(log_features, feature_stats)
    ]
    features_df = members_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(features_df)
    centroids = model.clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment_number = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *members_df.columns, segment_number.alias(segment_col)
    )

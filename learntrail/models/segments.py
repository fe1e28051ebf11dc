"""User segmentation by answer volume, accuracy, response time and explanation usage."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import clamp, coalesce_zero
from learntrail.functions.timing import MAX_ELAPSED_SECONDS, elapsed_seconds
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED, PRIOR_EXPLAINED
from learntrail.operators.history import fit_scaling
from learntrail.session import materialize

BEHAVIOR_FEATURES = ["log_answers", "accuracy", "mean_seconds", "explained_share"]


def compute_learner_features(answers: DataFrame) -> DataFrame:
    """Return one row per user with the four :data:`BEHAVIOR_FEATURES`."""
    return answers.groupBy("user_id").agg(
        F.log(F.count("*")).alias("log_answers"),
        F.avg(LABEL).alias("accuracy"),
        F.avg(clamp(elapsed_seconds(PRIOR_ELAPSED), 0.0, MAX_ELAPSED_SECONDS)).alias(
            "mean_seconds"
        ),
        F.avg(coalesce_zero(F.col(PRIOR_EXPLAINED).cast("int"))).alias(
            "explained_share"
        ),
    )


def segment_learners(
    features: DataFrame, num_segments: int = 6, seed: int = 0
) -> tuple[DataFrame, dict]:
    """Add a ``segment`` from k-means on the standardized features. Also returns the scaling and cluster centers."""
    features = materialize(features)
    scaling = fit_scaling(features, BEHAVIOR_FEATURES)
    num_segments = (
        features.select(*BEHAVIOR_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return features.withColumn("segment", F.lit(0)), {
            "scaling": scaling,
            "segment_means": [[0.0] * len(BEHAVIOR_FEATURES)],
        }

    def standardize(name: str) -> Column:
        stddev = math.sqrt(scaling[name]["variance"])
        return (F.col(name) - scaling[name]["mean"]) / stddev if stddev else F.lit(0.0)

    vectors = features.withColumn(
        "_point", array_to_vector(F.array(*map(standardize, BEHAVIOR_FEATURES)))
    )
    model = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    ).fit(vectors)
    centers = [center.tolist() for center in model.clusterCenters()]
    return model.transform(vectors).drop("_point"), {
        "scaling": scaling,
        "segment_means": centers,
    }

"""The small set of pretrained model weights that are keyed by feature code rather than by question."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weights_by_code(
    feature_weights: DataFrame, features: Sequence[str], max_code: int
) -> dict[str, np.ndarray]:
    """Collect each feature's weights for codes 0 through ``max_code``. Missing weights default to 0."""
    weights = {feature: np.zeros(max_code + 1) for feature in features}
    selected_weights = feature_weights.filter(
        F.col("feature").isin(*features) & F.col("code").between(0, max_code)
    )
    for row in selected_weights.collect():
        weights[row.feature][row.code] = row.weight
    return weights

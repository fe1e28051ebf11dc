"""A pretrained model whose logit is the question bias plus one weight each for part, response, lag and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from learntrail.functions.arrays import literal_array, pad_right
from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.functions.timing import (
    MAX_ELAPSED_SECONDS,
    elapsed_bucket,
    elapsed_seconds,
    lag_bucket,
)
from learntrail.functions.tokens import PART_OFFSET, response_id
from learntrail.models.parameters import weights_by_code
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED
from learntrail.operators.joins import Lookup
from learntrail.operators.windows import (
    SLOT_GROUP,
    WINDOW_KEY,
    collect_windows,
    explode_window_slots,
    with_window_lag,
)
from learntrail.session import checkpoint

LOGIT_DECIMALS = 9


class AdditiveModel:
    """An additive model loaded from ``question_weights`` and ``feature_weights``. Missing weights default to 0.

    The bias and part weight are summed per question up front, so scoring answers needs only one join.
    """

    def __init__(
        self,
        questions: DataFrame,
        question_weights: DataFrame,
        feature_weights: DataFrame,
    ):
        category_weights = feature_weights.filter(F.col("feature") == "category")
        part_weights = questions.join(
            category_weights, F.col("code") == F.col("part") + PART_OFFSET
        ).select("question_id", "weight")
        offsets = part_weights.join(question_weights, "question_id", "full").select(
            F.col("question_id").alias("content_id"),
            (coalesce_zero("bias") + coalesce_zero("weight")).alias("offset"),
        )
        self.offsets = Lookup(checkpoint(offsets), ["content_id"])
        self.weights = weights_by_code(
            feature_weights, ["response", "lag", "elapsed"], MAX_ELAPSED_SECONDS
        )

    def predict(self, answers: DataFrame) -> DataFrame:
        """Add ``probability`` to answers that have the columns produced by ``with_history``.

        This equals the model output for the last slot of the answer's prediction example, without building the example.
        """
        previous_label = F.col("previous_label")
        lag_minutes = F.when(
            previous_label.isNotNull(), F.col("lag_minutes")
        ).otherwise(0.0)
        probability = sigmoid(
            self._logit(previous_label, lag_minutes, F.col("first_elapsed"))
        )
        return self.offsets.attach(answers).select(
            *answers.columns, probability.alias("probability")
        )

    def window_logits(self, answers: DataFrame, size: int) -> DataFrame:
        """Return ``n_answers`` and ``logits`` for each window. Logits are rounded and right-padded with 0."""
        previous_label = F.lag(LABEL).over(
            Window.partitionBy(*SLOT_GROUP).orderBy("pos")
        )
        slots = with_window_lag(explode_window_slots(answers, size)).withColumn(
            "previous_label", previous_label
        )
        logit = self._logit(
            F.col("previous_label"),
            F.col("lag_minutes"),
            elapsed_seconds(PRIOR_ELAPSED),
        )
        scored = self.offsets.attach(slots).withColumn(
            "logit", F.round(logit, LOGIT_DECIMALS)
        )
        padded = pad_right(F.col("logits"), size, F.lit(0.0))
        windows = collect_windows(scored, {"logits": "logit"})
        return windows.select(
            *WINDOW_KEY, F.size("logits").alias("n_answers"), padded.alias("logits")
        )

    def _logit(
        self, previous_label: Column, lag_minutes: Column, elapsed_secs: Column
    ) -> Column:
        codes = {
            "response": response_id(previous_label),
            "lag": lag_bucket(lag_minutes),
            "elapsed": elapsed_bucket(elapsed_secs),
        }
        logit = coalesce_zero("offset")
        for feature, code in codes.items():
            logit += F.get(
                literal_array(self.weights[feature].tolist(), DoubleType()), code
            )
        return logit

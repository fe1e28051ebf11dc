"""Batch inference jobs for pretrained models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.functions import numeric
from learntrail.models.attention import attention_scores
from learntrail.models.recency import recency_model
from learntrail.models.scoring import (
    SequenceModel,
    score_sequences,
    score_with_question_weights,
)
from learntrail.operators.answers import LABEL
from learntrail.operators.examples import (
    build_prediction_examples,
    build_training_examples,
)
from learntrail.operators.history import WINDOW_SIZE, with_history
from learntrail.operators.holdout import DEFAULT_SPLIT, VALID, SplitSource, open_split
from learntrail.operators.metrics import holdout_figures
from learntrail.operators.windows import WINDOW_KEY
from learntrail.plans.inputs import read_answers, read_supplied_model, with_part
from learntrail.session import resolve_output_folder
from learntrail.sources.store import publish, write_report
from learntrail.sources.tables import read_table

MODEL_OUTPUT_KEY = ["row_id", "model_name", "epoch_no"]
_EVAL_COLUMNS = ["row_id", "user_id", "label", "is_epoch_valid", "history_size"]


def score_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_size: int = WINDOW_SIZE,
    split: SplitSource = DEFAULT_SPLIT,
    load_model: Callable[[], SequenceModel] | None = None,
) -> DataFrame:
    """Publish the predicted probability of each validation answer to ``holdout_scores`` and write an AUC report.

    Uses the sequence model returned by ``load_model`` if given, otherwise the pretrained additive model.
    """
    histories = _load_validation_histories(spark, data_dir, split, window_size)
    if load_model:
        scored = _extract_last_slot_probabilities(
            score_sequences(
                _build_examples(histories, data_dir, window_size),
                load_model,
                _EVAL_COLUMNS,
            )
        )
    else:
        targets = with_history(histories, window_size).filter(F.col("split") == VALID)
        scored = (
            read_supplied_model(spark, data_dir)
            .predict(targets)
            .withColumnRenamed(LABEL, "label")
        )
    scored = scored.select(
        "row_id", "user_id", "label", "probability", "is_epoch_valid"
    )
    return _publish_scores(
        scored, f"{resolve_output_folder(spark, output_dir)}/holdout"
    ).drop("is_epoch_valid")


def evaluate_sequence_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_size: int = WINDOW_SIZE,
    split: SplitSource = DEFAULT_SPLIT,
    load_model: Callable[[], SequenceModel] | None = None,
) -> DataFrame:
    """Run a sequence model on each validation answer's full leakage-free history and publish ``sequence_scores``.

    Reports AUC on the per-epoch validation subset and on the full validation set. Without ``load_model``, uses the
    pretrained recency model, which weights earlier results by question similarity.
    """
    examples = _build_examples(
        _load_validation_histories(spark, data_dir, split, window_size),
        data_dir,
        window_size,
    )
    if load_model:
        outputs = score_sequences(examples, load_model, _EVAL_COLUMNS)
    else:
        weights = read_table(spark, data_dir, "question_weights")
        outputs = score_with_question_weights(
            examples, weights, recency_model, _EVAL_COLUMNS
        )
    return _publish_scores(
        _extract_last_slot_probabilities(outputs),
        f"{resolve_output_folder(spark, output_dir)}/sequence",
    )


def score_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_size: int = WINDOW_SIZE,
    load_model: Callable[[], SequenceModel] | None = None,
) -> DataFrame:
    """Publish a sequence model's per-position logits to ``window_logits``. Defaults to the pretrained model."""
    answers = read_answers(spark, data_dir)
    if load_model:
        examples = build_training_examples(with_part(answers, data_dir), window_size)
        examples = examples.withColumn(
            "n_answers", numeric.count_unpadded(F.col("attention_mask"))
        )
        logits = score_sequences(examples, load_model, [*WINDOW_KEY, "n_answers"])
    else:
        logits = read_supplied_model(spark, data_dir).window_logits(
            answers, window_size
        )
    return publish(logits, f"{resolve_output_folder(spark, output_dir)}/window_logits")


def attention_scoring(
    spark: SparkSession, data_dir: str, *, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Score every answer with the pretrained model that attends to the user's past results on similar questions."""
    weights = [
        read_table(spark, data_dir, name)
        for name in ("question_weights", "feature_weights")
    ]
    return attention_scores(read_answers(spark, data_dir), *weights, window_size)


def last_step_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each saved model output to the probability at its last unpadded position (the target answer)."""
    logits, mask = F.col("logits"), F.col("loss_mask")
    outputs = read_table(spark, data_dir, "logit_dumps").select(
        *MODEL_OUTPUT_KEY,
        numeric.count_unpadded(mask).alias("n_real"),
        numeric.last_step_logit(logits, mask).alias("logit"),
        numeric.last_step_probability(logits, mask).alias("probability"),
    )
    return outputs.dropDuplicates(MODEL_OUTPUT_KEY)


def _load_validation_histories(
    spark: SparkSession, data_dir: str, split: SplitSource, window_size: int
) -> DataFrame:
    answers = read_answers(spark, data_dir)
    return open_split(answers, split).validation_histories(answers, window_size)


def _build_examples(histories: DataFrame, data_dir: str, window_size: int) -> DataFrame:
    is_target = F.col("split") == VALID
    examples = build_prediction_examples(
        with_part(histories, data_dir), is_target, window_size, ["is_epoch_valid"]
    )
    return examples.withColumn(
        "history_size", numeric.count_unpadded(F.col("attention_mask")) - 1
    )


def _extract_last_slot_probabilities(outputs: DataFrame) -> DataFrame:
    return outputs.select(
        *_EVAL_COLUMNS,
        numeric.sigmoid(F.get("logits", "history_size")).alias("probability"),
    )


def _publish_scores(scores: DataFrame, path_prefix: str) -> DataFrame:
    published = publish(scores, f"{path_prefix}_scores")
    write_report(
        scores.sparkSession, f"{path_prefix}_report", holdout_figures(published)
    )
    return published

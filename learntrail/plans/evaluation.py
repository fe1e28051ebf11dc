"""Jobs that evaluate, calibrate and blend served scores, and evaluate saved network logits."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.functions.arrays import stack_columns
from learntrail.functions.numeric import log_loss_from_probability
from learntrail.functions.timing import utc_month
from learntrail.models.blend import BlendModel, group_scores_by_answer
from learntrail.models.calibration import apply_calibration, fit_calibration
from learntrail.operators import metrics
from learntrail.operators.answers import LABEL
from learntrail.operators.bootstrap import RESAMPLES, bootstrap_auc
from learntrail.plans.inputs import read_answers, read_parts, read_scored_answers
from learntrail.plans.scoring import last_step_probability
from learntrail.session import materialize, resolve_output_folder
from learntrail.sources.store import publish, read_published, write_report
from learntrail.sources.tables import read_table

# Default train/test cutoff: fit on rows scored before this timestamp and predict the rest.
CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)


def masked_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training loss per network and epoch, with padding masked out."""
    return metrics.masked_log_loss(
        read_table(spark, data_dir, "logit_dumps"),
        ["model_name", "epoch_no"],
        ["row_id"],
    )


def epoch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC per network and epoch. Ranks by logit, since extreme logits saturate to tied probabilities."""
    labels = read_answers(spark, data_dir).select("row_id", F.col(LABEL).alias("label"))
    scored = last_step_probability(spark, data_dir).join(labels, "row_id")
    return metrics.roc_auc(scored, ["model_name", "epoch_no"], "logit")


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and log loss for each served model."""
    loss = log_loss_from_probability(F.col("probability"), F.col("label"))
    totals = metrics.roc_auc(
        read_scored_answers(spark, data_dir), ["model_name"], log_loss=loss
    )
    return totals.withColumn("log_loss", F.col("log_loss") / F.col("answers"))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC by exam part, by history length and by user."""
    scores = read_table(spark, data_dir, "served_scores")
    return metrics.auc_by_segment(
        scores, read_answers(spark, data_dir), read_parts(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of each model pair on the answers both scored, with the standard error of the difference."""
    return metrics.compare_models(read_scored_answers(spark, data_dir))


def calibration_table(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Compare predicted and observed accuracy per model and probability band, with a ROC point per band."""
    return metrics.calibration_table(
        read_scored_answers(spark, data_dir), ["model_name"], bands
    )


def approx_model_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``score_histograms`` per model and month, and approximate monthly and overall AUC from them alone."""
    scored = read_scored_answers(spark, data_dir).withColumn(
        "month", utc_month("scored_at")
    )
    histograms = metrics.build_score_histograms(scored, ["model_name", "month"])
    published = publish(
        histograms, f"{resolve_output_folder(spark, output_dir)}/score_histograms"
    )
    period_histograms = published.withColumn(
        "period", F.explode(F.array("month", F.lit("all")))
    )
    return metrics.auc_from_histograms(period_histograms, ["model_name", "period"])


def auc_bootstrap_error(
    spark: SparkSession, data_dir: str, *, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute each model's AUC and its standard error from a user-level cluster bootstrap."""
    return bootstrap_auc(read_scored_answers(spark, data_dir), resamples, seed)


def score_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a monotonic calibration map per model, publish it as ``calibration`` and apply it to the model's scores."""
    scored = materialize(
        read_scored_answers(spark, data_dir).select(
            "model_name", "row_id", "probability", "label"
        )
    )
    calibration = publish(
        fit_calibration(scored),
        f"{resolve_output_folder(spark, output_dir)}/calibration",
    )
    return apply_calibration(scored, calibration)


def calibrate_later_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime | str = CUTOFF,
    calibration_dir: str | None = None,
) -> DataFrame:
    """Calibrate every score at or after ``cutoff``, labeled or not, with its model's saved calibration map.

    Uses the maps in ``calibration_dir``. If it is omitted, the maps are first fitted on the pre-cutoff scores and
    published as ``earlier_calibration``. A cutoff without a time zone is interpreted as UTC.
    """
    scores = read_table(spark, data_dir, "served_scores").dropDuplicates(
        ["row_id", "model_name"]
    )
    labels = read_answers(spark, data_dir).select("row_id", F.col(LABEL).alias("label"))
    scores = materialize(scores.join(labels, "row_id", "left"))
    is_train = F.col("scored_at") < _timestamp_literal(cutoff)
    if calibration_dir is None:
        calibration_dir = (
            f"{resolve_output_folder(spark, output_dir)}/earlier_calibration"
        )
        publish(fit_calibration(scores.filter(is_train).dropna()), calibration_dir)
    test_scores = scores.filter(~is_train).select(
        "model_name", "row_id", "probability", "label"
    )
    return apply_calibration(test_scores, read_published(spark, calibration_dir))


def blend_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime | str = CUTOFF,
) -> DataFrame:
    """Fit a blend of the models on the answers scored before ``cutoff``, and predict all later answers.

    Writes the weights and convergence status to ``blend``. Publishes ``blend_comparison``, which compares each model's
    AUC with the blend's on the later answers that model scored. A cutoff without a time zone is interpreted as UTC.
    """
    folder = resolve_output_folder(spark, output_dir)
    answers = materialize(group_scores_by_answer(read_scored_answers(spark, data_dir)))
    is_train = F.col("first_scored") < _timestamp_literal(cutoff)
    blend = BlendModel.fit(answers.filter(is_train))
    write_report(spark, f"{folder}/blend", asdict(blend))
    predictions = blend.predict(answers.filter(~is_train))

    score_columns = {"model_auc": F.col("own"), "blend_auc": F.col("probability")}
    by_model = predictions.select(
        "label", "probability", F.explode("scores").alias("model_name", "own")
    )
    stacked_scores = by_model.select(
        "model_name", "label", stack_columns(score_columns, "figure", "probability")
    )
    aucs = metrics.roc_auc(stacked_scores, ["model_name", "figure"]).groupBy(
        "model_name", "answers"
    )
    publish(
        aucs.pivot("figure", list(score_columns)).max("auc"),
        f"{folder}/blend_comparison",
    )
    return predictions.select("row_id", "label", "n_models", "probability")


def _timestamp_literal(timestamp: datetime | str) -> Column:
    parsed = datetime.fromisoformat(str(timestamp))
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))

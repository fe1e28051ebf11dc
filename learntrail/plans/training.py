"""Jobs that train answer correctness models and evaluate them on the holdout set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.models.correctness import (
    add_features,
    fit_correctness_models,
    fit_interpretable_model,
)
from learntrail.models.factors import FactorModel, fit_latent_factors
from learntrail.models.runs import (
    LOGISTIC,
    RunSettings,
    SavedRun,
    backtest,
    evaluate_holdout,
    load_run,
    save_run,
)
from learntrail.operators.answers import LABEL
from learntrail.operators.history import WINDOW_SIZE
from learntrail.operators.holdout import (
    DEFAULT_SEED,
    DEFAULT_SPLIT,
    VALID,
    SplitSettings,
    SplitSource,
    open_split,
)
from learntrail.operators.metrics import roc_auc
from learntrail.operators.updates import build_incremental_histories
from learntrail.plans.inputs import read_answers, read_parts
from learntrail.session import materialize, resolve_output_folder
from learntrail.sources.store import publish, write_report
from learntrail.sources.tables import read_table

CANDIDATE_WINDOW_SIZES = (10, 25, 50, 100)
DEFAULT_RUN_SETTINGS = {
    "name": LOGISTIC,
    "model": LOGISTIC,
    "seed": DEFAULT_SEED,
    "window_size": WINDOW_SIZE,
}


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Mapping | None = None,
) -> DataFrame:
    """Split the log by time, train a model, score the holdout set, report the AUC and save the model.

    ``settings`` holds :class:`RunSettings` fields and defaults to a logistic regression. Returns the holdout scores.
    """
    run = _run_holdout_evaluation(
        spark,
        data_dir,
        output_dir,
        DEFAULT_RUN_SETTINGS if settings is None else settings,
    )
    return run.scores().drop("is_epoch_valid")


def backtest_over_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    fold_size: int | None = None,
    folds: int = 5,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Run a walk-forward backtest and publish ``backtest_scores``.

    Each fold is scored by a model trained on the data before it. Reports the row counts and AUC of each fold, and the
    mean and standard deviation of the AUCs.
    """
    folder = resolve_output_folder(spark, output_dir)
    input_dfs = read_answers(spark, data_dir), read_parts(spark, data_dir)
    scores, train_counts = backtest(
        *input_dfs, SplitSettings(seed, fold_size), folds, window_size
    )
    published_df = publish(scores, f"{folder}/backtest_scores")
    metrics = [
        {"fold": n, "train_rows": rows, "scored_rows": 0, "auc": None}
        for n, rows in enumerate(train_counts, 1)
    ]
    for row in roc_auc(published_df, ["fold"]).collect():
        metrics[row.fold - 1] |= {"scored_rows": row.answers, "auc": row.auc}
    aucs = [fold["auc"] for fold in metrics if fold["auc"] is not None]
    mean, stddev = (fmean(aucs), pstdev(aucs)) if aucs else (None, None)
    write_report(
        spark,
        f"{folder}/backtest_report",
        {"folds": metrics, "mean_auc": mean, "auc_spread": stddev},
    )
    return published_df


def score_new_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_dir: str | None = None,
) -> DataFrame:
    """Score the feed's new answers with a saved model, publish ``new_answer_scores`` and report the AUC.

    This shows whether a model still performs well on answers that arrived after training. Uses the run saved in
    ``run_dir``; if none is given, a logistic regression is trained on the log first.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = (
        load_run(spark, run_dir)
        if run_dir
        else _run_holdout_evaluation(spark, data_dir, folder, DEFAULT_RUN_SETTINGS)
    )
    log, feed = (
        read_table(spark, data_dir, name)
        for name in ("interactions", "interaction_feed")
    )
    histories = build_incremental_histories(
        log, feed, run.report["settings"]["window_size"]
    )
    scores = publish(
        run.model().predict(histories, F.col("is_target")),
        f"{folder}/new_answer_scores",
    )
    metrics = roc_auc(scores).first().asDict() | {
        "holdout_auc": run.report["valid_auc"],
        "run": run.path,
    }
    write_report(spark, f"{folder}/new_answer_report", metrics)
    return scores


def history_length_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_sizes: Sequence[int] = CANDIDATE_WINDOW_SIZES,
    split: SplitSource = DEFAULT_SPLIT,
) -> DataFrame:
    """Train a logistic model for each window size on the same split, and compare them by validation AUC.

    Writes each candidate's scores to ``candidates/window_<size>`` and saves the best model as the run ``chosen_model``.
    """
    folder = resolve_output_folder(spark, output_dir)
    answers = read_answers(spark, data_dir)
    sizes = sorted(set(window_sizes))
    holdout = open_split(answers, split)
    models = dict(
        zip(
            sizes,
            fit_correctness_models(
                holdout.training(answers), read_parts(spark, data_dir), sizes
            ),
        )
    )
    histories = models[sizes[0]].ease.attach(
        holdout.validation_histories(answers, max(sizes)), is_training=False
    )
    valid_df = materialize(
        add_features(histories, sizes).filter(F.col("split") == VALID)
    )
    candidate_scores = [
        publish(model.score(valid_df), f"{folder}/candidates/window_{size}").withColumn(
            "window_size", F.lit(size)
        )
        for size, model in models.items()
    ]
    auc_rows = roc_auc(
        reduce(DataFrame.unionByName, candidate_scores), ["window_size"]
    ).collect()
    auc_by_size = dict.fromkeys(sizes) | {row.window_size: row.auc for row in auc_rows}
    best_size = max(sizes, key=lambda size: (auc_by_size[size] or 0.0, -size))
    split_args = (
        asdict(split)
        if isinstance(split, SplitSettings)
        else {"seed": holdout.seed, "split_dir": split}
    )
    settings = RunSettings(
        "chosen_model", LOGISTIC, window_size=best_size, **split_args
    )
    report = {"settings": asdict(settings), "answers": holdout.count(answers)}
    save_run(
        models[best_size],
        models[best_size].score(valid_df, ["is_epoch_valid"]),
        f"{folder}/{settings.name}",
        report,
    )

    valid_count = auc_rows[0].answers if auc_rows else 0
    comparison = {
        "window_size": pa.array(sizes, pa.int32()),
        "train_rows": [report["answers"] - valid_count] * len(sizes),
        "valid_rows": [valid_count] * len(sizes),
        "auc": pa.array(auc_by_size.values(), pa.float64()),
        "chosen": [size == best_size for size in sizes],
    }
    return spark.createDataFrame(pa.table(comparison))


def latent_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: int = 3,
    split: SplitSource = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit a latent factor model, publish ``user_vectors`` and ``question_vectors``, and score the holdout set."""
    folder = resolve_output_folder(spark, output_dir)
    answers = read_answers(spark, data_dir)
    holdout = open_split(answers, split)
    fit, convergence = fit_latent_factors(
        holdout.training(answers), factors, seed=holdout.seed
    )
    model = FactorModel(
        publish(fit.users, f"{folder}/user_vectors"),
        publish(fit.questions, f"{folder}/question_vectors"),
    )
    valid_df = holdout.validation(answers).select(
        "row_id", "user_id", "content_id", F.col(LABEL).alias("label")
    )
    scores = publish(model.predict(valid_df), f"{folder}/factor_scores")
    write_report(
        spark, f"{folder}/factor_report", roc_auc(scores).first().asDict() | convergence
    )
    return scores


def correctness_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the correctness odds ratios of the question, recent result and timing features, and report convergence."""
    fit = fit_interpretable_model(
        read_answers(spark, data_dir), read_table(spark, data_dir, "question_weights")
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/coefficients_report",
        asdict(fit),
    )
    weights_df = spark.createDataFrame(
        pa.table({"feature": list(fit.weights), "weight": list(fit.weights.values())})
    )
    return weights_df.select("feature", F.exp("weight").alias("odds_ratio"))


def _run_holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Mapping
) -> SavedRun:
    run_settings = RunSettings.from_mapping(settings)
    folder = resolve_output_folder(spark, output_dir)
    return evaluate_holdout(
        read_answers(spark, data_dir), read_parts(spark, data_dir), folder, run_settings
    )

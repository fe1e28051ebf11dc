"""End-to-end runs: split the log, train a model, score the holdout, and save the model, scores and report."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.models.correctness import CorrectnessModel, fit_correctness_model
from learntrail.models.folds import predict_folds
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED
from learntrail.operators.holdout import (
    VALID,
    SplitSettings,
    SplitSource,
    VirtualClock,
    to_virtual_time,
    open_split,
)
from learntrail.operators.metrics import holdout_figures
from learntrail.session import materialize
from learntrail.sources.store import require_latest_version, new_version

logger = logging.getLogger(__name__)

LOGISTIC = "logistic"
MODEL_KINDS = (LOGISTIC,)
REQUIRED_SETTINGS = ("name", "model", "seed", "window_size")


@dataclass(frozen=True)
class RunSettings:
    """Run configuration. If set, ``split_dir`` points to a saved split that overrides the seed and both split sizes."""

    name: str
    model: str
    seed: int
    window_size: int
    valid_size: int | None = None
    epoch_valid_size: int | None = None
    split_dir: str | None = None

    def __post_init__(self):
        if self.model not in MODEL_KINDS:
            raise ValueError(
                f"unknown model {self.model!r}; choose from {', '.join(MODEL_KINDS)}"
            )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name):
            raise ValueError(
                f"the run name {self.name!r} cannot be used as a folder name"
            )
        if self.window_size < 1 or self.seed < 0:
            raise ValueError(
                "window_size must be positive, and seed must not be negative"
            )

    @classmethod
    def from_mapping(cls, settings: Mapping) -> RunSettings:
        """Build settings from a parsed config. Missing required keys and unknown keys raise instead of defaulting."""
        if missing := [
            name for name in REQUIRED_SETTINGS if settings.get(name) is None
        ]:
            raise ValueError(f"missing setting(s): {', '.join(missing)}")
        if unknown := sorted(set(settings) - {field.name for field in fields(cls)}):
            raise ValueError(f"unknown setting(s): {', '.join(unknown)}")
        return cls(**settings)

    @property
    def split(self) -> SplitSource:
        return self.split_dir or SplitSettings(
            self.seed, self.valid_size, self.epoch_valid_size
        )


@dataclass(frozen=True)
class SavedRun:
    """A completed run. ``report`` holds its settings, dataset sizes and AUCs."""

    spark: SparkSession
    path: str
    report: dict

    def scores(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/scores")

    def model(self) -> CorrectnessModel:
        return CorrectnessModel.load(self.spark, f"{self.path}/model")


def load_run(spark: SparkSession, run_dir: str) -> SavedRun:
    """Load the latest completed version of the run saved in ``run_dir``."""
    version = require_latest_version(spark, run_dir)
    return SavedRun(spark, version.path, version.manifest["report"])


def save_run(
    model: CorrectnessModel, predictions: DataFrame, run_dir: str, report: dict
) -> SavedRun:
    """Save the model and its holdout scores as one version, with ``report`` extended by row counts and AUCs."""
    spark = predictions.sparkSession
    with new_version(spark, run_dir) as version:
        model.save(spark, f"{version.path}/model")
        predictions.write.parquet(f"{version.path}/scores")
        scores = spark.read.schema(predictions.schema).parquet(f"{version.path}/scores")
        metrics = holdout_figures(scores)
        version.manifest["report"] = (
            report | metrics | {"train_rows": report["answers"] - metrics["valid_rows"]}
        )
        logger.info("%s: %s", run_dir, json.dumps(version.manifest["report"]))
    return load_run(spark, run_dir)


def evaluate_holdout(
    answers: DataFrame, questions: DataFrame, output_dir: str, settings: RunSettings
) -> SavedRun:
    """Train a model, score the holdout, and save the run to ``<output_dir>/<run name>``."""
    holdout = open_split(answers, settings.split)
    model = fit_correctness_model(
        holdout.training(answers), questions, settings.window_size
    )
    histories = holdout.validation_histories(answers, settings.window_size)
    scores = model.predict(histories, F.col("split") == VALID, ["is_epoch_valid"])
    report = {"settings": asdict(settings), "answers": holdout.count(answers)}
    return save_run(model, scores, f"{output_dir}/{settings.name}", report)


def backtest(
    answers: DataFrame,
    questions: DataFrame,
    split: SplitSettings,
    num_folds: int,
    window_size: int,
) -> tuple[DataFrame, list[int]]:
    """Score each of the last ``num_folds`` periods of virtual time with a model trained on all earlier data.

    Each period is the size of the split's validation set, and fold 1 is the most recent. Returns the scores with their
    ``fold``, and the size of each fold's training set.
    """
    clock = VirtualClock(answers, split.seed)
    fold_size = split.sizes(clock.answers)[0]
    if num_folds < 1 or 0 < clock.answers <= num_folds * fold_size:
        raise ValueError(
            f"{clock.answers} answers do not allow {num_folds} folds of {fold_size}"
        )
    ranks = [fold * fold_size for fold in range(1, num_folds + 1)]
    time_by_rank = clock.latest_times(answers, set(ranks))
    cutoffs = [time_by_rank[rank] for rank in ranks]
    recent_user_starts = clock.starts(
        to_virtual_time("last_timestamp") > cutoffs[-1], max(ranks)
    )
    fold_cases = [
        F.when(to_virtual_time("timestamp") > cutoff, fold)
        for fold, cutoff in enumerate(cutoffs, start=1)
    ]
    columns = ["row_id", "user_id", "timestamp", "content_id", LABEL, PRIOR_ELAPSED]
    folds_df = recent_user_starts.attach(answers).select(
        *columns, F.coalesce(*fold_cases, F.lit(num_folds + 1)).alias("fold")
    )
    return predict_folds(
        folds_df if recent_user_starts.is_small else materialize(folds_df),
        questions,
        num_folds,
        window_size,
    )

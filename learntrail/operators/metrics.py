"""Exact ranking and loss metrics for answer-correctness predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.arrays import collect_sorted, stack_columns
from learntrail.functions.numeric import (
    int_div,
    floor_to_step,
    log_loss_from_logit,
    coalesce_zero,
)
from learntrail.operators.answers import LABEL, attach_question_part
from learntrail.operators.ordering import (
    BLOCK,
    Blocks,
    Frame,
    Running,
    build_user_blocks,
)
from learntrail.session import materialize

HISTORY_BUCKET_EDGES = (0, 1, 10, 100, 1000)
HISTOGRAM_BINS = 1024


def join_scores_to_answers(scores: DataFrame, answers: DataFrame) -> DataFrame:
    """Deduplicate served scores with a non-null probability and join them to their answers to add ``label``."""
    deduplicated = scores.filter(F.col("probability").isNotNull()).dropDuplicates(
        ["row_id", "model_name"]
    )
    return deduplicated.join(answers.withColumnRenamed(LABEL, "label"), "row_id")


def label_counts() -> list[Column]:
    """Return aggregates that count positive (``right``) and negative (``wrong``) labels."""
    return [
        F.count_if(F.col("label") == 1).alias("right"),
        F.count_if(F.col("label") == 0).alias("wrong"),
    ]


def roc_auc(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score_col: str = "probability",
    **sums: Column,
) -> DataFrame:
    """Compute ``answers``, ``correct`` and the exact ``auc`` per group.

    Tied scores count as half, and the AUC is null unless both classes are present. Each column in ``sums`` is summed
    per group in the same pass.
    """
    sum_aggs = [F.sum(value).alias(name) for name, value in sums.items()]
    return auc_from_counts(
        materialize(scored.groupBy(*keys, score_col).agg(*label_counts(), *sum_aggs)),
        keys,
        score_col,
    )


def auc_from_counts(
    counts: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Compute :func:`roc_auc` from ``right`` and ``wrong`` counts with one row per group and score.

    Other columns are summed. A range of consecutive scores is summarized by its counts and its ``margin``: concordant
    pairs minus discordant pairs. Adjacent ranges are mergeable, so aggregation runs within each block and then across
    blocks. An input row with a ``margin`` represents a pre-aggregated range that starts at its score.
    """
    if "margin" not in counts.columns:
        counts = counts.withColumn("margin", F.lit(0.0))
    sum_cols = [name for name in counts.columns if name not in (*keys, score_col)]
    n_pos = F.col("right").cast("double")
    n_neg = F.col("wrong").cast("double")

    def merge(
        ranges: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cross_margin = n_pos * coalesce_zero(
            F.sum("wrong").over(preceding)
        ) - n_neg * coalesce_zero(F.sum("right").over(preceding))
        ranges = ranges.withColumn("margin", F.col("margin") + cross_margin)
        return ranges.groupBy(*group_cols).agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in sum_cols]
        )

    blocks = Blocks(counts, keys, score_col)
    merged = (
        merge(merge(blocks.rows, blocks.partition, score_col), keys, BLOCK)
        if blocks.is_cut
        else merge(counts, keys, score_col)
    )
    return merged.select(
        *keys,
        (F.col("right") + F.col("wrong")).alias("answers"),
        F.col("right").alias("correct"),
        F.try_divide(n_pos * n_neg + F.col("margin"), 2 * n_pos * n_neg).alias("auc"),
        *[name for name in sum_cols if name not in ("right", "wrong", "margin")],
    )


def holdout_figures(scores: DataFrame) -> dict:
    """Return the row count and AUC of the full validation set and of its ``is_epoch_valid`` subset."""
    set_names = F.explode(
        F.array_compact(
            F.array(F.lit("valid"), F.when(F.col("is_epoch_valid"), "epoch"))
        )
    )
    metrics = {"valid_rows": 0, "valid_auc": None, "epoch_rows": 0, "epoch_auc": None}
    for row in roc_auc(scores.withColumn("set", set_names), ["set"]).collect():
        metrics |= {f"{row.set}_rows": row.answers, f"{row.set}_auc": row.auc}
    return metrics


def masked_log_loss(
    outputs: DataFrame, keys: Sequence[str], example_keys: Sequence[str]
) -> DataFrame:
    """Compute the log loss of ``logits`` against ``targets`` per group, where ``loss_mask`` is 1.

    Duplicate examples count once. ``loss`` is the mean over all sequence positions, as a training loop reports it;
    ``loss_per_answer`` excludes padding.
    """
    exploded = outputs.select(
        *keys,
        *example_keys,
        "logits",
        "targets",
        F.posexplode("loss_mask").alias("slot", "real"),
    )
    loss = F.when(
        F.col("real") == 1,
        log_loss_from_logit(
            F.get("logits", "slot").cast("double"), F.get("targets", "slot")
        ),
    )
    num_copies = F.count_if(F.col("slot") == 0)
    per_example = exploded.groupBy(*keys, *example_keys).agg(
        (coalesce_zero(F.sum(loss)) / num_copies).alias("cost"),
        int_div(F.sum("real"), num_copies).alias("real"),
        int_div(F.count("*"), num_copies).alias("slots"),
    )
    return per_example.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        F.sum("real").alias("real_slots"),
        (F.sum("cost") / F.sum("slots")).alias("loss"),
        F.try_divide(F.sum("cost"), F.sum("real")).alias("loss_per_answer"),
    )


def auc_by_segment(
    scores: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute each model's AUC by exam part, by history length bucket and by user."""
    with_prior_count = build_user_blocks(answers).scan(
        earlier=Running(F.sum, F.lit(1), Frame.BELOW)
    )
    scored = attach_question_part(
        join_scores_to_answers(scores, with_prior_count), questions
    )
    history_bucket = floor_to_step(F.col("earlier"), HISTORY_BUCKET_EDGES)
    segments = stack_columns(
        {
            "part": coalesce_zero("part"),
            "history": history_bucket,
            "user": F.col("user_id"),
        },
        "dimension",
        "segment",
    )
    segmented = scored.select("model_name", "probability", "label", segments)
    return roc_auc(segmented, ["model_name", "dimension", "segment"])


def compare_models(scored: DataFrame) -> DataFrame:
    """For each model pair, compute both AUCs on their common answers and the DeLong standard error of the difference."""
    pair_keys = ["model_a", "model_b"]
    scores_a = scored.select(
        "row_id",
        "label",
        F.col("model_name").alias("model_a"),
        F.col("probability").alias("a"),
    )
    scores_b = scored.select(
        "row_id",
        "label",
        F.col("model_name").alias("model_b"),
        F.col("probability").alias("b"),
    )
    paired = materialize(
        scores_a.join(scores_b, ["row_id", "label"]).filter(
            F.col("model_a") < F.col("model_b")
        )
    )
    is_positive = F.col("label") == 1

    def with_placement(df: DataFrame, score_col: str) -> DataFrame:
        """Add the DeLong placement value: the fraction of opposite-class rows that a row is ranked correctly against."""
        aggregates = {}
        for frame in (Frame.BELOW, Frame.ABOVE, Frame.ALL):
            aggregates[f"right_{frame.name.lower()}"] = Running(F.sum, "label", frame)
            aggregates[f"wrong_{frame.name.lower()}"] = Running(
                F.sum, 1 - F.col("label"), frame
            )
        margin = F.when(
            is_positive, F.expr("try_divide(wrong_below - wrong_above, wrong_all)")
        )
        margin = margin.otherwise(
            F.expr("try_divide(right_above - right_below, right_all)")
        )
        with_counts = Blocks(df, pair_keys, score_col, "row_id").scan(**aggregates)
        return with_counts.select(
            *df.columns, ((1 + margin) / 2).alias(f"placement_{score_col}")
        )

    def variance_term(in_class: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(in_class, F.col("placement_a") - F.col("placement_b"))),
            F.count_if(in_class),
        )

    placements = with_placement(materialize(with_placement(paired, "a")), "b")
    return placements.groupBy(*pair_keys).agg(
        F.count("*").alias("answers"),
        F.avg(F.when(is_positive, F.col("placement_a"))).alias("auc_a"),
        F.avg(F.when(is_positive, F.col("placement_b"))).alias("auc_b"),
        F.sqrt(variance_term(is_positive) + variance_term(~is_positive)).alias(
            "std_error"
        ),
    )


def probability_bin(num_bins: int) -> Column:
    return F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )


def calibration_table(
    scored: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed accuracy per probability bin, with the ROC point at each bin's lower edge."""
    bin_stats = scored.groupBy(*keys, probability_bin(num_bins).alias("band")).agg(
        F.count("*").alias("answers"),
        F.sum("label").alias("correct"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("accuracy"),
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("band"))

    def cumulative_fraction(count: Column) -> Column:
        return F.try_divide(
            F.sum(count).over(descending_window),
            F.sum(count).over(Window.partitionBy(*keys)),
        )

    return bin_stats.withColumns(
        {
            "true_positive_rate": cumulative_fraction(F.col("correct")),
            "false_positive_rate": cumulative_fraction(
                F.col("answers") - F.col("correct")
            ),
        }
    )


def build_score_histograms(
    scored: DataFrame, keys: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return one row per group with a mergeable ``histogram`` of label counts per non-empty bin."""
    counts = scored.groupBy(*keys, probability_bin(num_bins).alias("bin")).agg(
        *label_counts()
    )
    return counts.groupBy(*keys).agg(
        collect_sorted("bin", "right", "wrong").alias("histogram")
    )


def auc_from_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's histograms and compute the AUC. Scores in the same bin count as ties."""
    bins = histograms.select(*keys, F.inline("histogram"))
    counts = bins.groupBy(*keys, "bin").agg(
        F.sum("right").alias("right"), F.sum("wrong").alias("wrong")
    )
    return auc_from_counts(counts, keys, "bin")

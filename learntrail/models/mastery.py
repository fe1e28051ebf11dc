"""A two-state hidden Markov model (Bayesian knowledge tracing) of whether a user has mastered a skill.

A segment of consecutive answers acts on the state (unknown, known) as a 2x2 matrix, and segments combine by matrix
multiplication. Each block of a history is therefore reduced independently, and only the block matrices are sorted.

For fitting, a segment carries eight more matrices that weight each path by how often it uses one of the four
transitions or four emissions. They combine by the product rule and give the expected counts without a backward pass.
Segment arrays have the axes (matrix, source state, target state, segment).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.arrays import collect_sorted
from learntrail.functions.numeric import int_div
from learntrail.operators.answers import (
    LABEL,
    build_question_part_lookup,
    explode_question_tags,
)
from learntrail.operators.batches import (
    to_list_array,
    to_matrix,
    run_start_mask,
    runs,
    to_vector,
)
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import BLOCK, build_user_blocks
from learntrail.session import checkpoint

# Number of labels bit-packed per row, after a leading sentinel 1 bit. The bit pattern indexes a precomputed table.
PACK_SIZE = 8


class KnowledgeTracingParameters(NamedTuple):
    """Probabilities of initial mastery, of learning and forgetting between answers, and of guessing and slipping."""

    p_start: float = 0.3
    p_learn: float = 0.05
    p_forget: float = 0.01
    p_guess: float = 0.25
    p_slip: float = 0.1

    def transitions(self) -> np.ndarray:
        """Return the transition matrix, indexed by source state and target state."""
        return np.array(
            [[1 - self.p_learn, self.p_learn], [self.p_forget, 1 - self.p_forget]]
        )

    def emissions(self) -> np.ndarray:
        """Return the emission matrix, indexed by state and label."""
        return np.array(
            [[1 - self.p_guess, self.p_guess], [self.p_slip, 1 - self.p_slip]]
        )


DEFAULT_PARAMETERS = KnowledgeTracingParameters()


def compute_tag_mastery(
    answers: DataFrame,
    questions: DataFrame,
    parameters: KnowledgeTracingParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return ``attempts``, ``correct`` and the ``mastery`` probability after the last answer, per user and tag."""
    blocks = build_user_blocks(answers)
    key = ["user_id", BLOCK, "tag"]
    step_matrices = np.einsum(
        "ir,ij->ijr", parameters.emissions(), parameters.transitions()
    )[None]

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def extract_segments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            labels = to_vector(batch, LABEL)
            return step_matrices.take(labels, axis=-1), np.stack(
                [np.ones(len(labels), np.int64), labels]
            )

        for keys, products, sums in _ordered_products(batches, key, extract_segments):
            yield pa.record_batch(
                [*keys, *sums, _segments_to_column(products)],
                [*key, "attempts", "correct", "effect"],
            )

    def update_mastery(p_known: Column, block: Column) -> Column:
        matrix = block["effect"]
        unknown_after, known_after = (
            (1 - p_known) * matrix[state] + p_known * matrix[2 + state]
            for state in (0, 1)
        )
        return known_after / (unknown_after + known_after)

    schema = f"user_id long, {BLOCK} long, tag long, attempts long, correct long, effect array<double>"
    block_matrices = (
        Lookup(explode_question_tags(questions), ["content_id"])
        .attach_shuffled(blocks.rows, blocks.spread, "inner")
        .sortWithinPartitions(F.xxhash64(*key), *key, *blocks.sort_columns)
        .select(*key, LABEL)
        .mapInArrow(reduce_blocks, schema)
    )
    return block_matrices.groupBy("user_id", F.col("tag").cast("int").alias("tag")).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("correct").alias("correct"),
        F.aggregate(
            collect_sorted(BLOCK, "effect"), F.lit(parameters.p_start), update_mastery
        ).alias("mastery"),
    )


class PartSequences:
    """Label sequences per user and exam part, bit-packed once and reused across Baum-Welch iterations.

    A parameter table has one row per ``part``, with its ``sequences`` and ``answers`` counts and the fields of
    :class:`KnowledgeTracingParameters`.
    """

    _KEY = ("part", "user_id", BLOCK)

    def __init__(self, answers: DataFrame, questions: DataFrame):
        blocks = build_user_blocks(answers)
        self._has_cut_users = blocks.is_cut
        index = (
            F.row_number().over(
                Window.partitionBy("user_id", BLOCK, "part").orderBy(
                    *blocks.sort_columns
                )
            )
            - 1
        )
        pattern = F.expr(
            f"shiftleft(1, int(count(*))) + sum(shiftleft({LABEL}, index % {PACK_SIZE}))"
        )
        self._packed = checkpoint(
            build_question_part_lookup(questions)
            .attach_shuffled(blocks.rows, blocks.spread, "inner")
            .withColumn("index", index)
            .groupBy(*self._KEY, int_div(F.col("index"), PACK_SIZE).alias("pack"))
            .agg(pattern.alias("pattern"), F.count("*").alias("answers"))
            .groupBy(*self._KEY)
            .agg(
                collect_sorted("pack", "pattern")["pattern"].alias("patterns"),
                F.sum("answers").alias("answers"),
            )
        )
        size_aggs = [
            F.count_distinct("user_id").alias("sequences"),
            F.sum("answers").alias("answers"),
        ]
        self._sizes = checkpoint(self._packed.groupBy("part").agg(*size_aggs))
        self._parts = self._sizes.count()

    def starting_from(self, parameters: KnowledgeTracingParameters) -> DataFrame:
        return self._sizes.withColumns(
            {name: F.lit(value) for name, value in parameters._asdict().items()}
        )

    def reestimate(self, parameters_df: DataFrame) -> DataFrame:
        """Run one Baum-Welch iteration for every part."""
        parameter_lookup = Lookup(
            parameters_df.select("part", *KnowledgeTracingParameters._fields),
            ["part"],
            self._parts,
        )
        patterns = (
            parameter_lookup.attach(self._packed, "inner", spread_by="user_id")
            .sortWithinPartitions("part")
            .select(
                *self._KEY,
                *KnowledgeTracingParameters._fields,
                F.posexplode("patterns").alias("pack", "pattern"),
            )
        )
        schema = f"part long, user_id long, {BLOCK} long, figures array<double>"
        counts = patterns.mapInArrow(
            partial(_compute_partition_counts, key=self._KEY), schema
        )
        if self._has_cut_users:
            counts = parameter_lookup.attach(
                checkpoint(counts), "inner", spread_by=BLOCK
            ).groupBy("part", "user_id")
            counts = counts.applyInArrow(
                _merge_blocks, "part long, figures array<double>"
            )
        sums = F.array(*[F.sum(F.col("figures")[index]) for index in range(10)])
        totals = counts.groupBy(F.col("part").cast("int").alias("part")).agg(
            sums.alias("counts")
        )
        return (
            parameters_df.join(totals, "part")
            .withColumns(_m_step(F.col("counts")))
            .drop("counts")
        )


def _multiply_segments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply segments pairwise. Only ratios matter, so the products are normalized to avoid underflow."""
    product = np.einsum("ijn,mjkn->mikn", left[0], right)
    product[1:] += np.einsum("mijn,jkn->mikn", left[1:], right[0])
    return product / np.maximum(product[0].sum(axis=(0, 1)), np.finfo(float).tiny)


def _segments_to_column(segments: np.ndarray) -> pa.ListArray:
    return to_list_array(np.moveaxis(segments, -1, 0))


def _ordered_products(
    batches: Iterator[pa.RecordBatch],
    key: Sequence[str],
    extract_segments: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the key, the segment product and the summed counts for each run of equal ``key`` in sorted rows.

    Adjacent segments are multiplied in a tree reduction. Each batch's last run is buffered, as it may span batches.
    """
    pending = None
    for batch in batches:
        incoming = (
            np.stack([to_vector(batch, name) for name in key], dtype=np.int64),
            *extract_segments(batch),
        )
        keys, segments, counts = (
            incoming
            if pending is None
            else (np.concatenate(pair, -1) for pair in zip(pending, incoming))
        )
        is_run_start = run_start_mask(*keys)
        starts = np.flatnonzero(is_run_start)
        run_offset = np.arange(len(is_run_start)) - starts[np.cumsum(is_run_start) - 1]
        for level in range(int(run_offset.max()).bit_length()):
            right = np.flatnonzero(run_offset & ((2 << level) - 1) == 1 << level)
            left = right - (1 << level)
            segments[..., left] = _multiply_segments(
                segments.take(left, axis=-1), segments.take(right, axis=-1)
            )
        reduced = (
            keys[:, starts],
            segments[..., starts],
            np.add.reduceat(counts, starts, axis=-1),
        )
        pending = tuple(values[..., -1:] for values in reduced)
        if len(starts) > 1:
            yield tuple(values[..., :-1] for values in reduced)
    if pending is not None:
        yield pending


def _step_with_counts(
    step: np.ndarray, event_cells: Mapping[int, tuple[int, int]]
) -> np.ndarray:
    """Build a single-step segment. ``event_cells`` maps each counted event to its cell in the ``step`` matrix."""
    segment = np.zeros((9, 2, 2))
    segment[0] = step
    for event, cell in event_cells.items():
        segment[1 + event][cell] = step[cell]
    return segment[..., None]


def _transition_segment(parameters: KnowledgeTracingParameters) -> np.ndarray:
    return _step_with_counts(
        parameters.transitions(), dict(enumerate(np.ndindex(2, 2)))
    )


def _build_pattern_table(parameters: KnowledgeTracingParameters) -> np.ndarray:
    """Precompute the segment of every bit pattern: first at the start of a block, then preceded by a transition."""
    transition = _transition_segment(parameters)
    emissions = [
        _step_with_counts(
            np.diag(probabilities), {4 + label: (0, 0), 6 + label: (1, 1)}
        )
        for label, probabilities in enumerate(parameters.emissions().T)
    ]
    by_length = [np.zeros((9, 2, 2, 2)), np.concatenate(emissions, -1)]
    for _ in range(PACK_SIZE - 1):
        by_length.append(
            np.concatenate(
                [
                    _multiply_segments(
                        by_length[-1], _multiply_segments(transition, emission)
                    )
                    for emission in emissions
                ],
                -1,
            )
        )
    initial_segments = np.concatenate(by_length, -1)
    return np.concatenate(
        [initial_segments, _multiply_segments(transition, initial_segments)], -1
    )


def _expected_counts(
    sequences: np.ndarray, parameters: KnowledgeTracingParameters
) -> np.ndarray:
    """Sum the expected counts of the two initial states, four transitions and four emissions over full sequences."""
    by_initial_state = np.einsum(
        "i,mijn->min", [1 - parameters.p_start, parameters.p_start], sequences
    )
    return (
        np.concatenate([by_initial_state[0], by_initial_state[1:].sum(axis=1)])
        / by_initial_state[0].sum(axis=0)
    ).sum(axis=-1)


def _parameters_from_row(
    batch: pa.RecordBatch | pa.Table, row_index: int
) -> KnowledgeTracingParameters:
    return KnowledgeTracingParameters(
        *[batch[name][row_index].as_py() for name in KnowledgeTracingParameters._fields]
    )


def _compute_partition_counts(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a segment per block for users split across blocks, and all others' expected counts with a null user."""
    get_pattern_table = lru_cache(maxsize=1)(_build_pattern_table)
    column_names = ["part", "user_id", BLOCK, "figures"]
    totals = {}
    parameters_by_part = {}

    def extract_segments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        parts = to_vector(batch, "part")
        table_indices = to_vector(batch, "pattern") + (to_vector(batch, "pack") > 0) * (
            2 << PACK_SIZE
        )
        parameters_by_part.update(
            {
                parts[run.start]: _parameters_from_row(batch, run.start)
                for run in runs(parts)
            }
        )
        segments = [
            get_pattern_table(parameters_by_part[parts[run.start]]).take(
                table_indices[run], axis=-1
            )
            for run in runs(parts)
        ]
        return np.concatenate(segments, -1), np.ones(len(batch))

    for keys, products, _ in _ordered_products(batches, key, extract_segments):
        parts, is_split = keys[0], keys[-1] > 0
        yield pa.record_batch(
            [*keys[:, is_split], _segments_to_column(products[..., is_split])],
            column_names,
        )
        for part in np.unique(parts[~is_split]).tolist():
            totals[part] = totals.get(part, 0) + _expected_counts(
                products[..., ~is_split & (parts == part)], parameters_by_part[part]
            )
    for part, counts in totals.items():
        yield pa.record_batch(
            [[part], *[pa.nulls(1, pa.int64())] * 2, to_list_array(counts[None])],
            column_names,
        )


def _merge_blocks(blocks: pa.Table) -> pa.Table:
    parameters = _parameters_from_row(blocks, 0)
    block_stats = to_matrix(blocks.sort_by(BLOCK), "figures")
    if blocks["user_id"].null_count:
        counts = block_stats.sum(axis=0)
    else:
        transition = _transition_segment(parameters)
        sequence = reduce(
            lambda left, right: _multiply_segments(
                _multiply_segments(left, transition), right
            ),
            block_stats.reshape(-1, 9, 2, 2, 1),
        )
        counts = _expected_counts(sequence, parameters)
    return pa.table(
        {"part": blocks["part"][:1], "figures": to_list_array(counts[None])}
    )


def _m_step(counts: Column) -> dict[str, Column]:
    """Re-estimate each parameter as one outcome's share of a pair of counts, keeping its value if both are 0."""
    outcomes = KnowledgeTracingParameters(
        p_start=1, p_learn=1, p_forget=0, p_guess=1, p_slip=0
    )
    return {
        name: F.coalesce(
            F.try_divide(
                counts[2 * pair + outcome], counts[2 * pair] + counts[2 * pair + 1]
            ),
            name,
        )
        for pair, (name, outcome) in enumerate(outcomes._asdict().items())
    }

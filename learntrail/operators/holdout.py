"""A time-based holdout for logs whose timestamps are relative to each user's first event.

Each user's history is shifted by a reproducible random offset so that it ends no later than the longest history. The
latest answers on this shared virtual clock are held out, which yields both returning and new users, as in production.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.history import WINDOW_SIZE, select_recent_with_lookback
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import POSITION, build_user_blocks
from learntrail.operators.quantiles import values_at_ranks
from learntrail.operators.sketches import (
    group_by_partition_bucket,
    merge_quantile_sketches,
)
from learntrail.session import checkpoint, materialize
from learntrail.sources.store import require_latest_version, publish, read_version

TRAIN = "train"
VALID = "valid"

# Default run settings: the seed, and the maximum sizes of the validation and per-epoch validation sets.
DEFAULT_SEED = 1029
MAX_VALID_SIZE = 2_500_000
MAX_EPOCH_VALID_SIZE = 1_000_000
# At this sketch size, approximate cutoffs have a normalized rank error below 1/20,000 with 99% confidence.
CUT_SKETCH_SIZE = 65_535


@dataclass(frozen=True)
class SplitSettings:
    """Split configuration. Sizes default to 10% (validation) and 4% (per-epoch) of the answers, up to the maxima."""

    seed: int = DEFAULT_SEED
    valid_size: int | None = None
    epoch_valid_size: int | None = None

    def sizes(self, answers: int) -> tuple[int, int]:
        """Return the target sizes of the validation and per-epoch sets for the given answer count."""
        valid_size = self.valid_size
        epoch_size = self.epoch_valid_size
        if valid_size is None:
            valid_size = min(MAX_VALID_SIZE, answers // 10)
            if epoch_size is None:
                return valid_size, min(MAX_EPOCH_VALID_SIZE, answers // 25)
        if epoch_size is None:
            epoch_size = max(valid_size * 2 // 5, 1)
        if not 0 < epoch_size <= valid_size < answers:
            raise ValueError(
                f"need 0 < epoch_valid_size <= valid_size < answers, got {epoch_size}, {valid_size} and {answers}"
            )
        return valid_size, epoch_size


DEFAULT_SPLIT = SplitSettings()
# The settings for a new split, or the path to a saved one.
SplitSource = SplitSettings | str


def user_uniform_hash(seed: int) -> Column:
    """Hash each user to a uniform value in [0, 1) that is deterministic across partitioning and retries."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32


class VirtualClock:
    """Maps each user's relative timestamps onto a shared timeline.

    ``random_draws``, a table of ``user_id`` and ``u`` in [0, 1), overrides the seeded value for the users it contains.

    Attributes:
        spans: one row per user with ``answers``, ``first_timestamp``, ``last_timestamp``, ``global_last`` and
            ``virtual_start``.
    """

    def __init__(
        self,
        answers: DataFrame,
        seed: int = DEFAULT_SEED,
        random_draws: DataFrame | None = None,
    ):
        spans = answers.groupBy("user_id").agg(
            F.count("*").alias("answers"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        offset_fraction = user_uniform_hash(seed)
        if random_draws is not None:
            spans = spans.join(random_draws.select("user_id", "u"), "user_id", "left")
            offset_fraction = F.coalesce("u", offset_fraction)
        spans = checkpoint(spans.withColumn("u", offset_fraction))
        totals = spans.agg(
            F.count("*"),
            coalesce_zero(F.sum("answers")),
            coalesce_zero(F.max("last_timestamp")),
        )
        self.users, self.answers, self.end = totals.first()
        end = F.lit(self.end).cast("long")
        clock_cols = {
            "global_last": end,
            "virtual_start": F.col("u") * (end - F.col("last_timestamp")),
        }
        self.spans = spans.withColumns(clock_cols).drop("u")

    def starts(
        self, condition: Column | None = None, max_users: int | None = None
    ) -> Lookup:
        """Return a ``virtual_start`` lookup for all users, or for those whose span matches ``condition``."""
        spans = self.spans if condition is None else self.spans.filter(condition)
        return Lookup(
            spans.select("user_id", "virtual_start"),
            ["user_id"],
            min(self.users, max_users or self.users),
        )

    def virtual_time(self, answers: DataFrame, reused: bool = False) -> DataFrame:
        """Add ``virtual_time``. If ``reused`` is set and the join needs a shuffle, materialize the result."""
        starts = self.starts()
        timed_answers = _with_virtual_time(starts.attach(answers))
        return (
            materialize(timed_answers)
            if reused and not starts.is_small
            else timed_answers
        )

    def latest_times(self, answers: DataFrame, ranks: set[int]) -> dict[int, float]:
        """Return the virtual times at the given 0-based ranks, in descending time order."""

        def get_times_at_ranks(
            times: DataFrame, target_ranks: set[int], lower_bound: float
        ) -> dict[int, float]:
            negated_times = times.select((-F.col("time")).alias("age"))
            rank_values = values_at_ranks(
                negated_times, {"age": target_ranks}, {"age": (-self.end, -lower_bound)}
            )
            return {rank: 0.0 - rank_values["age", rank] for rank in target_ranks}

        if not self.answers:
            return dict.fromkeys(ranks, 0.0)
        time = to_virtual_time("timestamp").alias("time")
        end_time = to_virtual_time("last_timestamp")
        max_rank = max(ranks)
        if self.users <= max_rank:
            return get_times_at_ranks(
                self.starts().attach(answers).select(time), ranks, 0.0
            )
        # Each user's end time is an answer time, so the k-th latest end time is a lower bound on the k-th latest answer.
        lower_bound = get_times_at_ranks(
            self.spans.select(end_time.alias("time")), {max_rank}, 0.0
        )[max_rank]
        candidates = (
            self.starts(end_time >= lower_bound).attach(answers, "inner").select(time)
        )
        return get_times_at_ranks(
            materialize(candidates.filter(F.col("time") >= lower_bound)),
            ranks,
            lower_bound,
        )


def to_virtual_time(timestamp_col: str) -> Column:
    """Convert a timestamp column to virtual time. Requires a ``virtual_start`` column."""
    return F.col(timestamp_col) + F.col("virtual_start")


class Split(ABC):
    """Base class for train/validation splits defined by two cutoffs on the virtual clock."""

    seed: int
    valid_after: float | None
    epoch_before: float | None

    def is_valid(self, virtual_time: Column) -> Column:
        return F.coalesce(virtual_time > self.valid_after, F.lit(False))

    def marks(self, virtual_time: Column) -> dict[str, Column]:
        """Return the expressions for the ``split`` and ``is_epoch_valid`` columns."""
        is_validation = self.is_valid(virtual_time)
        return {
            "split": F.when(is_validation, VALID).otherwise(TRAIN),
            "is_epoch_valid": F.coalesce(
                is_validation & (virtual_time < self.epoch_before), F.lit(False)
            ),
        }

    @abstractmethod
    def split(self, answers: DataFrame) -> DataFrame:
        """Return all answers with the split columns from :meth:`marks`."""

    @abstractmethod
    def of_held_out_users(self, answers: DataFrame) -> DataFrame:
        """Return the output of :meth:`split` for users with at least one validation answer."""

    def count(self, answers: DataFrame) -> int:
        return answers.count()

    def training(self, answers: DataFrame) -> DataFrame:
        return self.split(answers).filter(F.col("split") == TRAIN)

    def validation(self, answers: DataFrame) -> DataFrame:
        return self.split(answers).filter(F.col("split") == VALID)

    def validation_histories(
        self, answers: DataFrame, window_size: int = WINDOW_SIZE
    ) -> DataFrame:
        """Return validation answers and the training answers in their lookback windows, with the split columns.

        The result scales with the validation set rather than the log, so it is materialized for downstream steps.
        """
        return materialize(
            select_recent_with_lookback(
                self.of_held_out_users(answers), F.col("split") == VALID, window_size
            )
        )


class Holdout(Split):
    """A split with exact cutoffs computed from one log.

    The validation set is every answer strictly later than the ``valid_size + 1``-th latest, so simultaneous answers
    stay in the same split and the set may be smaller than requested. The per-epoch set is its earliest part.
    """

    def __init__(
        self,
        answers: DataFrame,
        settings: SplitSettings = DEFAULT_SPLIT,
        random_draws: DataFrame | None = None,
    ):
        self.seed = settings.seed
        self.clock = VirtualClock(answers, settings.seed, random_draws)
        self.valid_size, self.epoch_valid_size = settings.sizes(self.clock.answers)
        self._after_epoch = self.valid_size - self.epoch_valid_size
        ranks = {
            max(rank - offset, 0)
            for rank in (self.valid_size, self._after_epoch)
            for offset in (0, 1)
        }
        self._latest = self.clock.latest_times(answers, ranks)
        self.valid_after = self._latest[self.valid_size]
        self.epoch_before = self._latest[max(self._after_epoch - 1, 0)]
        # Each held-out user has at least one validation answer, so there are at most valid_size of them.
        self._held_out = self.clock.starts(
            self.is_valid(to_virtual_time("last_timestamp")), self.valid_size
        )

    def split(self, answers: DataFrame) -> DataFrame:
        return self._marked(answers, "left")

    def of_held_out_users(self, answers: DataFrame) -> DataFrame:
        return self._marked(answers, "inner")

    def count(self, answers: DataFrame) -> int:
        return self.clock.answers

    def save(self, path: str) -> None:
        """Save each user's virtual start, the cutoffs and the settings for :class:`SavedSplit` to load."""
        publish(
            self.clock.spans.select("user_id", "virtual_start"),
            path,
            seed=self.seed,
            valid_size=self.valid_size,
            epoch_valid_size=self.epoch_valid_size,
            users=self.clock.users,
            end=self.clock.end,
            valid_after=self.valid_after if self.clock.answers else None,
            epoch_before=self.epoch_before if self.valid_size else None,
        )

    def assignments(self, answers: DataFrame) -> DataFrame:
        """Return each answer's ``virtual_time`` and split columns.

        Validation answers also get ``list_idx`` from :func:`with_validation_index`.
        """
        answers = answers.select("row_id", "user_id", "timestamp")
        time = F.col("virtual_time")
        valid_df = _with_virtual_time(self._held_out.attach(answers, "inner")).filter(
            self.is_valid(time)
        )
        train_df = self.clock.virtual_time(answers).filter(~self.is_valid(time))
        combined = with_validation_index(valid_df, self.valid_size).unionByName(
            train_df, allowMissingColumns=True
        )
        return combined.withColumns(self.marks(time)).select(
            "row_id", "user_id", time, *self.marks(time), "list_idx"
        )

    def describe(self, answers: DataFrame) -> DataFrame:
        """Return one row with the :meth:`thresholds`, set sizes, and counts of validation and validation-only users."""
        valid_from, epoch_until = (
            F.lit(cutoff).cast("double") for cutoff in self.thresholds()
        )
        return compute_split_sizes(self.of_held_out_users(answers), by=["user_id"]).agg(
            valid_from.alias("valid_from"),
            epoch_until.alias("epoch_until"),
            (self.clock.answers - coalesce_zero(F.sum("valid_rows"))).alias(
                "train_rows"
            ),
            coalesce_zero(F.sum("valid_rows")).alias("valid_rows"),
            coalesce_zero(F.sum("epoch_rows")).alias("epoch_rows"),
            F.count("*").alias("valid_users"),
            F.count_if(F.col("train_rows") == 0).alias("new_users"),
        )

    def thresholds(self) -> tuple[float | None, float | None]:
        """Return both cutoffs as linearly interpolated quantiles of the virtual times."""

        def interpolate(rank: int) -> float:
            low = self._latest[rank]
            high = self._latest[max(rank - 1, 0)]
            return low + (high - low) * rank / self.clock.answers

        return (
            (interpolate(self.valid_size), interpolate(self._after_epoch))
            if self.clock.answers
            else (None, None)
        )

    def _marked(self, answers: DataFrame, how: str) -> DataFrame:
        return (
            self._held_out.attach(answers, how)
            .withColumns(self.marks(to_virtual_time("timestamp")))
            .drop("virtual_start")
        )


class SavedSplit(Split):
    """A split written by :meth:`Holdout.save`. Its clock and cutoffs stay fixed even if the log has changed.

    Users missing from the saved split start at the end of the saved clock.
    """

    def __init__(self, spark: SparkSession, path: str):
        version = require_latest_version(spark, path)
        manifest = version.manifest
        self.seed = manifest["seed"]
        self.valid_after = manifest["valid_after"]
        self.epoch_before = manifest["epoch_before"]
        self._starts = Lookup(
            read_version(spark, version), ["user_id"], manifest["users"]
        )
        self._end = float(manifest["end"])

    def timed(self, answers: DataFrame) -> DataFrame:
        """Return all answers with ``virtual_time`` and the split columns from :meth:`marks`."""
        timed_answers = _with_virtual_time(
            self._starts.attach(answers).fillna({"virtual_start": self._end})
        )
        return timed_answers.withColumns(self.marks(F.col("virtual_time")))

    def split(self, answers: DataFrame) -> DataFrame:
        return self.timed(answers).drop("virtual_time")

    def of_held_out_users(self, answers: DataFrame) -> DataFrame:
        held_out_users = Lookup(
            checkpoint(self.validation(answers).select("user_id").distinct()),
            ["user_id"],
        )
        return self.split(materialize(held_out_users.attach(answers, "left_semi")))


def open_split(answers: DataFrame, source: SplitSource = DEFAULT_SPLIT) -> Split:
    """Compute a split of ``answers`` from settings, or load a saved split from a path."""
    return (
        Holdout(answers, source)
        if isinstance(source, SplitSettings)
        else SavedSplit(answers.sparkSession, source)
    )


def with_validation_index(
    valid_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Add ``list_idx``, the 1-based row number of each validation answer per user."""
    return (
        build_user_blocks(valid_df, max_rows)
        .numbered()
        .select(*valid_df.columns, (F.col(POSITION) + 1).alias("list_idx"))
    )


def compute_split_sizes(split_answers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``train_rows``, ``valid_rows`` and ``epoch_rows``, overall or per group."""
    return split_answers.groupBy(*by).agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"),
        F.count_if(F.col("split") == VALID).alias("valid_rows"),
        F.count_if("is_epoch_valid").alias("epoch_rows"),
    )


def estimate_split_cutoffs(
    answers: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Estimate both cutoffs from one quantile sketch, with the target and actual answer counts above each."""
    clock = VirtualClock(answers, settings.seed)
    valid_size, epoch_valid_size = settings.sizes(clock.answers)
    target_counts = {
        "valid_from": valid_size,
        "epoch_until": valid_size - epoch_valid_size,
    }
    timed_answers = clock.virtual_time(
        answers.select("row_id", "user_id", "timestamp"), reused=True
    )
    time = F.col("virtual_time")
    probabilities = [
        max(1 - (count + 0.5) / max(clock.answers, 1), 0.0)
        for count in target_counts.values()
    ]
    sketch = F.kll_sketch_agg_double(time, CUT_SKETCH_SIZE)
    partial_sketches = group_by_partition_bucket(timed_answers).agg(
        sketch.alias("sketch"), F.count(time).alias("n")
    )
    quantiles = partial_sketches.agg(
        merge_quantile_sketches(
            F.col("sketch"), F.col("n"), probabilities, CUT_SKETCH_SIZE
        )
    )
    thresholds = quantiles.first()[0] or [None, None]
    cutoffs = [
        F.struct(
            F.lit(name).alias("cut"),
            F.lit(count).cast("long").alias("wanted_above"),
            F.lit(threshold).cast("double").alias("threshold"),
            F.count_if(time > threshold).alias("rows_above"),
        )
        for (name, count), threshold in zip(target_counts.items(), thresholds)
    ]
    return timed_answers.agg(F.array(*cutoffs).alias("cuts")).select(F.inline("cuts"))


def _with_virtual_time(answers: DataFrame) -> DataFrame:
    return answers.withColumn("virtual_time", to_virtual_time("timestamp")).drop(
        "virtual_start"
    )

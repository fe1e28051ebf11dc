"""Exact and approximate column profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from learntrail.functions.arrays import literal_array, stack_columns
from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.quantiles import compute_exact_quantiles
from learntrail.operators.sketches import (
    group_by_partition_bucket,
    merge_quantile_sketches,
)
from learntrail.session import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls.

    ``df`` is never shuffled but is scanned several times, so materialize it first if it is expensive to compute.
    """
    aggregates = {
        "n": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "minimum": F.min,
        "maximum": F.max,
    }
    summary = checkpoint(
        _summarize_columns(_cast_to_double(df, columns), columns, aggregates)
    )
    column_stats = {
        row.column_name: (row.n, row.minimum, row.maximum) for row in summary.collect()
    }
    quartiles = compute_exact_quantiles(df, column_stats, list(QUARTILES.values()))
    quartile_array = F.get(
        literal_array([quartiles[name] for name in columns], ArrayType(DoubleType())),
        "_index",
    )
    quartile_cols = [
        quartile_array[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select(
        "column_name", "n", "mean", "stddev", "minimum", *quartile_cols, "maximum"
    )


def describe_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate distinct count and quantiles, in one scan."""
    probabilities = QUARTILES | {"p99": 0.99}

    def build_partial_agg(name: str) -> Column:
        return F.struct(
            F.count(name).alias("n"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
            distinct_sketch(F.col(name)).alias("distinct"),
            F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias("ranks"),
        ).alias(name)

    final_aggs = {
        "n": lambda partial: coalesce_zero(F.sum(partial["n"])),
        "minimum": lambda partial: F.min(partial["minimum"]),
        "maximum": lambda partial: F.max(partial["maximum"]),
        "n_distinct": lambda partial: F.hll_sketch_estimate(
            F.hll_union_agg(partial["distinct"])
        ),
        "_quantiles": lambda partial: merge_quantile_sketches(
            partial["ranks"],
            partial["n"],
            [*probabilities.values()],
            QUANTILE_SKETCH_SIZE,
        ),
    }
    quantile_cols = {
        name: F.col("_quantiles")[index] for index, name in enumerate(probabilities)
    }
    partials = group_by_partition_bucket(_cast_to_double(df, columns)).agg(
        *map(build_partial_agg, columns)
    )
    return (
        _summarize_columns(partials, columns, final_aggs)
        .withColumns(quantile_cols)
        .drop("_index", "_quantiles")
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, distinct count and mode (the smallest value on a tie), ignoring nulls."""
    counts = _value_counts(df, {name: F.col(name).cast("double") for name in columns})
    names_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    is_not_null = F.col("value").isNotNull()
    mode = F.min(F.when(is_not_null, F.struct((-F.col("n")).alias("rarity"), "value")))
    return (
        counts.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum(F.when(is_not_null, F.col("n")))).alias("n"),
            F.count("value").alias("n_distinct"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )


def count_values_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for each column, with values cast to string. Nulls appear as the string ``null``."""
    return _value_counts(
        df,
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit("null"))
            for name in columns
        },
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def estimate_distinct_learners(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count answers and estimate distinct users per question, per part and overall.

    Sketches are built once per question, then merged to roll up to the higher levels.
    """
    sketches = answers.groupBy(F.col("content_id").alias("question_id")).agg(
        F.count("*").alias("answers"), distinct_sketch(F.col("user_id")).alias("sketch")
    )
    rollup_levels = {
        "question": F.col("question_id"),
        "part": coalesce_zero("part"),
        "all": F.lit(0),
    }
    stacked = sketches.join(
        questions.select("question_id", "part"), "question_id", "left"
    ).select("answers", "sketch", stack_columns(rollup_levels, "level", "group_id"))
    learner_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return stacked.groupBy("level", "group_id").agg(
        F.sum("answers").alias("answers"), learner_count.alias("learners")
    )


def _value_counts(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    unpivoted = df.select(stack_columns(values, "column_name", "value"))
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(name).cast("double").alias(name) for name in columns])


def _summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    def summarize(column: str) -> Column:
        value = F.col(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            *[agg_fn(value).alias(name) for name, agg_fn in aggregates.items()],
        )

    summaries = df.agg(F.array(*map(summarize, columns)).alias("summaries"))
    return summaries.select(
        F.posexplode("summaries").alias("_index", "summary")
    ).select("_index", "summary.*")

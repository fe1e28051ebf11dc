"""Tests that skew-handling operators return exact results and distribute hot keys across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learntrail.operators import skew
from learntrail.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    salted_join,
)
from learntrail.operators.metrics import roc_auc
from learntrail.operators.ordering import (
    BLOCK,
    IS_OWNED,
    Blocks,
    Frame,
    Running,
    is_owned_row,
)
from learntrail.operators.quantiles import compute_exact_quantiles
from tests.support import brute_force

pytestmark = pytest.mark.usefixtures("tiny_blocks")


@pytest.fixture(scope="module")
def rows():
    """Skewed data where half of the rows share one key, and most of those also share one value."""
    rng = np.random.default_rng(3)
    keys = rng.choice(
        ["hot", "warm", "a", "b", "é"], 1500, p=[0.5, 0.47, 0.01, 0.01, 0.01]
    )
    values = np.where(
        (keys == "hot") & (rng.random(1500) < 0.7), 40, rng.integers(-50, 150, 1500)
    )
    pdf = pd.DataFrame({"key": keys, "value": values, "id": rng.permutation(1500)})
    pdf["weight"] = rng.integers(0, 99, 1500)
    return pdf.sort_values(["key", "value", "id"]).reset_index(drop=True)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["key", "value", "id"]).reset_index(drop=True)


@pytest.mark.parametrize("value_type", ["long", "double"])
def test_running_aggregates_span_all_blocks_of_group(spark, rows, value_type):
    df = spark.createDataFrame(rows).withColumn(
        "value", F.col("value").cast(value_type)
    )
    blocks = Blocks(df, ["key"], "value", "id")
    assert blocks.is_cut and blocks.crowded
    aggregates = {
        f"{func.__name__}_{frame.name}": Running(func, "weight", frame)
        for func in (F.sum, F.max)
        for frame in Frame
    }
    actual = to_sorted_pandas(blocks.scan(**aggregates))

    keys = rows.key.to_numpy()
    values = rows.value.to_numpy()
    positions = rows.index.to_numpy()
    frames = {
        "BEFORE": positions < positions[:, None],
        "AFTER": positions > positions[:, None],
        "BELOW": values < values[:, None],
        "ABOVE": values > values[:, None],
        "ALL": True,
    }
    for name, frame in frames.items():
        mask = frame & (keys == keys[:, None])
        np.testing.assert_array_equal(actual[f"sum_{name}"], mask @ rows.weight)
        np.testing.assert_array_equal(
            actual[f"max_{name}"].fillna(-1),
            np.where(mask, rows.weight, -1).max(axis=1),
        )


@pytest.mark.parametrize("lead_in", [1, 130])
def test_lookback_spans_multiple_blocks(spark, rows, lead_in):
    blocks = Blocks(spark.createDataFrame(rows), ["key"], "value", "id")
    lagged_id = F.lag("id", lead_in).over(blocks.ordered)
    actual = to_sorted_pandas(
        blocks.numbered(lead_in).withColumn("earlier", lagged_id).filter(is_owned_row())
    )
    groups = rows.groupby("key")
    np.testing.assert_array_equal(actual.position, groups.cumcount())
    np.testing.assert_array_equal(actual.group_size, groups.id.transform("size"))
    np.testing.assert_array_equal(actual.earlier, groups.id.shift(lead_in))
    flagged = to_sorted_pandas(
        blocks.with_lead_in(lead_in).withColumn("earlier", lagged_id).filter(IS_OWNED)
    )
    np.testing.assert_array_equal(flagged.earlier, groups.id.shift(lead_in))


def test_block_size_is_bounded_with_many_duplicate_sort_values(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 < 2, 0, id) AS key", "if(id % 3 = 0, 777, hash(id)) AS value"
    )
    blocks = Blocks(df, ["key"], "value", "id")
    assert (
        blocks.rows.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0]
        < 300_000 / 20
    )


def test_query_plan_stays_small_with_thousands_of_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BLOCKS_PER_TASK", 500)
    blocks = Blocks(
        spark.range(160_000).selectExpr("id", "id % 2 AS key", "-id AS value"),
        ["key"],
        "value",
        "id",
    )
    numbered = blocks.numbered(lead_in=2).filter(is_owned_row() & (F.col(BLOCK) > 0))
    numbered.explain()
    assert capsys.readouterr().out.count("CASE WHEN") < 100
    assert numbered.select(BLOCK).distinct().count() > 3000
    assert numbered.filter("position = (159999 - id) DIV 2").count() == 160_000


def test_sample_size_is_bounded(spark):
    limit = (
        8
        * skew.BLOCKS_PER_TASK
        * skew.SAMPLES_PER_BLOCK
        * max(spark.sparkContext.defaultParallelism / 8, 1)
    )
    assert len(skew.take_sample(spark.range(500_000)).rows) < 1.2 * limit


def test_task_count_scales_with_row_count(spark):
    assert skew.estimate_num_tasks(spark, 0) == 1
    assert skew.estimate_num_tasks(spark, 8e9) == 1000
    assert skew.estimate_num_tasks(spark, 1e15) == skew.MAX_TASKS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_matches_regular_join(spark, rows, how):
    df = spark.createDataFrame(rows)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4)], "key string, extra int"
    )
    salted = salted_join(df, lookup_df, ["key"], how, "id")
    assert sorted(salted.collect(), key=str) == sorted(
        df.join(lookup_df, "key", how).collect(), key=str
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(2_000_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined = salted_join(df, spark.range(1000).toDF("key"), ["key"], "inner", "id")
    with_partition_id = joined.withColumn("task", F.spark_partition_id())
    partition_stats = with_partition_id.groupBy("task").agg(
        F.count_if(F.col("key") == 0), F.max("id")
    )
    assert max(row[1] for row in partition_stats.collect()) < 2_000_000 / 6


@pytest.mark.usefixtures("no_broadcasts")
def test_fits_broadcast_checks_byte_size_as_well_as_row_count(spark):
    spark.conf.set(BROADCAST_BYTES_SETTING, "10000")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(100).withColumn("wide", F.sequence(F.lit(1), F.lit(50))),
        max_rows=100,
    )


def test_exact_quantiles_with_ties_outliers_and_nulls(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "skewed": np.r_[rng.random(3000) * 1e-9, [1e15] * 3],
            "tied": rng.integers(0, 3, 3003),
        }
    )
    df = spark.createDataFrame(pdf).withColumn("empty", F.lit(None).cast("double"))
    column_stats = {
        name: (len(values), values.min(), values.max()) for name, values in pdf.items()
    }
    levels = [0, 0.25, 1 / 3, 0.9991, 1]
    actual = compute_exact_quantiles(
        df, column_stats | {"empty": (0, None, None)}, levels
    )
    assert actual["empty"] == [None] * len(levels)
    for name, values in pdf.items():
        np.testing.assert_allclose(actual[name], values.quantile(levels), rtol=1e-9)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, rows):
    scored = rows.assign(
        probability=rows.value / 7,
        label=((rows.weight + rows.value > 90) | (rows.key == "a")) * 1,
    )
    actual = {
        row.key: row.auc
        for row in roc_auc(spark.createDataFrame(scored), ["key"]).collect()
    }
    assert actual.pop("a") is None
    for key, auc in actual.items():
        group = scored[scored.key == key]
        assert auc == pytest.approx(
            brute_force.auc(group.label, group.probability), abs=1e-12
        )

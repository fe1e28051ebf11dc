"""Tests for column functions at bucket boundaries and extreme values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learntrail.functions import numeric, timing, tokens


def evaluate(spark, function, values):
    return list(
        spark.range(1).select(*[function(F.lit(value)) for value in values]).first()
    )


def test_lag_buckets(spark):
    minutes = [0, 5.9, 6, 10.9, 11, 21, 1440]
    buckets = [0, 5, 6, 6, 7, 8, 149]
    assert evaluate(spark, timing.lag_bucket, minutes) == buckets


def test_elapsed_buckets(spark):
    seconds = [0, 0.9, 298.9, 299, 400, 1e300]
    buckets = [1, 1, 299, 300, 300, 300]
    assert evaluate(spark, timing.elapsed_bucket, seconds) == buckets


def test_relative_position_buckets(spark):
    offsets = [3, 0, -15, -16, -17, -18, -39, -40, -50, -99, -200]
    assert evaluate(spark, timing.relative_position_bucket, offsets) == [
        0,
        0,
        15,
        16,
        16,
        17,
        23,
        24,
        25,
        31,
        31,
    ]


def test_bidirectional_relative_position_buckets(spark):
    offsets = [0, -7, 7, -11, 11, -500, 500]
    actual = evaluate(
        spark,
        lambda offset: timing.relative_position_bucket(offset, bidirectional=True),
        offsets,
    )
    assert actual == [0, 7, 23, 9, 25, 15, 31]


def test_distance_bucket_table_rejects_too_small_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        timing.distance_bucket_table(32, 16)


def test_sigmoid_and_log_loss_are_finite_for_extreme_logits(spark):
    assert evaluate(spark, numeric.sigmoid, [-800.0, 0.0, 800.0]) == [0, 0.5, 1]
    losses = evaluate(
        spark,
        lambda logit: numeric.log_loss_from_logit(logit, F.lit(1)),
        [-800.0, 0.0, 800.0],
    )
    assert losses == pytest.approx([800, np.log(2), 0])


def test_last_step_probability_ignores_padding(spark):
    mask = F.lit([1, 1, 0, 0])
    assert evaluate(
        spark,
        lambda logits: numeric.last_step_probability(logits, mask),
        [[2.0, 0.0, 9.0, 9.0]],
    ) == [0.5]


def test_parse_tags_accepts_only_short_ascii_numbers(spark):
    texts = ["5 0 12", " 7\t7 ", "", None, "a1 -2 1234567890 4\N{NO-BREAK SPACE}5 08"]
    assert evaluate(spark, tokens.parse_tags, texts) == [
        [6, 1, 13],
        [8, 8],
        [],
        [],
        [9],
    ]

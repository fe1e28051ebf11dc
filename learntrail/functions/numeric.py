"""Numerically stable arithmetic that stays finite on extreme input and returns null where ANSI mode would raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 0.0000001
PROBABILITY_CEILING = 0.9999999


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of a non-negative number, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def floor_to_step(value: Column, steps: tuple[int, ...]) -> Column:
    """Return the largest of ``steps`` that does not exceed ``value``."""
    return F.greatest(*[F.when(value >= step, step) for step in steps])


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def log_loss_from_logit(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a logit, using the numerically stable form to avoid overflow."""
    return F.greatest(logit, F.lit(0.0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))


def log_loss_from_probability(probability: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a probability, clamped so a confident wrong prediction has finite loss."""
    clamped = clamp(probability, PROBABILITY_FLOOR, PROBABILITY_CEILING)
    return -F.log(F.when(label == 1, clamped).otherwise(1 - clamped))


def count_unpadded(mask: Column) -> Column:
    """Count the non-padding positions in a 0/1 padding mask."""
    return F.size(F.array_remove(mask, 0))


def last_step_logit(logits: Column, mask: Column) -> Column:
    """Return the logit at the last non-padding position of a right-padded example."""
    return F.element_at(logits, count_unpadded(mask)).cast("double")


def last_step_probability(logits: Column, mask: Column) -> Column:
    """Return a sequence model's predicted probability for the last answer in an example."""
    return sigmoid(last_step_logit(logits, mask))

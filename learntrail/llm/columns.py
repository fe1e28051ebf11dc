"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their schema types, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def document_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(id_col: str, fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``id_col`` as a string, modulo ``num_folds``, is ``fold``. Nulls match no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]

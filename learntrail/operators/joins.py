"""Many-to-one joins that broadcast lookup tables known to be small, and salt hot keys otherwise."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from learntrail.functions.arrays import literal_array
from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.skew import take_sample
from learntrail.session import checkpoint

BROADCAST_BYTES_SETTING = "spark.learntrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
STREAM_SALTS = 16
_WORD_BYTES = 8
_KEYS_PER_FILTER_WORD = 4
_FILTER_ROW_BYTES = 4 * _WORD_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _words(data_type: DataType) -> int:
    """Estimate the size of a value's fixed-width portion, in 8-byte words."""
    return (
        2 + sum(_words(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 1
    )


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, ArrayType):
        return (
            coalesce_zero(F.array_size(field.name)).cast("long")
            * _WORD_BYTES
            * _words(field.dataType.elementType)
        )
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce_zero(F.octet_length(field.name)).cast("long")
    return None


def fits_broadcast(table: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a table is small enough to broadcast.

    Estimates the size with one aggregation, which is skipped if rows are fixed-width and ``max_rows`` of them fit.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    fixed_bytes = _WORD_BYTES * _words(table.schema)
    variable_sizes = [
        size for size in map(_variable_bytes, table.schema) if size is not None
    ]
    if (
        max_rows is not None
        and not variable_sizes
        and max_rows * fixed_bytes <= threshold
    ):
        return True
    return (
        table.agg(
            coalesce_zero(F.sum(sum(variable_sizes, F.lit(fixed_bytes))))
        ).first()[0]
        <= threshold
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Shuffle join ``df`` to ``table``, salting each hot key of ``df`` with a hash of the ``spread_by`` column.

    Only the ``table`` rows with hot keys are replicated. There are at most as many hot keys as blocks, which bounds
    the size of the broadcast hot key list.
    """
    # Cast the join keys because equal values only have the same hash if their types match.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes]
    ).alias("_key")
    sample = take_sample(df.select(key_hash))
    salt_counts = [
        (key, math.ceil(n / sample.per_block))
        for (key,), n in Counter(sample.rows).items()
        if n > sample.per_block
    ]
    if not salt_counts:
        return df.join(table, list(keys), how)
    hot_key_array = literal_array(
        salt_counts, StructType.fromDDL("_key long, _ways long")
    )
    hot_keys = F.broadcast(df.sparkSession.tvf.inline(hot_key_array))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .select(*side.columns, salt.alias("_salt"))
        )

    num_salts = F.coalesce("_ways", F.lit(1))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


class _BloomFilter:
    """A Bloom filter for a key set too large to broadcast. Rows that cannot match skip the shuffle."""

    def __init__(self, keys: DataFrame):
        max_words = get_broadcast_threshold(keys.sparkSession) // _FILTER_ROW_BYTES
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(dtype) for key, dtype in keys.dtypes]
        )
        self.word = F.pmod(
            F.shiftright(key_hash, 12),
            min(keys.count() // _KEYS_PER_FILTER_WORD + 1, max_words),
        )
        bit_indices = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        ]
        first_mask, second_mask = (
            F.call_function("shiftleft", F.lit(1).cast("long"), index)
            for index in bit_indices
        )
        self.bits = first_mask.bitwiseOR(second_mask)
        self.words = checkpoint(
            keys.groupBy(self.word.alias("_word")).agg(
                F.bit_or(self.bits).alias("_bits")
            )
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the key set and rows whose key is definitely not."""
        probed = df.withColumn("_word", self.word).join(
            F.broadcast(self.words), "_word", "left"
        )
        may_match = coalesce_zero("_bits").bitwiseAND(self.bits) == self.bits
        return probed.filter(may_match).select(*df.columns), probed.filter(
            ~may_match
        ).select(*df.columns)


class Lookup:
    """A lookup table for many-to-one joins. It is sized once up front, so it should be persisted or cheap to compute."""

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ):
        self.table = table
        self.keys = list(keys)
        self.is_small = fits_broadcast(table, max_rows)

    def attach(
        self, df: DataFrame, how: str = "left", spread_by: str = "row_id"
    ) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        if df.isStreaming:
            # A stream cannot be sampled for hot keys, so salt every key.
            replicated = self.table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
            )
            salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), STREAM_SALTS))
            return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
        if (
            how in ("left_semi", "left_anti")
            and get_broadcast_threshold(df.sparkSession) >= _FILTER_ROW_BYTES
        ):
            candidates, unmatched = self._filter.divide(df)
            joined = salted_join(candidates, self.table, self.keys, how, spread_by)
            return joined if how == "left_semi" else joined.unionByName(unmatched)
        return salted_join(df, self.table, self.keys, how, spread_by)

    def attach_shuffled(
        self,
        df: DataFrame,
        shuffle: Callable[[DataFrame], DataFrame],
        how: str = "left",
    ) -> DataFrame:
        """Apply :meth:`attach` and ``shuffle``, joining a broadcast table last to avoid shuffling its columns."""
        return (
            self.attach(shuffle(df), how)
            if self.is_small
            else shuffle(self.attach(df, how))
        )

    @cached_property
    def _filter(self) -> _BloomFilter:
        return _BloomFilter(self.table.select(*self.keys))


def attach(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "row_id",
) -> DataFrame:
    """Join ``table`` to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise."""
    return Lookup(table, keys).attach(df, how, spread_by)

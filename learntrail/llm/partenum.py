"""Shingle sets and PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for set similarity joins.

Sets are compared in size bands. Within a band, the shingle hash range is split into parts of three cells each, and a
set has one signature for each pair of cells in a part. Two sets that differ by at most one shingle in a part therefore
share one of its signatures. Each band has enough parts that similar sets cannot differ twice in all of them.

Prefix filtering keeps only a set's rarest signatures: enough to guarantee that any set sharing none of them is below
the similarity threshold. This prevents common passages from generating candidate pairs of unrelated texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from learntrail.llm.tasks import (
    split_lowercase_words,
    lengths_to_offsets,
    to_python_list,
    mix64,
)
from learntrail.operators.batches import run_start_mask, ragged_indices

CELLS_PER_PART = 3
MIN_PARTS = 64
# A signature's sort key packs its frequency level into the bits above its id. Level 0 means it is unique to one set.
ID_BITS = 56
EMPTY_LEVEL = 127


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit shingle ``hashes`` of several texts, concatenated, and the ``sizes`` of their sets."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's shingle set. A text shorter than a shingle yields one, and a text without words yields none."""
        words, word_counts = split_lowercase_words(texts)
        distinct_words = to_python_list(words.dictionary.cast(pa.binary()))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[words.indices.to_numpy()]
        padding = shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
        hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(shingle_words):
            hashes = hashes * 0x9E3779B97F4A7C15 + padded[offset : offset + len(hashes)]

        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        text_indices, positions = ragged_indices(shingle_counts)
        hashes = mix64(
            hashes[lengths_to_offsets(word_counts + padding)[text_indices] + positions]
        )
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)):
            text_hashes.sort()
        is_first_occurrence = run_start_mask(text_indices, hashes)
        return cls(
            hashes[is_first_occurrence],
            np.bincount(text_indices[is_first_occurrence], minlength=len(word_counts)),
        )

    def where(self, chosen: np.ndarray) -> ShingleSets:
        return ShingleSets(
            self.hashes[np.repeat(chosen, self.sizes)], self.sizes[chosen]
        )


@dataclass(frozen=True)
class BandSignatures:
    """The signature ``ids`` of one band's ``members``, indexed by set, part and omitted cell."""

    members: np.ndarray
    ids: np.ndarray
    is_empty: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a Jaccard ``threshold``, with ids below ``id_range``."""

    threshold: Fraction
    id_range: int

    def max_differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of shingles by which a set of each size can differ from a similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def sign(self, sets: ShingleSets) -> Iterator[BandSignatures]:
        """Yield the signatures for each size band.

        Band ``b`` covers the sizes with bit length ``b``. Two sets are compared in the band of the larger one.
        """
        min_band, max_band = (
            np.frexp(sizes)[1]
            for sizes in (sets.sizes, sets.sizes + self.max_differences(sets.sizes))
        )
        for band in range(1, max_band.max(initial=0) + 1):
            in_band = (min_band <= band) & (band <= max_band)
            if in_band.any():
                yield BandSignatures(
                    np.flatnonzero(in_band), *self._enumerate(sets.where(in_band), band)
                )

    def _enumerate(self, sets: ShingleSets, band: int) -> tuple[np.ndarray, np.ndarray]:
        # Half as many parts as differences would suffice. The extra parts let a set skip empty and frequent signatures.
        n_cells = CELLS_PER_PART * max(
            math.ceil(0.75 * self.max_differences(1 << band)), MIN_PARTS
        )
        cell_indices = ((sets.hashes >> 32) * n_cells >> 32).view(np.int64)
        cell_sums = np.zeros(len(sets.sizes) * n_cells, np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(np.arange(len(sets.sizes)) * n_cells, sets.sizes) + cell_indices,
            sets.hashes,
        )
        cell_sums = cell_sums.reshape(len(sets.sizes), -1, CELLS_PER_PART)
        subset_sums = sum(np.moveaxis(cell_sums, 2, 0))[:, :, None] - cell_sums
        salts = mix64(np.arange(n_cells, dtype=np.uint64) + (band << 40)).reshape(
            -1, CELLS_PER_PART
        )
        return (mix64(subset_sums + salts) % self.id_range).view(
            np.int64
        ), subset_sums == 0

    def rarest(
        self, signatures: BandSignatures, levels: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set indices and sort keys of the prefix signatures used to find candidate pairs.

        A mismatch on one signature of a part implies one difference, and a mismatch on all three implies two. With
        signatures ordered by frequency, the first one that two similar sets share therefore appears, in both sets,
        before the implied differences exceed the limit.
        """
        keys = (
            np.where(signatures.is_empty, EMPTY_LEVEL, levels).astype(np.int64)
            << ID_BITS
            | signatures.ids
        )
        keys_by_cell = list(np.moveaxis(keys, 2, 0))
        difference_keys = np.sort(
            np.hstack(
                [np.minimum.reduce(keys_by_cell), np.maximum.reduce(keys_by_cell)]
            ),
            axis=1,
        )
        cutoff_keys = difference_keys[
            np.arange(len(difference_keys)),
            self.max_differences(sizes[signatures.members]),
        ]
        in_prefix = (keys <= cutoff_keys[:, None, None]) & (keys >= 1 << ID_BITS)
        return (
            np.repeat(signatures.members, in_prefix.sum(axis=(1, 2))),
            keys[in_prefix],
        )


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Map signature counts to log-scale frequency levels: 0 for a single set, plus two for each doubling."""
    return np.ceil(2 * np.log2(counts)).astype(np.uint8)

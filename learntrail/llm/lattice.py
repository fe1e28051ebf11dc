"""Word probabilities under a unigram subword model, marginalized over all segmentations (Kudo, 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from learntrail.llm.piece_model import NORMAL, UNIGRAM, PieceModel
from learntrail.llm.tasks import flatten_bytes, log_sum_exp

# Byte-fallback pieces are initialized this many nats below the least likely piece.
_BYTE_PENALTY = 5.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces as UTF-8 ``spellings``, with a leading space marking a word start. Includes all 256 single bytes."""

    spellings: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> UnigramVocabulary:
        """Build a vocabulary. Unigram scores are log probabilities; BPE scores are ranks, converted by Zipf's law."""
        pieces = [piece for piece in model.pieces if piece.kind == NORMAL]
        scores = np.array([piece.score for piece in pieces])
        if model.algorithm != UNIGRAM:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        piece_scores = {
            bytes([byte]): scores.min() - _BYTE_PENALTY for byte in range(256)
        }
        piece_scores.update(zip((piece.spelling() for piece in pieces), scores))
        logits = np.array(list(piece_scores.values()))
        return cls(list(piece_scores), logits - log_sum_exp(logits, 0))

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> UnigramVocabulary:
        """Return a copy re-estimated from ``counts`` plus ``prior_weight`` pseudocounts distributed as in this one."""
        smoothed = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(smoothed / smoothed.sum()))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie edges, keyed as ``256 * node + byte``, and each edge's piece id or -1. Edge ``i`` leads to node ``i + 1``."""
        edges, piece_by_node = {}, {}
        for piece_id, spelling in enumerate(self.spellings):
            node = 0
            for byte in spelling:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            piece_by_node[node] = piece_id
        return pd.Index(list(edges)), np.array(
            [piece_by_node.get(node, -1) for node in edges.values()], np.int32
        )


class Lattice:
    """The segmentation lattice of a batch of words. ``pieces[n - 1, i]`` is the ``n``-byte piece ending at byte ``i``."""

    def __init__(self, vocabulary: UnigramVocabulary, words: pa.Array):
        data, offsets = flatten_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.weights = np.append(vocabulary.log_probabilities, -np.inf)

        edges, piece_by_edge = vocabulary.trie
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        pieces_by_length = []
        byte_indices = np.arange(len(data))
        nodes = 0
        while len(byte_indices):
            edge_ids = edges.get_indexer(
                256 * nodes + data[byte_indices].astype(np.int64)
            )
            byte_indices = byte_indices[edge_ids >= 0]
            edge_ids = edge_ids[edge_ids >= 0]
            pieces_by_length.append(np.full(len(data), -1, np.int32))
            pieces_by_length[-1][byte_indices] = piece_by_edge[edge_ids]
            byte_indices, nodes = (
                byte_indices[has_next[byte_indices]] + 1,
                edge_ids[has_next[byte_indices]] + 1,
            )
        self.pieces = np.array(pieces_by_length)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return self._forward[self.starts + self.lengths - 1]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the frequency of each word.

        Each word's count is propagated backward from its last byte, and split at each byte among the pieces ending
        there in proportion to their posterior probabilities.
        """
        counts = np.zeros(len(self.weights))
        node_counts = np.zeros(len(self._forward))
        node_counts[self.starts + self.lengths - 1] = word_counts
        for position, byte_indices in self._columns(backward=True):
            pieces, path_log_probs = self._arrivals(
                self._forward, position, byte_indices
            )
            edge_counts = node_counts[byte_indices] * np.exp(
                path_log_probs - self._forward[byte_indices]
            )
            np.add.at(counts, pieces.ravel(), edge_counts.ravel())
            node_counts[
                byte_indices - np.arange(1, len(edge_counts[:position]) + 1)[:, None]
            ] += edge_counts[:position]
        return counts[:-1]

    @cached_property
    def _forward(self) -> np.ndarray:
        """The forward log probability at each byte, covering the word's prefix up to and including that byte."""
        forward = np.zeros(self.lengths.sum())
        for position, byte_indices in self._columns():
            forward[byte_indices] = log_sum_exp(
                self._arrivals(forward, position, byte_indices)[1], 0
            )
        return forward

    def _arrivals(
        self, forward: np.ndarray, position: int, byte_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at ``byte_indices`` and their path log probabilities, by piece length and word."""
        pieces = self.pieces[: position + 1].take(byte_indices, axis=1)
        path_log_probs = self.weights[pieces]
        path_log_probs[:position] += forward[
            byte_indices - np.arange(1, len(path_log_probs[:position]) + 1)[:, None]
        ]
        return pieces, path_log_probs

    def _columns(self, backward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position within a word, with the index of that byte in every word that is long enough."""
        order = np.argsort(self.lengths, kind="stable")
        starts = self.starts[order]
        positions = np.arange(self.lengths.max(initial=0))
        n_too_short = np.searchsorted(self.lengths[order], positions, side="right")
        for position in positions[::-1] if backward else positions:
            yield position, starts[n_too_short[position] :] + position

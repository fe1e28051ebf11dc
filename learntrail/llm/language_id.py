"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. The network convolves a window's byte embeddings with filters of several
widths, max-pools each filter's activations, and predicts the language with a softmax layer. A text's probabilities are
the mean over all its windows, weighted by the number of letter bytes in each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.llm.columns import select_id_and_text
from learntrail.llm.tasks import (
    BroadcastModel,
    flatten_bytes,
    map_large_rows,
    to_python_list,
    softmax,
    slice_text_batches,
)
from learntrail.operators.batches import ragged_indices

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_TRAINING_DOCUMENTS = 20_000
MAX_LANGUAGES = 1000
TRAINING_STEPS = 600

_LETTER_PATTERN = r"\p{L}"
_PAD_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EXCERPT_BYTES = 8 * WINDOW_BYTES
_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 512
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_SAMPLING_RANGE = 1 << 40


def split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows covering the texts, and each window's text index. Windows overlap so no n-gram is split."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    text_indices, window_indices = ragged_indices(-(-lengths // WINDOW_BYTES))
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    lowercased = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.int16(
        ord("a") - ord("A")
    )
    windows = sliding_window_view(np.pad(lowercased, (0, width)), width)[
        offsets[text_indices] + window_indices * WINDOW_BYTES
    ]
    windows[
        np.arange(width)
        >= (lengths[text_indices] - window_indices * WINDOW_BYTES)[:, None]
    ] = _PAD_ID
    return windows, text_indices


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    trimmed = windows[:, :WINDOW_BYTES]
    return np.count_nonzero(
        (trimmed >= ord("a")) & (trimmed <= ord("z"))
        | (trimmed >= 0x80) & (trimmed < _PAD_ID),
        axis=1,
    )


@dataclass
class ByteConvNet:
    """A byte-level CNN classifier. ``filters`` has one column per filter, zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def trained(
        cls, languages: list[str], windows: np.ndarray, labels: np.ndarray, steps: int
    ) -> ByteConvNet:
        """Train a network by minimizing cross-entropy, using SGD with momentum and class-balanced sampling."""
        rng = np.random.default_rng(0)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
            < widths * EMBEDDING_SIZE
        )
        weights = [
            rng.normal(size=(_PAD_ID + 1, EMBEDDING_SIZE)) * 0.3,
            rng.normal(size=filter_mask.shape)
            * filter_mask
            / np.sqrt(widths * EMBEDDING_SIZE),
            np.zeros(len(widths)),
            rng.normal(size=(len(widths), len(languages))) / np.sqrt(len(widths)),
            np.zeros(len(languages)),
        ]
        weights = [param.astype(np.float32) for param in weights]
        network = cls(languages, *weights)
        velocities = [np.zeros_like(param) for param in weights]
        if len(languages) < 2:
            return network
        sample_weights = 1 / np.bincount(labels)[labels]
        for step, batch in enumerate(
            rng.choice(
                len(labels),
                (steps, _TRAINING_BATCH_SIZE),
                p=sample_weights / sample_weights.sum(),
            )
        ):
            gradients = network.gradients(windows[batch], labels[batch])
            gradients[1] *= filter_mask
            grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
            for param, velocity, gradient in zip(weights, velocities, gradients):
                velocity *= _MOMENTUM
                velocity += gradient / max(grad_norm, 1)
                param -= _LEARNING_RATE * (1 - step / steps) * velocity
        return network

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        probabilities = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            patches = self._patches(windows[start : start + _SCORING_BATCH_SIZE])
            pooled = patches[:, 0] @ self.filters
            for position in range(1, WINDOW_BYTES):
                np.maximum(pooled, patches[:, position] @ self.filters, out=pooled)
            probabilities[start : start + _SCORING_BATCH_SIZE] = self._classify(pooled)[
                1
            ]
        return probabilities

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight array, in field order."""
        patches = np.ascontiguousarray(self._patches(windows))
        activations = self.filters.T @ patches.transpose(0, 2, 1)
        max_indices = np.arange(len(windows))[:, None], activations.argmax(2)
        features, grad_logits = self._classify(activations.max(2))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        # Max pooling backpropagates only through the position of each filter's largest activation.
        grad_features = grad_logits @ self.output.T * (features > 0)
        grad_filters = np.einsum("wfi,wf->if", patches[max_indices], grad_features)
        byte_ids = (
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[max_indices]
            .ravel()
            .astype(np.intp)
        )
        grad_bytes = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(byte_ids, column, len(self.embedding))
                for column in grad_bytes.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_filters,
            grad_features.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in the widest filter's receptive field, indexed by window and position."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)


def fit_language_identifier(
    labelled: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    steps: int = TRAINING_STEPS,
) -> ByteConvNet:
    """Train on the ``text`` and ``lang`` columns, skipping rows with a null in either or no letters in the text.

    Samples one excerpt each from at most ``max_documents`` distinct texts, with an equal quota per language. Sampling
    is based on a hash of the text, so it is independent of ids, row order, partitioning and duplicate rows.
    """
    rows = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    rows = rows.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "draw", F.pmod(F.xxhash64("text"), _SAMPLING_RANGE)
    )
    counts_by_lang = dict(
        rows.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts_map = F.from_json(F.lit(json.dumps(counts_by_lang)), "map<string, long>")
    # Approximate rank of the text within its language, ordered by the sampling hash.
    approx_rank = (F.col("draw") / _SAMPLING_RANGE * counts_map[F.col("lang")]).alias(
        "turn"
    )
    start = (
        F.pmod(
            F.col("draw"),
            F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES
    ).alias("excerpt")
    candidates = rows.select(approx_rank, "lang", excerpt).filter(
        F.col("turn") * len(counts_by_lang) < max_documents
    )
    sample = (
        candidates.distinct().orderBy("turn", "lang").limit(max_documents).toArrow()
    )

    languages, labels = np.unique(to_python_list(sample["lang"]), return_inverse=True)
    windows, text_indices = split_byte_windows(sample["excerpt"].combine_chunks())
    return ByteConvNet.trained(languages.tolist(), windows, labels[text_indices], steps)


def identify_languages(documents: DataFrame, network: ByteConvNet) -> DataFrame:
    """Predict the language of each ``text`` without truncating it. Requires no shuffle.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``lang_pred`` and its probability
    ``score``. Ties resolve to the language that sorts first. The result is "und" with a score of 0 if the text is null
    or has no letters, or if the network was trained on no languages.
    """
    broadcast_network = BroadcastModel(documents.sparkSession, network)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = broadcast_network.load()
        class_names = pa.array([UNDETERMINED, *network.languages])
        for batch in slice_text_batches(batches):
            scores = np.zeros((len(batch), len(class_names)))
            if network.languages:
                texts = batch.column("text")
                windows, text_indices = split_byte_windows(
                    pc.if_else(
                        pc.match_substring_regex(texts, _LETTER_PATTERN), texts, ""
                    )
                )
                np.add.at(
                    scores[:, 1:],
                    text_indices,
                    network.predict(windows) * _count_letter_bytes(windows)[:, None],
                )
            predictions = {
                "lang_pred": class_names.take(scores.argmax(1)),
                "score": scores.max(1) / np.maximum(scores.sum(1), 1e-9),
            }
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **predictions})

    return map_large_rows(
        select_id_and_text(documents),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )

"""A pretrained sequence model that weights earlier results by question similarity, with exponential decay."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from learntrail.functions.timing import HEAD_SIZE
from learntrail.functions.tokens import QUESTION_OFFSET, RESPONSE_OFFSET
from learntrail.models.scoring import SequenceModel
from learntrail.operators.batches import to_ragged, to_vector

DECAY_RATE = 0.9


def recency_model(question_weights: pa.Table) -> SequenceModel:
    """Build the model from ``question_id``, ``bias`` and ``embedding`` rows. Unknown questions get zero weights."""
    input_ids = pa.array(to_vector(question_weights, "question_id") + QUESTION_OFFSET)
    biases = np.append(to_vector(question_weights, "bias"), 0.0)
    embeddings = np.append(
        to_ragged(question_weights, "embedding")[0], np.zeros(HEAD_SIZE)
    ).reshape(-1, HEAD_SIZE)

    def model(arrays: Mapping[str, np.ndarray]) -> np.ndarray:
        question_indices = pc.index_in(
            arrays["input_ids"].ravel(), input_ids
        ).fill_null(len(input_ids))
        question_indices = question_indices.to_numpy().reshape(
            arrays["input_ids"].shape
        )
        # Responses are shifted by one, so each slot's label is stored in the next slot.
        centered_labels = (
            np.roll(arrays["response_ids"], -1, axis=1) - RESPONSE_OFFSET - 0.5
        )
        logits = biases[question_indices]
        hidden_state = np.zeros((len(question_indices), HEAD_SIZE))
        for slot in range(question_indices.shape[1]):
            embedding = embeddings[question_indices[:, slot]]
            logits[:, slot] += np.einsum(
                "ij,ij->i", hidden_state, embedding
            ) / math.sqrt(HEAD_SIZE)
            hidden_state = (
                DECAY_RATE * hidden_state + centered_labels[:, slot, None] * embedding
            )
        return logits

    return model

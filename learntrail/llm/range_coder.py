"""Block codec for token files: range coding of token ids with an adaptive order-0/1/2 context-mixing model.

Each block starts with a fresh model, so it can be decoded independently. Its ids are split into equal-length contiguous
lanes that are coded in lockstep: each lane has its own coder state, and all lanes update one shared model. Each step
therefore processes one id per lane with a few vectorized operations. The model uses only integer arithmetic, so its
predictions are deterministic across platforms.

Layout (little-endian): the header (``HEADER_FORMAT``), the number of 32-bit digits per lane, then each lane's digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from learntrail.llm.tasks import lengths_to_offsets

MAGIC = b"CMR1"
# Magic, id count, alphabet size (max id + 1), lane count, CRC-32 of the ids, CRC-32 of the rest of the block.
HEADER_FORMAT = "<4sIIIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAX_ALPHABET_SIZE = 1 << 19
# Deliberately not a power of two, which would cause cache conflict misses between the lanes of a step.
MAX_LANES = 8016
MIN_LANE_IDS = 256

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_PAIR_SLOT_BITS = 18
_NUM_MIXER_CONTEXTS = 32
_REFRESH_STEPS = 64


class CorruptBlockError(ValueError):
    """Raised when a block has an invalid header or fails checksum validation."""


class ContextMixer:
    """Predicts the next id of every lane as a weighted sum of three distributions.

    Order 0 uses the id frequencies observed so far. Orders 1 and 2 each assign all their probability mass to a single
    prediction, based on what has followed the previous one or two ids. Weights are learned per mixer context
    (``situation``), which combines the confidence of both predictions and whether they agree. On the coder's scale of
    ``2 ** _TOTAL_BITS``, an id's interval is the mass of any matching predictions, followed by its order-0 mass.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self.counts = np.zeros(alphabet_size, np.int64)
        self.outcomes = np.ones((_NUM_MIXER_CONTEXTS, 3), np.int64)
        self.after_one = np.zeros(alphabet_size, np.int32)
        self.after_two = np.zeros(1 << _PAIR_SLOT_BITS, np.int32)
        self.previous = np.zeros(num_lanes, np.intp)
        self.pair_slot = np.zeros(num_lanes, np.intp)
        self.recent_ids, self.recent_outcomes = [], []
        self.steps = 0
        self._refresh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the coding interval for each lane's id."""
        start = self.weight0 * _lookup_unchecked(self.below, ids)
        width = self.weight0 * _lookup_unchecked(self.frequency, ids)
        start += self.mass1 * (self.guess1 < ids) + self.mass2 * (self.guess2 < ids)
        width += self.mass1 * (self.guess1 == ids) + self.mass2 * (self.guess2 == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency."""
        if self.owner is None:
            self.owner = np.repeat(
                np.arange(len(self.counts), dtype=np.int32), self.frequency
            )
        start1 = self.weight0 * _lookup_unchecked(
            self.below, self.guess1
        ) + self.mass2 * (self.guess2 < self.guess1)
        start2 = self.weight0 * _lookup_unchecked(
            self.below, self.guess2
        ) + self.mass1 * (self.guess1 <= self.guess2)
        predicted_mass = np.minimum(np.maximum(targets - start1, 0), self.mass1)
        predicted_mass += np.minimum(np.maximum(targets - start2, 0), self.mass2)
        return _lookup_unchecked(
            self.owner, ((targets - predicted_mass) / self.weight0).astype(np.intp)
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's observed id and predict the next one."""
        hit1 = (self.guess1 == ids).astype(np.int32)
        hit2 = (self.guess2 == ids).astype(np.int32)
        self.after_one.put(
            self.previous,
            _update_context_entry(self.guess1, self.confidence1, hit1, ids),
        )
        self.after_two.put(
            self.pair_slot,
            _update_context_entry(self.guess2, self.confidence2, hit2, ids),
        )
        self.recent_ids.append(ids)
        self.recent_outcomes.append(3 * self.situation + (hit1 | hit2) + hit2)
        current = ids.astype(np.intp)
        self.pair_slot = (self.previous * 40503 + current * 5) & (
            len(self.after_two) - 1
        )
        self.previous = current
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % _REFRESH_STEPS == 0:
            self._refresh()
        self._predict()

    def _predict(self) -> None:
        entry1 = _lookup_unchecked(self.after_one, self.previous)
        entry2 = _lookup_unchecked(self.after_two, self.pair_slot)
        self.guess1, self.confidence1 = entry1 >> 2, entry1 & 3
        self.guess2, self.confidence2 = entry2 >> 2, entry2 & 3
        self.situation = (
            self.confidence1 << 3 | self.confidence2 << 1 | (self.guess1 == self.guess2)
        )
        weights = _lookup_unchecked(self.weights, self.situation)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & (1 << _WEIGHT_BITS) - 1
        self.weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self.mass1, self.mass2 = weight1 << _FREQUENCY_BITS, weight2 << _FREQUENCY_BITS

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and mixing weights. Smoothing keeps every id's interval non-empty."""
        if self.recent_ids:
            self.counts += np.bincount(
                np.concatenate(self.recent_ids), minlength=len(self.counts)
            )
            self.outcomes += np.bincount(
                np.concatenate(self.recent_outcomes), minlength=3 * _NUM_MIXER_CONTEXTS
            ).reshape(-1, 3)
            self.recent_ids, self.recent_outcomes = [], []
        smoothed = 256 * self.counts + 1
        self.frequency = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self.below = np.cumsum(self.frequency, dtype=np.int32) - self.frequency
        self.owner = None
        scaled_weights = (
            self.outcomes
            * ((1 << _WEIGHT_BITS) - 1)
            // self.outcomes.sum(1, keepdims=True)
        )
        _, weight1, weight2 = scaled_weights.astype(np.int32).T
        self.weights = weight1 << _WEIGHT_BITS | weight2


def _lookup_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without the cost of bounds checking. The indices must be in range."""
    return table.take(indices, mode="clip")


def _update_context_entry(
    prediction: np.ndarray, confidence: np.ndarray, hit: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the updated context entry, packed as a predicted id and a 2-bit saturating confidence counter.

    A hit increments the counter and a miss decrements it. If it is already zero, the observed id becomes the prediction.
    """
    has_confidence = (confidence + 3) >> 2
    new_prediction = ids + (prediction - ids) * has_confidence
    return new_prediction << 2 | confidence - has_confidence + hit * (
        has_confidence + ((6 - confidence) >> 2)
    )


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def encode_block(ids: np.ndarray) -> bytes:
    alphabet_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or alphabet_size > MAX_ALPHABET_SIZE:
        raise ValueError(f"ids must lie between 0 and {MAX_ALPHABET_SIZE - 1}")
    num_lanes = min(max(len(ids) // MIN_LANE_IDS, 1), MAX_LANES)
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, -len(ids) % num_lanes))
        .reshape(num_lanes, -1)
        .T.copy()
    )

    model = ContextMixer(alphabet_size, num_lanes)
    low, range_size = np.zeros(num_lanes, np.uint64), ~np.zeros(num_lanes, np.uint64)
    # Bit 32 of each stored digit holds the carry to propagate into the preceding digit.
    digits, carry = np.zeros((len(ids_by_step) + 2, num_lanes), np.uint64), np.zeros(
        num_lanes, bool
    )
    write_pos = np.arange(num_lanes)

    def emit_digit(lanes: np.ndarray) -> None:
        digits.put(
            write_pos[lanes],
            low[lanes] >> _DIGIT_BITS | carry[lanes].astype(np.uint64) << _DIGIT_BITS,
        )
        write_pos[lanes] += num_lanes
        low[lanes] <<= _DIGIT_BITS
        range_size[lanes] <<= _DIGIT_BITS
        carry[lanes] = False

    for step_ids in ids_by_step:
        start, width = model.interval(step_ids)
        range_size >>= _TOTAL_BITS
        start *= range_size
        low += start
        carry |= low < start
        range_size *= width
        emit_digit(np.flatnonzero(range_size <= _DIGIT_MASK))
        model.learn(step_ids)
    for _ in range(2):
        emit_digit(np.arange(num_lanes))

    lane_sizes = write_pos // num_lanes
    digits = digits[: lane_sizes.max()]
    for row in range(len(digits) - 1, 0, -1):
        digits[row - 1] += digits[row] >> _DIGIT_BITS
    body = (
        lane_sizes.astype("<u4").tobytes()
        + digits.astype("<u4").T[np.arange(len(digits)) < lane_sizes[:, None]].tobytes()
    )
    header_fields = (MAGIC, len(ids), alphabet_size, num_lanes, ids_checksum(ids))
    return (
        struct.pack(HEADER_FORMAT, *header_fields, _block_checksum(header_fields, body))
        + body
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` on an invalid header or checksum mismatch."""
    if len(block) < HEADER_BYTES or not block.startswith(MAGIC):
        raise CorruptBlockError("not a block of token ids")
    *header_fields, expected_block_checksum = struct.unpack_from(HEADER_FORMAT, block)
    body = memoryview(block)[HEADER_BYTES:]
    if _block_checksum(header_fields, body) != expected_block_checksum:
        raise CorruptBlockError("the block's checksum does not match")
    _, num_ids, alphabet_size, num_lanes, expected_ids_checksum = header_fields
    lane_sizes, digits = np.split(np.frombuffer(body, "<u4"), [num_lanes])

    model = ContextMixer(alphabet_size, num_lanes)
    read_pos = lengths_to_offsets(lane_sizes.astype(np.int64))[:-1] + 2
    code = digits[read_pos - 2].astype(np.uint64) << _DIGIT_BITS | digits[read_pos - 1]
    range_size = ~np.zeros(num_lanes, np.uint64)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        range_size >>= _TOTAL_BITS
        step_ids[:] = model.locate((code // range_size).astype(np.int32))
        start, width = model.interval(step_ids)
        code -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size <= _DIGIT_MASK)
        code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | _lookup_unchecked(
            digits, read_pos[renorm_lanes]
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
        read_pos[renorm_lanes] += 1
        model.learn(step_ids)

    ids = ids_by_step.T.ravel()[:num_ids]
    if ids_checksum(ids) != expected_ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _block_checksum(header_fields: tuple | list, body: bytes | memoryview) -> int:
    return zlib.crc32(body, zlib.crc32(struct.pack(HEADER_FORMAT, *header_fields, 0)))

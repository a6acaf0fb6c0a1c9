"""Adaptive, context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own coder, and all lanes advance
in lockstep and share one model, so each step takes a few vectorised operations. The model is reset
for every block, so blocks can be decoded independently.

Block layout (little-endian): `CLRC`, the format version (1 byte), the vocabulary size, the number
of ids and their CRC-32 (4 bytes each), the number of code words per lane (2 bytes each), the code
words in lane order (4 bytes each), and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from citeloom.llm.arrays import lengths_to_bounds, concat_ranges

MAX_VOCABULARY = 2**19

_HEADER, _MAGIC, _VERSION = "<4sBIII", b"CLRC", 1
_LANE_IDS = 512
_COUNT_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
# A coder's range has up to 63 bits. Below 31 bits, it renormalises by emitting a 32-bit code word.
_FULL_RANGE, _LEAST_RANGE = 2**63, 2**31


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation or has an unknown format."""


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode token ids in the range [0, `vocabulary`) as one block."""
    if (
        vocabulary > MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocabulary
    ):
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _lane_shape(len(ids))
    lane_ids = np.zeros((n_lanes, n_steps), np.int32)
    lane_ids.ravel()[: len(ids)] = ids
    model = _ContextMixingModel(vocabulary, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    words = np.zeros((n_steps + 1) * n_lanes, np.uint64)
    cursor = np.arange(n_lanes)
    for step_ids in np.ascontiguousarray(lane_ids.T):
        start, size = model.advance(step_ids)
        range_size >>= _COUNT_BITS + _WEIGHT_BITS
        low += range_size * start
        range_size *= size
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions] = renorm_low >> 31
        cursor[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = renorm_low << 33 >> 1
        range_size[renorm_lanes] <<= 32
    # Flush one last word that falls inside the final range once the decoder zero-pads it.
    words[cursor] = (low + (_LEAST_RANGE - 1)) >> 31
    lengths = cursor // n_lanes + 1
    words = _propagate_carries(
        words.reshape(n_steps + 1, n_lanes).T[np.arange(n_steps + 1) < lengths[:, None]]
    )
    header = struct.pack(
        _HEADER, _MAGIC, _VERSION, vocabulary, len(ids), _checksum(ids)
    )
    block = header + lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` if any byte has changed."""
    body = block[:-4]
    header_size = struct.calcsize(_HEADER)
    if len(body) < header_size or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    magic, version, vocabulary, n_ids, checksum = struct.unpack_from(_HEADER, body)
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlockError("The block is of an unknown format")
    n_lanes, n_steps = _lane_shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, header_size).astype(np.int64)
    bounds = lengths_to_bounds(lengths + 1)
    words = np.zeros(bounds[-1], np.uint64)
    words[concat_ranges(bounds[:-1], lengths)] = np.frombuffer(
        body, "<u4", offset=header_size + 2 * n_lanes
    )
    # Realign the words, since the 63-bit coder state ends one bit short of a word boundary.
    refills = (words[:-1] & 1) << 31 | words[1:] >> 1
    code = words[bounds[:-1]] << 31 | refills[bounds[:-1]]
    cursor = bounds[:-1] + 1
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    model = _ContextMixingModel(vocabulary, n_lanes)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        range_size >>= _COUNT_BITS + _WEIGHT_BITS
        step_ids[:] = model.find((code // range_size).astype(np.int32))
        start, size = model.advance(step_ids)
        code -= range_size * start
        range_size *= size
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << 32 | refills[positions]
        cursor[renorm_lanes] = positions + 1
        range_size[renorm_lanes] <<= 32
    ids = decoded.T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


class _ContextMixingModel:
    """Predict each lane's next id by mixing order-0, order-1 and order-2 context models.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict the id that has tended
    to follow the last one or two ids, with a confidence from 0 to 3. The mixing weights depend on
    both confidences and on whether the predictions agree, and adapt to each order's hit rate.
    All arithmetic is on integers, so decoding is deterministic across machines.
    """

    def __init__(self, vocabulary: int, n_lanes: int):
        # Each entry is predicted id * 4 + confidence. Hashed order-2 slots precede order-1 slots.
        self._table = np.zeros(2**_CONTEXT_BITS + vocabulary, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._previous = np.zeros(n_lanes, np.uint32)
        self._counts = np.zeros(vocabulary, np.int64)
        self._outcomes = np.zeros((32, 4), np.int64)
        self._uncounted, self._steps = [], 0
        self._refit()
        self._predict()

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each lane's target."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        second_is_lower = self._guesses[1] < self._guesses[0]
        offsets = target - self._base_weight * self._starts.take(self._guesses)
        offsets[0] -= self._bonus[1] * second_is_lower
        offsets[1] -= self._bonus[0] * ~second_is_lower
        bonus_below = np.minimum(offsets * (offsets > 0), self._bonus)
        return self._id_at.take(
            (target - bonus_below[0] - bonus_below[1]) // self._base_weight
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, and update the model with the ids."""
        indices = ids.astype(np.intp)
        hits = self._guesses == ids
        bonus_below = self._bonus * (self._guesses < ids)
        hit_bonus = self._bonus * hits
        start = (
            self._base_weight * self._starts.take(indices)
            + bonus_below[0]
            + bonus_below[1]
        )
        size = (
            self._base_weight * self._sizes.take(indices) + hit_bonus[0] + hit_bonus[1]
        )
        self._learn(ids, hits)
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        self._entries = self._table.take(self._slots)
        self._guesses, self._confidence = (
            self._entries >> 2,
            self._entries.astype(np.int8) & 3,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + predictions_agree
        )
        weights = self._weights.take(self._state, axis=1)
        self._base_weight = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._bonus = weights << _COUNT_BITS

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        # A hit raises confidence and a miss lowers it. A miss at low confidence replaces the prediction.
        is_confident = self._confidence > 1
        entries = self._entries + (
            (hits & (self._confidence < 3)).view(np.int8) - (is_confident > hits)
        )
        entries += ~(hits | is_confident) * (ids * 4 + 1 - entries)
        self._table.put(self._slots, entries)
        current_ids = ids.view(np.uint32)
        self._slots[0] = ids + 2**_CONTEXT_BITS
        self._slots[1] = (
            self._previous * 0x85EBCA6B + current_ids
        ) * 0x9E3779B1 >> 32 - _CONTEXT_BITS
        self._previous = current_ids
        self._uncounted.append((ids, (self._state * 2 + hits[1]) * 2 + hits[0]))
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _LANE_IDS:
            seen_ids, outcomes = map(np.concatenate, zip(*self._uncounted))
            self._counts += np.bincount(seen_ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._uncounted = []
            self._refit()

    def _refit(self) -> None:
        """Recompute intervals and weights from the counts. Called each time the total count doubles."""
        smoothed = self._counts * 64 + 1
        remaining_mass = 2**_COUNT_BITS - len(smoothed)
        self._sizes = (1 + smoothed * remaining_mass // smoothed.sum()).astype(np.int32)
        self._starts, self._id_at = (
            lengths_to_bounds(self._sizes).astype(np.int32),
            None,
        )
        n_hits = np.stack([self._outcomes[:, 1], self._outcomes[:, 2:].sum(axis=1)])
        n_trials = self._outcomes.sum(axis=1)
        self._weights = ((n_hits + 1) * 2**_WEIGHT_BITS // (n_trials + 4)).astype(
            np.int32
        )


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _LANE_IDS), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Carry each word's 33rd bit into the preceding word. A lane's first word never overflows."""
    overflow_indices = np.flatnonzero(words >= 2**32)
    while len(overflow_indices):
        words[overflow_indices] -= 2**32
        words[overflow_indices - 1] += 1
        overflow_indices = overflow_indices[words[overflow_indices - 1] >= 2**32] - 1
    return words


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))

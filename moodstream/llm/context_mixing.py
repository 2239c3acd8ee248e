"""Logistic context mixing over the bits of a text (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each bit is predicted in four steps:

1. Five predictors look up how often a 0 and a 1 followed the previous 0 to 4 bytes and the byte's earlier bits.
   Each context counted in a slot sets two bits of the slot's 16-bit Bloom filter. If either bit is unset,
   the context was never seen.
2. A mixer computes a weighted sum of their logits. A gate selects the weights by bit position and by the
   confidence levels of the two highest-order contexts.
3. An adaptive probability map (APM) corrects the sum, given the byte's earlier bits.
4. A final per-text mixer combines all of these. It starts from the output of step 3 and adapts to the text.

All weights are learned online: predict a batch of bits, then take a gradient step on their coding cost.
Steps 1 to 3 depend only on the n-gram (a byte and the four before it), so they run once per distinct n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from moodstream.llm.arrays import batch_by_size, run_length_encode

ORDER = 4
CHECK_BITS = 8
# The Bloom filter mask for each value of the check bits, which follow the slot index in a context's hash.
CHECK_MASKS = np.array(
    [1 << check // 16 | 1 << check % 16 for check in range(2**CHECK_BITS)], np.uint16
).view(np.int16)

# This byte never occurs in UTF-8. It pads the context at the start of a text and is encoded as its end marker.
_BOUNDARY_BYTE = b"\xff"
_NUM_PREDICTORS = ORDER + 1
_PRIOR_COUNT = 0.4
_NUM_LEVELS = 6
_NUM_KNOTS = 25
_MAX_LOGIT = 12
_LEARNING_RATE = 0.05
_GRAMS_PER_STEP = 256
_GRAM_BATCH_SIZE = 2_048

_ADAPTATION_RATE = 1e-4
# Cap each update so that a run of one unusual byte cannot destabilize the weights.
_MAX_ADAPTATION_STEP = 0.02
_BYTES_PER_STEP = 512
_CHUNK_BYTES = 128 * _BYTES_PER_STEP
_GROUP_BYTES = 32 * _CHUNK_BYTES
_MAX_DISTINCT_GRAMS = 4 * _CHUNK_BYTES
_POSITION_BITS = 64 - 8 * _NUM_PREDICTORS

# Per-byte lookup tables: its bits (most significant first), and each bit's preceding bits with a leading 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BIT_PREFIXES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.uint64)
_ORDERS = np.arange(_NUM_PREDICTORS, dtype=np.uint64)[:, None]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Chunk(NamedTuple):
    text: int
    grams: np.ndarray


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    gate: np.ndarray
    mixed: np.ndarray
    knot: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model: bit counts per hashed context, gated weights, the APM and per-slot Bloom filters.

    If the Bloom filters (`marks`) are omitted, every context uses its slot's counts without a collision check.
    """

    counts: np.ndarray
    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (_NUM_PREDICTORS, _NUM_LEVELS**2 * 8), 0.2, np.float32
        )
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(256 * _NUM_KNOTS, np.float32)
    )
    marks: np.ndarray = field(default_factory=lambda: np.full(1, ~0, np.int16))

    def learn(self, grams: np.ndarray, occurrences: np.ndarray) -> None:
        """Fit the weights and the APM using leave-one-out predictions. The n-grams must be included in `counts`."""
        grad_sq_sums = [
            np.full(params.shape, 1e-6) for params in (self.weights, self.corrections)
        ]
        for start in range(0, len(grams), _GRAMS_PER_STEP):
            batch_slice = slice(start, start + _GRAMS_PER_STEP)
            pred = self._predict(grams[batch_slice], leave_out=True)
            sample_weights = np.repeat(occurrences[batch_slice], 8)
            mixed_error, refined_error = (
                (pred.bits - _sigmoid(logit)) * sample_weights
                for logit in (pred.mixed, pred.refined)
            )
            weight_grad = [
                np.bincount(pred.gate, row * mixed_error, self.weights.shape[1])
                for row in pred.inputs
            ]
            apm_grad = np.bincount(
                pred.knot, refined_error * (1 - pred.past_knot), len(self.corrections)
            )
            apm_grad += np.bincount(
                pred.knot + 1, refined_error * pred.past_knot, len(self.corrections)
            )
            for params, grad_sq_sum, gradient in zip(
                (self.weights, self.corrections), grad_sq_sums, (weight_grad, apm_grad)
            ):
                grad_sq_sum += np.square(gradient)
                params += _LEARNING_RATE * (gradient / np.sqrt(grad_sq_sum))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's code length in bits, including its end marker. Texts are scored independently."""
        nats = np.zeros(len(texts))
        text_weights = np.zeros((len(texts), _NUM_PREDICTORS + 3), np.float32)
        text_weights[:, -1] = 1
        for chunks in _batch_chunks(texts):
            for text_idx, features in self._steps(chunks):
                odds_against = np.exp(
                    np.minimum(-(features @ text_weights[text_idx]), 80)
                )
                normalizer = odds_against + 1
                nats[text_idx] += np.log(normalizer).sum()
                gradient = (odds_against / normalizer) @ features
                text_weights[text_idx] += _MAX_ADAPTATION_STEP * np.tanh(
                    gradient * (_ADAPTATION_RATE / _MAX_ADAPTATION_STEP)
                )
        return nats / np.log(2)

    def _steps(self, chunks: list[_Chunk]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, final mixer inputs) per update step, with one row per bit, negated if the bit is 0."""
        packed = np.concatenate([chunk.grams for chunk in chunks]) << _POSITION_BITS
        packed |= np.arange(len(packed), dtype=np.uint64)
        packed.sort()
        grams, occurrences = run_length_encode(packed >> _POSITION_BITS)
        if len(grams) > _MAX_DISTINCT_GRAMS:
            yield from self._steps(chunks[: len(chunks) // 2])
            yield from self._steps(chunks[len(chunks) // 2 :])
            return
        packed &= 2**_POSITION_BITS - 1
        gram_indices = np.empty(len(packed), np.int32)
        gram_indices[packed.view(np.int64)] = np.repeat(
            np.arange(len(grams), dtype=np.int32), occurrences
        )
        features = np.empty((len(grams), 8, _NUM_PREDICTORS + 3), np.float32)
        for start in range(0, len(grams), _GRAM_BATCH_SIZE):
            pred = self._predict(grams[start : start + _GRAM_BATCH_SIZE])
            signed_inputs = np.vstack(
                [pred.inputs, np.ones_like(pred.bits), pred.mixed, pred.refined]
            ) * (2 * pred.bits - 1)
            features[start : start + _GRAM_BATCH_SIZE] = signed_inputs.T.reshape(
                -1, *features.shape[1:]
            )
        for chunk in chunks:
            chunk_gram_indices = gram_indices[: len(chunk.grams)]
            gram_indices = gram_indices[len(chunk.grams) :]
            for start in range(0, len(chunk_gram_indices), _BYTES_PER_STEP):
                yield chunk.text, features.take(
                    chunk_gram_indices[start : start + _BYTES_PER_STEP], 0
                ).reshape(-1, _NUM_PREDICTORS + 3)

    def _predict(self, grams: np.ndarray, leave_out: bool = False) -> _Prediction:
        last_bytes = grams.astype(np.uint8)
        bits = _BITS[last_bytes].ravel().astype(np.float32)
        slots, checks = _hash_slots(grams, len(self.counts).bit_length() - 1)
        counts = self.counts.take(slots, axis=0)
        is_known = CHECK_MASKS.take(checks) & ~self.marks.take(slots, mode="clip") == 0
        zeros = counts[..., 0] * is_known + _PRIOR_COUNT
        ones = counts[..., 1] * is_known + _PRIOR_COUNT
        if leave_out:
            zeros, ones = zeros - (1 - bits), ones - bits
        inputs = np.log(ones / zeros)
        # The confidence level is 0 for an unseen context and increases by one each time its count quadruples.
        levels = np.minimum(
            np.log2(zeros[-2:] + ones[-2:]) / 2 + 1, _NUM_LEVELS - 1
        ).astype(np.intp)
        gate = (levels[0] * _NUM_LEVELS + levels[1]) * 8 + (np.arange(len(bits)) & 7)
        mixed = np.clip(
            (inputs * self.weights.take(gate, axis=1)).sum(axis=0),
            -_MAX_LOGIT,
            _MAX_LOGIT,
        )
        position = (mixed + _MAX_LOGIT) * ((_NUM_KNOTS - 1) / (2 * _MAX_LOGIT))
        lower_knot = np.minimum(np.floor(position), _NUM_KNOTS - 2)
        knot = _BIT_PREFIXES[last_bytes].ravel().view(
            np.int64
        ) * _NUM_KNOTS + lower_knot.astype(np.intp)
        fraction = position - lower_knot
        refined = (
            mixed
            + self.corrections[knot] * (1 - fraction)
            + self.corrections[knot + 1] * fraction
        )
        return _Prediction(bits, inputs, gate, mixed, knot, fraction, refined)


def count_grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each size-limited batch of the texts."""
    for chunks in _batch_chunks(texts):
        yield run_length_encode(
            np.sort(np.concatenate([chunk.grams for chunk in chunks]))
        )


def count_cell_indices(grams: np.ndarray, table_bits: int) -> np.ndarray:
    """Return one row per n-gram with the flat indices into `ContextMixer.counts` that each occurrence increments.

    Each index is shifted left by `CHECK_BITS`, with its context's check bits packed into the low bits.
    """
    slots, checks = _hash_slots(grams, table_bits)
    cells = (slots * 2 + _BITS[grams.astype(np.uint8)].ravel()) << CHECK_BITS | checks
    return cells.T.reshape(len(grams), 8 * _NUM_PREDICTORS)


def _hash_slots(grams: np.ndarray, table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots and check bits for each predicted bit of each n-gram, with one row per predictor."""
    contexts = (
        (grams >> 8) & ((1 << 8 * _ORDERS) - 1) | (_ORDERS + 1) << 8 * ORDER
    ) * _HASH_MULTIPLIER
    slots = np.repeat(contexts ^ (contexts >> 32), 8, axis=1)
    slots += _BIT_PREFIXES[grams.astype(np.uint8)].ravel()
    slots *= _HASH_MULTIPLIER
    slots >>= 64 - table_bits - CHECK_BITS
    return slots.view(np.int64) >> CHECK_BITS, slots.view(np.int64) & 2**CHECK_BITS - 1


def _batch_chunks(texts: list[bytes]) -> Iterator[list[_Chunk]]:
    def iter_chunks() -> Iterator[_Chunk]:
        for text_idx, text in enumerate(texts):
            # Read a sliding 8-byte window as a big-endian integer, so the current byte is the least significant.
            windows = np.ndarray(
                len(text) + 1,
                ">u8",
                _BOUNDARY_BYTE * 7 + text + _BOUNDARY_BYTE,
                strides=1,
            )
            for start in range(0, len(windows), _CHUNK_BYTES):
                yield _Chunk(
                    text_idx,
                    windows[start : start + _CHUNK_BYTES]
                    & 2 ** (8 * _NUM_PREDICTORS) - 1,
                )

    return batch_by_size(iter_chunks(), lambda chunk: len(chunk.grams), _GROUP_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))

"""SimHash fingerprints of sliding windows (Charikar, 2002), and exact neighbour search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from moodstream.llm.arrays import sizes_to_offsets, concat_ranges

MAX_WEIGHT = 4

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_BLOCK_STARTS = np.arange(_BLOCKS)[:, None] * _BLOCK_VALUES

# Per-bit votes for one hash byte, indexed by `weight * 256 + byte`. Each is MAX_WEIGHT plus or minus the weight.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)
_VOTES = (MAX_WEIGHT + np.arange(MAX_WEIGHT + 1)[:, None, None] * _SIGNS).reshape(-1, 8)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of all sliding windows over `hashes`, per window size. Weights are 1 to `MAX_WEIGHT`.

    Each fingerprint bit is set if a strict weighted majority of the window's hashes have it set.
    """
    window_sizes = list(window_sizes)
    counter_dtype = np.min_scalar_type(2 * MAX_WEIGHT * max(window_sizes))
    votes = _VOTES.astype(counter_dtype).take(
        np.repeat(weights.astype(np.intp) << 8, 8) + hashes.view(np.uint8), axis=0
    )
    # Several counters are packed into each uint64. Carries between them cancel out when prefix sums are subtracted.
    prefix_sums = np.zeros((len(hashes) + 1, 8 * counter_dtype.itemsize), np.uint64)
    np.cumsum(votes.reshape(-1, 64).view(np.uint64), axis=0, out=prefix_sums[1:])
    for size in window_sizes:
        majority_bits = (prefix_sums[size:] - prefix_sums[:-size]).view(
            counter_dtype
        ) > MAX_WEIGHT * size
        yield np.packbits(majority_bits, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within `radius` differ by at most `radius // 4` bits in at least one of their four 16-bit
    blocks. Each fingerprint is indexed under every block value within that distance, so no neighbour is missed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = _block_flip_masks(radius)
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._fingerprints = fingerprints
        self._radius = radius
        self._listed = (
            np.argsort(keys, kind="stable") // len(flip_masks) % len(fingerprints)
        ).astype(np.int32)
        self._bounds = sizes_to_offsets(
            np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)
        self._filled = np.diff(self._bounds) > 0

    @staticmethod
    def bytes_per_fingerprint(radius: int) -> int:
        """Return the number of bytes that each fingerprint adds to the index."""
        return 8 + 4 * _BLOCKS * len(_block_flip_masks(radius))

    def neighbours(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and fingerprint indices of every pair within the radius, possibly with duplicates."""
        keys = _block_keys(probes)
        hits = self._filled.take(keys).nonzero()[0]
        starts = self._bounds[keys[hits]]
        sizes = self._bounds[keys[hits] + 1] - starts
        probe_indices = np.repeat(hits % max(len(probes), 1), sizes)
        candidates = self._listed[concat_ranges(starts, sizes)]
        within_radius = (
            np.bitwise_count(probes[probe_indices] ^ self._fingerprints[candidates])
            <= self._radius
        )
        return probe_indices[within_radius], candidates[within_radius]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return np.add(
        fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T, _BLOCK_STARTS, order="C"
    ).ravel()


def _block_flip_masks(radius: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
    )

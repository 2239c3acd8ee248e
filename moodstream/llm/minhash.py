"""Min-max hashing of shingle sets (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity", 2013).

The probability that two sets have the same minimum under a random permutation equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations. Since one
element cannot be both, the pair also has slightly lower variance than two minima.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from moodstream.llm.arrays import run_length_encode, splitmix64
from moodstream.llm.words import LOWER_CASE, split_words

# Number of shingles permuted per batch, sized so that the products fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinMaxHash:
    """Computes LSH bands from shingles of `shingle_words` words. Text is ASCII-lowercased and split on whitespace.

    With the defaults, two sets with similarity 0.8 have a 1 in 29,000 chance of sharing no band.
    """

    shingle_words: int = 5
    bands: int = 56
    band_size: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_size) < 1 or self.bands % 2:
            raise ValueError(
                "the sizes must be positive, and bands come in pairs of minima and maxima"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        hashes, offsets = split_words(texts, LOWER_CASE).shingles(self.shingle_words)
        signed_hashes = hashes.view(np.int64)
        return [
            run_length_encode(np.sort(signed_hashes[start:stop]))[0]
            for start, stop in itertools.pairwise(offsets.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minimum under each permutation, followed by the maximum under each."""
        n_permutations = self.bands * self.band_size // 2
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = _hash_multipliers(n_permutations).astype(np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        for row, shingles in _chunk_shingles(shingle_sets):
            permuted = shingles.astype(np.uint32)[:, None] * multipliers
            np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
            np.maximum(max_hashes[row], permuted.max(axis=0), out=max_hashes[row])
        return np.hstack([min_hashes, max_hashes])

    def sketches(self, texts: pa.Array) -> list[tuple[int, bytes, np.ndarray]]:
        """Return each text's shingle set size, a 128-bit digest of the set, and the LSH bucket for each band."""
        shingle_sets = self.sets(texts)
        weighted_signatures = self.signatures(shingle_sets) * _hash_multipliers(
            self.bands * self.band_size
        )
        buckets = (
            weighted_signatures.reshape(len(shingle_sets), self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), row)
            for shingles, row in zip(shingle_sets, buckets)
        ]


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _chunk_shingles(shingle_sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    for row, shingles in enumerate(shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            yield row, shingles[start : start + _SHINGLE_BATCH_SIZE]

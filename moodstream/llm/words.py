"""Vectorized word splitting with dictionary encoding, so downstream steps process each distinct word once."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from moodstream.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64

_SPACE = ord(" ")
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: str, lower: bool) -> bytes:
    all_bytes = bytes(range(256))
    return (all_bytes.lower() if lower else all_bytes).translate(
        bytes.maketrans(separators.encode(), b" " * len(separators))
    )


# Normalization tables for `bytes.translate` that map every separator to a space. Lowercasing applies to A-Z only.
PRESERVE_CASE = _make_translation_table(string.whitespace, lower=False)
LOWER_CASE = _make_translation_table(string.whitespace, lower=True)
LETTERS_AND_DIGITS = _make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of `size`-word shingles and per-text offsets. Shorter non-empty texts yield one hash."""
        hashes = word_hashes(self.vocabulary)[self.codes]
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        # Zero-pad each text so that a short one still forms a full shingle.
        offsets = sizes_to_offsets(lengths + size)
        padded = np.zeros(offsets[-1] + size, np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = hashes
        combined = np.zeros(offsets[-1], np.uint64)
        for shift in range(size):
            combined *= _WORD_HASH_MULTIPLIER
            combined += padded[shift : shift + len(combined)]
        return splitmix64(
            combined[concat_ranges(offsets[:-1], counts)]
        ), sizes_to_offsets(counts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def split_words(
    texts: pa.Array,
    translation_table: bytes,
    find_splits: Callable[[bytes], np.ndarray] | None = None,
) -> TokenizedTexts:
    """Split binary texts on the separators in `translation_table` and at any intra-word offsets from `find_splits`."""
    raw_texts = texts.to_pylist()
    joined = b" ".join([b"", *raw_texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if find_splits is not None:
        boundaries = np.sort(
            np.concatenate([boundaries, np.repeat(find_splits(joined), 2)]),
            kind="stable",
        )

    # Words and gaps alternate. Marking the gaps as null lets Arrow encode the words without copying them out first.
    validity_bitmap = pa.py_buffer(b"\x55" * (len(boundaries) // 8 + 1))
    buffers = [
        validity_bitmap,
        pa.py_buffer(np.append(boundaries, len(joined))),
        pa.py_buffer(joined),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries), buffers
    ).dictionary_encode()
    codes = np.frombuffer(
        encoded.indices.buffers()[1] or b"", np.int32, len(boundaries)
    )[::2].astype(np.intp)
    text_offsets = sizes_to_offsets([len(text) + 1 for text in raw_texts])
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        np.searchsorted(boundaries, text_offsets, "right") // 2,
    )

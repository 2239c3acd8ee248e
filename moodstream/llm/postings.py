"""Inverted index shards. Each shard indexes a few thousand whole documents and is stored as one Spark row."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from moodstream.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    batch_by_size,
    run_length_encode,
)
from moodstream.llm.tasks import SLICE_BYTES, text_slices
from moodstream.llm.words import LETTERS_AND_DIGITS, split_words

SCHEMA = (
    "n_docs bigint, n_words bigint, terms array<string>, sizes array<int>, "
    "ids binary, lengths binary, docs binary, counts binary"
)

_PACKED_DTYPES = {"ids": "<i8", "lengths": "<i8", "docs": "<i4", "counts": "<i4"}
_BYTES_PER_WORD = 6
# Minimum words counted per document when sizing shards, which also bounds the number of documents per shard.
_MIN_WORDS = 64


@dataclass(frozen=True)
class Postings:
    """The posting lists of one shard, stored contiguously.

    The list for `terms[t]` is the next `sizes[t]` entries of `docs` and `counts`. Values in `docs` are indices
    into `ids` and `lengths`.
    """

    terms: pa.Array
    sizes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: np.ndarray, texts: pa.Array) -> Postings:
        words = split_words(texts, LETTERS_AND_DIGITS)
        term_doc_pairs, counts = run_length_encode(
            np.sort(words.codes << 32 | parent_indices(words.bounds))
        )
        sizes = np.bincount(term_doc_pairs >> 32)
        return cls(
            words.vocabulary,
            sizes,
            doc_ids,
            np.diff(words.bounds),
            term_doc_pairs.astype("<i4"),
            counts.astype("<i4"),
        )

    @classmethod
    def merged(cls, shards: list[Postings]) -> Postings:
        """Merge shards into one, sorting documents by length so that adjacent documents have similar scores."""
        encoded_terms = pa.concat_arrays(
            [shard.terms for shard in shards]
        ).dictionary_encode()
        sizes, doc_ids, lengths, counts = (
            np.concatenate([getattr(shard, name) for shard in shards])
            for name in ("sizes", "ids", "lengths", "counts")
        )
        length_order = np.argsort(lengths, kind="stable")
        doc_maps = np.split(
            np.argsort(length_order).astype("<i4"),
            sizes_to_offsets([len(shard.ids) for shard in shards])[1:-1],
        )
        doc_indices = np.concatenate(
            [doc_map[shard.docs] for doc_map, shard in zip(doc_maps, shards)]
        )
        term_ids = np.repeat(encoded_terms.indices.to_numpy(), sizes)
        term_order = np.argsort(term_ids, kind="stable")
        sizes = np.bincount(term_ids)
        return cls(
            encoded_terms.dictionary,
            sizes,
            doc_ids[length_order],
            lengths[length_order],
            doc_indices[term_order],
            counts[term_order],
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Postings:
        arrays = {
            name: _decompress_array(row[name], dtype)
            for name, dtype in _PACKED_DTYPES.items()
        }
        return cls(row["terms"].values, row["sizes"].values.to_numpy(), **arrays)

    @cached_property
    def terms_by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """The forward index: indices into `terms` grouped by document, and the offsets of each group."""
        doc_term_pairs = np.left_shift(self.docs, 32, dtype=np.int64)
        doc_term_pairs |= np.repeat(
            np.arange(len(self.sizes), dtype=np.int32), self.sizes
        )
        doc_term_pairs.sort()
        return doc_term_pairs.astype(np.int32), np.searchsorted(
            doc_term_pairs, np.arange(len(self.ids) + 1) << 32
        )

    def to_row(self) -> dict:
        """Serialize the shard as a dict of single-value columns matching `SCHEMA`."""
        list_offsets = [0, len(self.terms)]
        return {
            "n_docs": [len(self.ids)],
            "n_words": [self.lengths.sum()],
            "terms": pa.ListArray.from_arrays(list_offsets, self.terms),
            "sizes": pa.ListArray.from_arrays(list_offsets, self.sizes),
            **{
                name: [_compress_array(getattr(self, name), dtype)]
                for name, dtype in _PACKED_DTYPES.items()
            },
        }


def shard_rows(max_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Index a partition's `doc_id` and binary `text` columns into shards of about `max_words` words."""
    slices = text_slices(batches, min(SLICE_BYTES, max_words * _BYTES_PER_WORD))
    partial_shards = (
        Postings.of_texts(batch["doc_id"].to_numpy().copy(), batch["text"])
        for batch in slices
    )
    for shard_batch in batch_by_size(
        partial_shards,
        lambda shard: max(shard.lengths.sum(), len(shard.ids) * _MIN_WORDS),
        max_words,
    ):
        yield Postings.merged(shard_batch).to_row()


def _compress_array(values: np.ndarray, dtype: str) -> bytes:
    """Compress an array with Zstandard, since Spark copies each row several times before it reaches a task."""
    return zstandard.compress(values.astype(dtype, copy=False), level=1)


def _decompress_array(compressed: pa.BinaryScalar, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed.as_buffer()), dtype)

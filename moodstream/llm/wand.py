"""Block-max WAND over one shard (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).

A document is fully scored only if its score upper bound reaches the current k-th best score. The bound is checked
first using the maximum of each long posting list, then using the maximum of the block containing the document.
Short lists are sparse enough to treat each posting as its own block. The paper advances cursors one document at
a time; this implementation vectorizes the same checks over arrays of documents, highest bounds first.

Queries are processed in batches. A single matrix multiplication sums the block maxima for a batch, and the
documents that remain after pruning are also scored and ranked per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from moodstream.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    parent_indices,
    run_length_encode,
)
from moodstream.llm.postings import Postings
from moodstream.llm.tasks import row_slices

# Each term's score contribution is rounded up to a multiple of this unit. Sums are then exact in any order,
# so upper bounds hold exactly and identical texts get identical scores across shards.
SCORE_UNIT = 2.0**-24

# Short documents have low scores, so several share a block, up to this many words in total.
BLOCK_WORDS = 700
MAX_BLOCK_DOCS = 8
LONG_LIST_SHARE = 1 / 20

_INITIAL_BATCH_SIZE = 24
_TILE_BLOCKS = 256

# Two integers of this bit width pack losslessly into a float32, so one multiplication sums two blocks at a time.
_SUM_BITS = 12

# These limits cap memory usage per task regardless of text length.
_MAX_LONG_LISTS = 2**_SUM_BITS // 2
_MAX_LONG_IMPACTS = 2**24
_BOUND_BATCH_SIZE = 2**21
_IMPACT_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Bm25:
    """The BM25 ranking function with corpus-wide statistics."""

    n_docs: int
    average_length: float
    k1: float = 1.2
    b: float = 0.75

    def impacts(self, postings: Postings, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution in `SCORE_UNIT`s, given corpus-wide document frequencies."""
        idf = np.log(1 + (self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (
            1 - self.b + self.b * postings.lengths / (self.average_length or 1)
        )
        impacts = length_norm[postings.docs]
        impacts += postings.counts
        np.divide(postings.counts, impacts, out=impacts)
        impacts *= np.repeat(idf * (self.k1 + 1) / SCORE_UNIT, postings.sizes)
        return np.ceil(impacts, out=impacts)


class ScoredShard:
    """A shard's posting lists and impacts, with block maxima for the long lists."""

    def __init__(self, postings: Postings, impacts: np.ndarray):
        n_docs = len(postings.ids)
        offsets = sizes_to_offsets(postings.sizes)
        impacts = impacts.astype(np.int64)
        self._ids = postings.ids
        self._list_max = np.maximum.reduceat(impacts, offsets[:-1])

        long_terms = np.flatnonzero(
            postings.sizes > max(n_docs * LONG_LIST_SHARE, MAX_BLOCK_DOCS)
        )
        longest_first = np.argsort(-postings.sizes[long_terms])
        long_terms = long_terms[
            longest_first[: min(_MAX_LONG_LISTS, _MAX_LONG_IMPACTS // n_docs)]
        ]
        self._long_row = np.full(len(postings.sizes), -1, np.int32)
        self._long_row[long_terms] = np.arange(len(long_terms))
        max_impact = int(self._list_max[long_terms].max(initial=0))
        self._long = np.zeros((n_docs, len(long_terms)), np.min_scalar_type(max_impact))
        for row, term in enumerate(long_terms):
            span = slice(offsets[term], offsets[term + 1])
            self._long[postings.docs[span], row] = impacts[span]
        self._maxima = _BlockMaxima(self._long, postings.lengths)

        # Pack each posting into an int64 (document in the high bits, impact in the low) so a list is a single read.
        self._impact_bits = 63 - n_docs.bit_length()
        impacts += np.left_shift(postings.docs, self._impact_bits, dtype=np.int64)
        self._lists = to_binary_array(impacts, offsets).to_numpy(zero_copy_only=False)

    def improve(
        self, terms: np.ndarray, top_scores: np.ndarray, top_ids: np.ndarray
    ) -> int:
        """Update a query's top-k hits in place (score 0 marks an empty slot). Return the number of documents scored."""
        return self.improve_all(
            terms, sizes_to_offsets([len(terms)]), top_scores[None], top_ids[None]
        )

    def improve_all(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        top_scores: np.ndarray,
        top_ids: np.ndarray,
    ) -> int:
        """Run `improve` in bulk, with a slice of `terms` and a row of hits per query. Negative terms match nothing."""
        n_scored = 0
        width = len(self._ids) + MAX_BLOCK_DOCS * _TILE_BLOCKS
        for batch in row_slices(
            np.arange(len(offsets)) * width + offsets, _BOUND_BATCH_SIZE
        ):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            batch_terms = terms[batch_offsets[0] : batch_offsets[-1]]
            n_scored += self._improve_group(
                *_filter_lists(
                    batch_terms, batch_offsets - batch_offsets[0], batch_terms >= 0
                ),
                top_scores[batch],
                top_ids[batch],
            )
        return n_scored

    def _improve_group(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        top_scores: np.ndarray,
        top_ids: np.ndarray,
    ) -> int:
        can_improve = np.diff(
            sizes_to_offsets(self._list_max.take(terms))[offsets]
        ) >= np.maximum(top_scores[:, -1], 1)
        sizes = np.diff(offsets)
        queries = can_improve.nonzero()[0]
        terms = terms[can_improve.repeat(sizes)]
        offsets = sizes_to_offsets(sizes[can_improve])
        rows = self._long_row.take(terms).astype(np.intp)
        term_mask = np.zeros((len(queries), self._long.shape[1]), bool)
        long_rows, row_offsets = _filter_lists(rows, offsets, rows >= 0)
        term_mask[parent_indices(row_offsets), long_rows] = True
        levels = self._maxima.sums(term_mask)[:, : len(self._ids)]
        short_postings = self._postings(*_filter_lists(terms, offsets, rows < 0))
        pending = self._candidates(
            short_postings,
            levels,
            np.maximum(top_scores[queries, -1], 1).astype(np.int64),
        )
        batch_size = max(_INITIAL_BATCH_SIZE, top_scores.shape[1])
        n_scored = 0
        while pending:
            pivots, pending = _split_top_candidates(pending, batch_size)
            query_indices = np.repeat(
                [pivot.query for pivot in pivots], [len(pivot.docs) for pivot in pivots]
            )
            docs, scores = (np.concatenate(column) for column in list(zip(*pivots))[1:])
            scores += (
                self._long_scores(term_mask, query_indices, docs)
                - levels[query_indices, docs] * self._maxima.unit
            )
            _merge_top_k(
                queries[query_indices], scores, self._ids[docs], top_scores, top_ids
            )
            pending = [
                remaining
                for entry in pending
                if len(
                    (
                        remaining := entry.reaching(
                            top_scores[queries[entry.query], -1]
                        )
                    ).docs
                )
            ]
            batch_size = batch_size * 4
            n_scored = n_scored + len(docs)
        return n_scored

    def _candidates(
        self, postings: Iterator[np.ndarray], levels: np.ndarray, thresholds: np.ndarray
    ) -> list[_Candidates]:
        """Find documents whose upper bound (short-list impacts plus block maxima) reaches each query's threshold."""
        candidates = []
        upper_bounds = np.empty(len(self._ids), np.int64)
        for query, packed in enumerate(postings):
            np.multiply(levels[query], self._maxima.unit, out=upper_bounds)
            np.add.at(upper_bounds, packed >> self._impact_bits, packed)
            upper_bounds &= 2**self._impact_bits - 1
            if len(docs := (upper_bounds >= thresholds[query]).nonzero()[0]):
                candidates.append(_Candidates(query, docs, upper_bounds.take(docs)))
        return candidates

    def _long_scores(
        self, term_mask: np.ndarray, queries: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Return the long lists' score contribution for each (query, document) pair."""
        batch_size = _IMPACT_BATCH_SIZE // (term_mask.shape[1] + 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(docs), batch_size)
        )
        return np.concatenate(
            [
                (self._long[docs[batch]] * term_mask[queries[batch]]).sum(1, np.int64)
                for batch in batches
            ]
        )

    def _postings(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Lazily yield each query's concatenated postings, so they are consumed while still in the CPU cache."""
        for start, stop in pairwise(offsets.tolist()):
            yield np.frombuffer(
                b"".join(self._lists.take(terms[start:stop]).tolist()), np.int64
            )


class _Candidates(NamedTuple):
    """Candidate documents for one query, with their score upper bounds."""

    query: int
    docs: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> _Candidates:
        return _Candidates(
            self.query, self.docs.take(indices), self.bounds.take(indices)
        )

    def reaching(self, threshold: float) -> _Candidates:
        return self.take((self.bounds >= int(threshold)).nonzero()[0])


class _BlockMaxima:
    """The maximum impact of each long list per block, quantized by rounding up to integer levels of size `unit`.

    Documents are split into tiles with a fixed number of blocks, and assigned round-robin to the blocks of their tile.
    """

    def __init__(self, impacts: np.ndarray, lengths: np.ndarray):
        self._depths, tiles, start = [], [], 0
        while start < len(lengths):
            depths = range(2, MAX_BLOCK_DOCS + 1)
            depth = 1 + sum(
                n * lengths[start : start + n * _TILE_BLOCKS].max() <= BLOCK_WORDS
                for n in depths
            )
            tile = np.zeros((_TILE_BLOCKS, impacts.shape[1]), impacts.dtype)
            for _ in range(depth):
                chunk, start = (
                    impacts[start : start + _TILE_BLOCKS],
                    start + _TILE_BLOCKS,
                )
                tile[: len(chunk)] = np.maximum(tile[: len(chunk)], chunk)
            tiles.append(tile)
            self._depths.append(depth)
        maxima = np.concatenate(tiles)
        # A block's sum over all lists must fit in `_SUM_BITS`, so reserve one level per list for rounding up.
        available_levels = 2**_SUM_BITS - 1 - np.count_nonzero(maxima, 1)
        self.unit = (maxima.sum(1, np.int64) // available_levels).max() + 1
        low, high = (
            np.ceil(half / self.unit).astype(np.float32) for half in np.split(maxima, 2)
        )
        self._pairs = (low + high * 2**_SUM_BITS).T

    def sums(self, term_mask: np.ndarray) -> np.ndarray:
        """Return an upper bound, in levels, on the score from the lists in `term_mask` for each query and document."""
        packed = (term_mask.astype(np.float32) @ self._pairs).astype(np.int32)
        sums = np.hstack(
            [packed & 2**_SUM_BITS - 1, packed >> _SUM_BITS],
            dtype=np.uint16,
            casting="unsafe",
        )
        by_tile = sums.reshape(len(term_mask), len(self._depths), _TILE_BLOCKS).repeat(
            self._depths, 1
        )
        return by_tile.reshape(len(term_mask), sum(self._depths) * _TILE_BLOCKS)


def _filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter flattened lists by `mask`, returning the selected values and the new list offsets."""
    indices = mask.nonzero()[0]
    return values.take(indices), indices.searchsorted(offsets)


def _split_top_candidates(
    pending: list[_Candidates], count: int
) -> tuple[list[_Candidates], list[_Candidates]]:
    """Split each query's candidates into the `count` with the highest upper bounds and the rest."""
    top, rest = [], []
    for candidates in pending:
        if len(candidates.docs) > count:
            order = candidates.bounds.argpartition(-count)
            top.append(candidates.take(order[-count:]))
            rest.append(candidates.take(order[:-count]))
        else:
            top.append(candidates)
    return top, rest


def _merge_top_k(
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    top_scores: np.ndarray,
    top_ids: np.ndarray,
) -> None:
    """Merge scored documents into each query's top-k hits in place. `queries` must be sorted in ascending order."""
    thresholds = top_scores[queries, -1]
    k = top_ids.shape[1]
    is_competitive = (scores > thresholds) | (scores == thresholds) & (scores > 0) & (
        ids < top_ids[queries, -1]
    )
    updated_queries, counts = run_length_encode(queries[is_competitive])
    queries = np.concatenate([updated_queries.repeat(k), queries[is_competitive]])
    scores = np.concatenate(
        [top_scores[updated_queries].ravel(), scores[is_competitive]]
    )
    ids = np.concatenate([top_ids[updated_queries].ravel(), ids[is_competitive]])
    top_indices = np.lexsort([ids, -scores, queries])[
        sizes_to_offsets(counts + k)[:-1, None] + np.arange(k)
    ]
    top_scores[updated_queries], top_ids[updated_queries] = (
        scores[top_indices],
        ids[top_indices],
    )

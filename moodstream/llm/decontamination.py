"""Detect benchmark items in documents, tolerating differences in punctuation, case or a few words.

Texts are tokenized into runs of letters, digits and non-ASCII characters, with A-Z lowercased. Windows of
roughly an item's length slide over each document one word at a time. When a window's SimHash is within a
Hamming radius of an item's, the passage of exactly the item's length is verified by weighted Jaccard similarity.
Shingles shared by many items across the benchmark, such as question boilerplate, are downweighted.

A text shorter than an item has no such passage, so the whole text is compared with the item. These candidates come
from a prefix filter on the item's rarest shingles instead of fingerprints, so none that meets the threshold is missed.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodstream.llm.arrays import batch_by_size, concat_ranges
from moodstream.llm.corpus import prepare_lookup, sanitize_text
from moodstream.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from moodstream.llm.tasks import make_arrow_udf
from moodstream.llm.words import LETTERS_AND_DIGITS, split_words
from moodstream.sources.scratch import checkpoint_df

MAX_INDEX_BYTES = 32 * 2**20

_MATCHES_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_WINDOW_BATCH_SIZE = 4_096
_WEIGHT_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters. At a similarity of 0.8, fingerprints differ in about 10 of their 64 bits."""

    shingle_words: int = 2
    radius: int = 11
    threshold: float = 0.8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, highest `similarity` (0 if unmatched) and `matches`.

    `benchmark` has an integer `item_id` and a `text`. A match describes an item's most similar passage, with ties
    going to the earliest: `item_id`, zero-based `first_word`, `n_words` and `similarity`. Texts are never truncated.
    Texts that are null, empty or shorter than one shingle never match, and an empty benchmark flags no documents.
    Benchmark items are deduplicated, and an item without an id is reported with a null `item_id`.
    Every row of `docs` yields one output row, including duplicates and rows with a null id.

    If the index would exceed `max_index_bytes`, the benchmark is sharded and the texts are scanned once per shard.
    The result is the same.
    """
    doc_matches = _with_matches(docs, benchmark, config, max_index_bytes).select(
        "row.doc_id", "matches"
    )
    max_similarity = F.coalesce(F.array_max("matches.similarity"), F.lit(0.0))
    return doc_matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        max_similarity.alias("similarity"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    return (
        _with_matches(docs, benchmark, config, MAX_INDEX_BYTES)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def shingle_weights(benchmark: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a weight table from all distinct items, indexed by the leading bits of the shingle hash.

    A weight decreases by one each time the number of items containing the shingle quadruples. The table has a
    fixed size, and shingles that collide in a bucket share the weight of the most frequent one.
    """

    def distinct_shingles(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = split_words(texts, LETTERS_AND_DIGITS).shingles(shingle_words)
        return [
            np.unique(item_hashes)
            for item_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]

    shingles = make_arrow_udf(
        benchmark.sparkSession, distinct_shingles, "array<bigint>"
    )(F.col("text"))
    counts = (
        _items(benchmark)
        .select(F.explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    bucket = F.shiftrightunsigned("shingle", 64 - _WEIGHT_BITS)
    bucket_counts = (
        counts.filter(F.col("count") >= 4).groupBy(bucket).agg(F.max("count")).toArrow()
    )
    buckets, n_items = (column.to_numpy() for column in bucket_counts.columns)
    weights = _uniform_weights()
    weights[buckets] = np.maximum(MAX_WEIGHT - np.log2(n_items).astype(int) // 2, 1)
    return weights


class ItemIndex:
    """A search index over benchmark items, using the full benchmark's `shingle_weights` or uniform weights.

    Window sizes grow by about 25% per step, so a few passes cover items of all lengths. Each item is indexed
    by its first and last window of the largest size that fits, which spans at least 80% of the item.
    """

    def __init__(
        self,
        items: list[tuple[int | None, bytes]],
        config: MatchConfig,
        weights: np.ndarray | None = None,
    ):
        words = split_words(
            pa.array([text for _, text in items], pa.large_binary()), LETTERS_AND_DIGITS
        )
        hashes, offsets = words.shingles(config.shingle_words)
        valid_indices = np.flatnonzero(np.diff(words.bounds) >= config.shingle_words)
        self._matching = config
        self._ids = [items[item_idx][0] for item_idx in valid_indices]
        self._items = [
            hashes[offsets[item_idx] : offsets[item_idx + 1]]
            for item_idx in valid_indices
        ]
        self._weights = _uniform_weights() if weights is None else weights

        entries = defaultdict(list)
        for item_idx, item_hashes in enumerate(self._items):
            size = _window_size(len(item_hashes))
            fingerprints = next(
                window_fingerprints(item_hashes, self.weights(item_hashes), [size])
            )
            entries[size] += [
                (fingerprints[offset], item_idx, offset)
                for offset in {0, len(item_hashes) - size}
            ]
        self._by_size = {}
        for size, rows in entries.items():
            fingerprints, item_indices, window_offsets = map(np.array, zip(*rows))
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                window_offsets,
            )

        self._lengths = np.diff(offsets)[valid_indices]
        self._totals = np.array(
            [self.weights(item_hashes).sum() for item_hashes in self._items]
        )
        keys = list(self._rarest_shingles(*np.unique(hashes, return_counts=True)))
        flat_keys = np.concatenate([hashes[:0], *keys])
        order = flat_keys.argsort()
        self._keys = flat_keys[order]
        self._key_owners = np.repeat(
            np.arange(len(keys), dtype=np.int32), [len(item_keys) for item_keys in keys]
        )[order]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """Look up the weight of each shingle."""
        return self._weights.take((shingles >> (64 - _WEIGHT_BITS)).view(np.int64))

    def similarity(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of two passages, treated as multisets of shingles."""
        shingles, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
        counts = [
            np.bincount(side_codes, minlength=len(shingles))
            for side_codes in (codes[: len(left)], codes[len(left) :])
        ]
        weights = self.weights(shingles)
        return float(weights @ np.minimum(*counts) / (weights @ np.maximum(*counts)))

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match for each benchmark item found in each text."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        hashes, offsets = words.shingles(self._matching.shingle_words)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start in sorted(
            {
                *self._candidates(hashes, offsets),
                *self._short_candidates(hashes, offsets),
            }
        ):
            best_similarity = best_matches[text_idx].get(item_idx, (0,))[-1]
            if best_similarity < 1:
                passage = hashes[offsets[text_idx] : offsets[text_idx + 1]][
                    max(start, 0) : start + len(self._items[item_idx])
                ]
                similarity = self.similarity(passage, self._items[item_idx])
                if (
                    similarity >= self._matching.threshold
                    and similarity > best_similarity
                ):
                    n_words = len(passage) + self._matching.shingle_words - 1
                    best_matches[text_idx][item_idx] = (
                        self._ids[item_idx],
                        max(start, 0),
                        n_words,
                        similarity,
                    )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start word) for each window within the Hamming radius of an item's window."""
        if not self._by_size:
            return
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            batch = hashes[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + max(self._by_size) - 1
            ]
            for size, fingerprints in zip(
                self._by_size,
                window_fingerprints(batch, self.weights(batch), self._by_size),
            ):
                index, item_indices, window_offsets = self._by_size[size]
                starts, entries = index.neighbours(fingerprints[:_WINDOW_BATCH_SIZE])
                if len(starts):
                    starts += batch_start
                    text_indices = np.searchsorted(offsets, starts, "right") - 1
                    candidates = np.column_stack(
                        [
                            text_indices,
                            item_indices[entries],
                            starts - offsets[text_indices] - window_offsets[entries],
                        ]
                    )
                    yield from map(
                        tuple,
                        candidates[starts + size <= offsets[text_indices + 1]].tolist(),
                    )

    def _short_candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, 0) for candidate texts that are shorter than the item.

        The text must contain one of the item's rarest shingles and have enough total weight to meet the threshold.
        """
        lengths = np.diff(offsets)
        short_indices = np.flatnonzero(lengths < self._lengths.max(initial=0))
        shingles = hashes[concat_ranges(offsets[short_indices], lengths[short_indices])]
        shingle_to_text = np.repeat(short_indices, lengths[short_indices])
        total_weights = np.bincount(shingle_to_text, self.weights(shingles))
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            starts, ends = (
                self._keys.searchsorted(shingles[batch_slice], side)
                for side in ("left", "right")
            )
            text_indices = np.repeat(shingle_to_text[batch_slice], ends - starts)
            item_indices = self._key_owners[concat_ranges(starts, ends - starts)]
            has_min_weight = (
                total_weights[text_indices] / self._totals[item_indices]
                >= self._matching.threshold
            )
            is_candidate = has_min_weight & (
                lengths[text_indices] < self._lengths[item_indices]
            )
            yield from zip(
                text_indices[is_candidate].tolist(),
                item_indices[is_candidate].tolist(),
                itertools.repeat(0),
            )

    def _rarest_shingles(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each item's rarest shingles, taking enough that the remaining ones cannot meet the threshold."""
        for item_hashes, total_weight in zip(self._items, self._totals):
            most_frequent_first = item_hashes[
                np.argsort(-counts[shingles.searchsorted(item_hashes)])
            ]
            meets_threshold = (
                self.weights(most_frequent_first).cumsum() / total_weight
                >= self._matching.threshold
            )
            yield np.unique(most_frequent_first[meets_threshold])


def _uniform_weights() -> np.ndarray:
    return np.full(2**_WEIGHT_BITS, MAX_WEIGHT, np.uint8)


def _window_size(item_size: int) -> int:
    size = 1
    while (next_size := size + size // 4 + 1) <= item_size:
        size = next_size
    return size


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, max_index_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, along with the sorted `matches` for its text."""
    spark = docs.sparkSession
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), sanitize_text().alias("text")
    )
    weights = shingle_weights(benchmark, config.shingle_words)

    def build_matches_column(index: Broadcast) -> Column:
        return make_arrow_udf(spark, partial(_match_texts, index), _MATCHES_SCHEMA)(
            F.col("text")
        )

    def match_shard(items: list[Row]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(items, config, weights))
        shard_matches = checkpoint_df(
            wrapped_docs.select(
                _text_digest(), F.explode(build_matches_column(index)).alias("match")
            ).distinct()
        )
        index.destroy()
        return shard_matches

    shards = _split_benchmark(benchmark, config, max_index_bytes)
    first_shard = next(shards, [])
    second_shard = next(shards, None)
    if second_shard is None:
        full_index = spark.sparkContext.broadcast(
            ItemIndex(first_shard, config, weights)
        )
        return wrapped_docs.withColumn(
            "matches", F.sort_array(build_matches_column(full_index))
        )
    all_matches = reduce(
        DataFrame.union,
        map(match_shard, itertools.chain([first_shard, second_shard], shards)),
    )
    matches_by_digest = all_matches.groupBy("digest").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    joined = wrapped_docs.select("row", _text_digest()).join(
        prepare_lookup(matches_by_digest), "digest", "left"
    )
    return joined.withColumn("matches", F.coalesce("matches", F.array()))


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    ).distinct()


def _split_benchmark(
    benchmark: DataFrame, config: MatchConfig, max_index_bytes: int
) -> Iterator[list[Row]]:
    # Estimate the index size: each item has two fingerprints and at most one shingle per 2 bytes of text.
    # A shingle takes 8 bytes, plus 12 more if it is among the item's rarest.
    fingerprint_bytes = 2 * HammingIndex.bytes_per_fingerprint(config.radius)
    sorted_items = (
        _items(benchmark)
        .orderBy("item_id", "text")
        .toLocalIterator(prefetchPartitions=True)
    )
    return batch_by_size(
        sorted_items,
        lambda item: fingerprint_bytes + 10 * len(item.text),
        max_index_bytes,
    )


def _text_digest() -> Column:
    return F.sha2("text", 256).alias("digest")


def _match_texts(index: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    return index.value.matches(texts)

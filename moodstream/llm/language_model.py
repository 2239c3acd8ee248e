"""Train a context-mixing language model on a full corpus and use it to score texts."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import batch_by_size
from moodstream.llm.context_mixing import (
    CHECK_BITS,
    CHECK_MASKS,
    ContextMixer,
    count_cell_indices,
    count_grams,
)
from moodstream.llm.corpus import sanitize_text
from moodstream.llm.tasks import make_arrow_udf, map_batches, text_slices
from moodstream.sources.scratch import written

MAX_TABLE_BITS = 26

# An n-gram has eight bits for each of five contexts, but shares most lower-order contexts with other n-grams.
_SLOTS_PER_GRAM = 16
_MAX_CHOSEN_BITS = 24
_GRAMS_PER_TRAINING_TASK = 2**17
_AGGREGATION_BUFFER_SIZE = 2**21
_SCORES_SCHEMA = "score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained context mixer. If `as_words` is set, input is ASCII-lowercased and its whitespace is normalized."""

    mixer: ContextMixer
    as_words: bool = False

    def to_bytes(self) -> bytes:
        """Serialize the model in `.npz` format so it can be reused to score other corpora."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, as_words=self.as_words, **vars(self.mixer))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> LanguageModel:
        arrays = dict(np.load(io.BytesIO(content)))
        as_words = bool(arrays.pop("as_words"))
        return cls(ContextMixer(**arrays), as_words)


def train_language_model(
    docs: DataFrame, table_bits: int | None = None, as_words: bool = False
) -> LanguageModel:
    """Train a byte-level language model on the full text of every document.

    The model uses `10 * 2**table_bits` bytes per task. If `table_bits` is omitted, the hash table scales with the
    number of distinct n-grams, up to 160 MB. A higher load factor causes more collisions, but no context is dropped.
    Check bits distinguish an unseen context from those in its slot, with more false positives as collisions increase.

    N-grams are counted exactly across all rows, and the hashed counts are derived from those totals. The distinct
    n-grams are then hash-partitioned across online learners whose weights are averaged, so the result is independent
    of input partitioning. Null text is treated as empty, and duplicate rows are counted each time. Empty input
    produces a model that assigns 8 bits to every byte.
    """
    if table_bits is not None and not 0 < table_bits <= MAX_TABLE_BITS:
        raise ValueError(
            f"table_bits must be from 1 to {MAX_TABLE_BITS}, since every task needs the table"
        )
    texts = docs.select(sanitize_text().cast("binary").alias("text"))
    gram_counts = written(
        _totals(
            map_batches(
                texts, partial(_count_grams, as_words), "key bigint, count bigint"
            )
        )
    )
    n_grams = gram_counts.count()
    table_bits = table_bits or min(
        (max(n_grams, 1) * _SLOTS_PER_GRAM).bit_length(), _MAX_CHOSEN_BITS
    )
    base_mixer = _fit_counts(gram_counts, table_bits)
    return LanguageModel(
        _fit_weights(gram_counts, n_grams, base_mixer) if n_grams else base_mixer,
        as_words,
    )


def with_language_model_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `score` (log10 probability) and `bits_per_byte` columns.

    Both cover the full UTF-8 text plus its end-of-text marker, without truncation. Null or empty text is scored on
    the marker alone. Identical texts get identical scores. All rows are preserved, including duplicates and rows
    with a null ID.
    """
    spark = docs.sparkSession
    score_cols = ("score", "bits_per_byte")
    scores = make_arrow_udf(
        spark,
        partial(_score_texts, spark.sparkContext.broadcast(model)),
        _SCORES_SCHEMA,
    )(sanitize_text())
    return docs.withColumn("score", scores).withColumns(
        {name: F.col("score")[name] for name in score_cols}
    )


def _fit_counts(gram_counts: DataFrame, table_bits: int) -> ContextMixer:
    cell_counts = map_batches(
        gram_counts, partial(_count_cells, table_bits), "key bigint, count bigint"
    )
    check_mask = F.lit(CHECK_MASKS)[(F.col("key") % 2**CHECK_BITS).cast("int")]
    by_cell = cell_counts.groupBy(
        F.shiftright("key", CHECK_BITS).cast("int").alias("cell")
    )
    cell_totals = by_cell.agg(
        F.sum("count").cast("float").alias("count"), F.bit_or(check_mask).alias("marks")
    ).toArrow()
    counts = np.zeros((2**table_bits, 2), np.float32)
    slot_masks = np.zeros(2**table_bits, np.int16)
    for batch in cell_totals.to_batches():
        cell_indices = batch["cell"].to_numpy()
        counts.ravel()[cell_indices] = batch["count"].to_numpy()
        np.bitwise_or.at(slot_masks, cell_indices // 2, batch["marks"].to_numpy())
    return ContextMixer(counts, marks=slot_masks)


def _fit_weights(
    gram_counts: DataFrame, n_grams: int, base_mixer: ContextMixer
) -> ContextMixer:
    broadcast_counts = gram_counts.sparkSession.sparkContext.broadcast(
        {"counts": base_mixer.counts, "marks": base_mixer.marks}
    )
    key_hash = F.xxhash64("key")
    sharded_grams = gram_counts.withColumns(
        {
            "turn": key_hash,
            "learner": F.pmod(key_hash, math.ceil(n_grams / _GRAMS_PER_TRAINING_TASK)),
        }
    )
    learner_params = sharded_grams.groupBy("learner").applyInArrow(
        lambda shard: _learn(broadcast_counts, shard), "place bigint, value float"
    )
    avg_params = learner_params.groupBy("place").agg(
        F.avg(F.col("value").cast("decimal(18, 9)")).cast("float").alias("value")
    )
    weights, corrections = np.split(
        avg_params.toArrow().sort_by("place")["value"].to_numpy(),
        [base_mixer.weights.size],
    )
    broadcast_counts.destroy()
    return replace(
        base_mixer,
        weights=weights.reshape(base_mixer.weights.shape),
        corrections=corrections,
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _sum_counts_by_key(
    partial_counts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[dict]:
    """Pre-aggregate counts by key in bounded memory to reduce the rows returned by the Python worker."""
    for batch in batch_by_size(
        partial_counts, lambda part: len(part[0]), _AGGREGATION_BUFFER_SIZE
    ):
        keys, counts = map(np.concatenate, zip(*batch))
        keys, key_indices = np.unique(keys, return_inverse=True)
        yield {
            "key": keys.astype(np.int64),
            "count": np.bincount(key_indices, counts).astype(np.int64),
        }


def _preprocess_texts(texts: pa.Array, as_words: bool) -> list[bytes]:
    return [
        b" ".join(text.lower().split()) if as_words else text
        for text in texts.to_pylist()
    ]


def _count_grams(as_words: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return _sum_counts_by_key(
        part
        for batch in text_slices(batches)
        for part in count_grams(_preprocess_texts(batch["text"], as_words))
    )


def _count_cells(table_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def iter_cell_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            cell_keys = count_cell_indices(
                batch["key"].to_numpy().view(np.uint64), table_bits
            )
            yield cell_keys.ravel(), np.repeat(
                batch["count"].to_numpy(), cell_keys.shape[1]
            )

    return _sum_counts_by_key(iter_cell_counts())


def _learn(broadcast_counts: Broadcast, gram_counts: pa.Table) -> pa.Table:
    gram_counts = gram_counts.sort_by("turn")
    learner = ContextMixer(**broadcast_counts.value)
    learner.learn(
        gram_counts["key"].to_numpy().view(np.uint64), gram_counts["count"].to_numpy()
    )
    params = np.concatenate([learner.weights.ravel(), learner.corrections])
    return pa.table({"place": np.arange(len(params)), "value": params})


def _score_texts(model: Broadcast, texts: pa.Array) -> list[tuple[float, float]]:
    preprocessed = _preprocess_texts(texts, model.value.as_words)
    code_lengths = model.value.mixer.code_lengths(preprocessed)
    return [
        (-bits * math.log10(2), bits / (len(text) + 1))
        for text, bits in zip(preprocessed, code_lengths.tolist())
    ]

"""A unigram language model with additive smoothing, used as a baseline for other models.

Texts are split on whitespace, lowercased (ASCII only) and terminated with an end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import sizes_to_offsets, parent_indices
from moodstream.llm.corpus import sanitize_text
from moodstream.llm.tasks import SLICE_BYTES, make_arrow_udf, map_batches, text_slices
from moodstream.llm.words import LOWER_CASE, TokenizedTexts, split_words
from moodstream.sources.scratch import written

SMOOTHING = 0.5
MAX_COMMON_BYTES = 8 * 2**20

_END_TOKEN = pa.array([b""], pa.large_binary())
_SLICE_BYTES = 3 * SLICE_BYTES
_LOOKUP_SCHEMA = "n_tokens bigint, n_known bigint, gain double, rare array<binary>"


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each `token` in the corpus with its `count`. The end token is the empty byte string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            yield {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}

    counts = map_batches(
        docs.select(sanitize_text().cast("binary").alias("text")),
        count_partition,
        "token binary, count bigint",
    )
    return written(counts.groupBy("token").agg(F.sum("count").alias("count")))


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    max_common_bytes: int = MAX_COMMON_BYTES,
) -> DataFrame:
    """Return the `keep` columns plus `n_tokens`, `n_known`, `train_tokens` and the log10 probability `base_score`.

    With N training tokens and vocabulary size V, a token with count c has probability (c + 0.5) / (N + 0.5 * (V + 1)).
    The most frequent tokens are broadcast, up to `max_common_bytes`, and the rest are looked up with a join.
    A null or empty text consists of just the end token. Each input row yields one output row, including duplicates.
    """
    bucket = F.floor(F.log2("count") * 4).alias("level")
    aggregates = (
        F.sum("count").alias("n"),
        F.count("*").alias("kinds"),
        F.sum(F.length("token") + 16).alias("size"),
    )
    bucket_stats = sorted(
        counts.groupBy(bucket).agg(*aggregates).collect(), reverse=True
    )
    n_tokens = sum(row.n for row in bucket_stats)
    vocab_size = sum(row.kinds for row in bucket_stats)
    n_common_buckets = np.searchsorted(
        np.cumsum([row.size for row in bucket_stats]), max_common_bytes, "right"
    )
    is_common = (
        bucket >= bucket_stats[n_common_buckets - 1].level
        if n_common_buckets
        else F.lit(False)
    )

    common = docs.sparkSession.sparkContext.broadcast(
        counts.filter(is_common).toArrow()
    )
    lookup_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_look_up_tokens, common),
        _LOOKUP_SCHEMA,
        _SLICE_BYTES,
    )
    lookups = docs.select(
        F.struct(*keep).alias("kept"), lookup_udf(sanitize_text()).alias("found")
    )
    partial_scores = written(
        lookups.select(F.monotonically_increasing_id().alias("row"), "kept", "found.*")
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(counts.filter(~is_common), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    # A token's gain is its log10 probability minus that of an out-of-vocabulary (OOV) token.
    oov_log_prob = math.log10(SMOOTHING / (n_tokens + SMOOTHING * (vocab_size + 1)))
    return partial_scores.join(rare_scores, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("n_tokens") * oov_log_prob + F.col("gain") + F.zeroifnull("rare_gain")
        ).alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, offsets = split_words(texts, LOWER_CASE)
    terminated_codes = np.insert(codes, offsets[1:], len(vocabulary))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, _END_TOKEN]),
        terminated_codes,
        offsets + np.arange(len(offsets)),
    )


def _look_up_tokens(common: Broadcast, texts: pa.Array) -> pa.Array:
    vocabulary, codes, offsets = _tokenize(texts)
    common_tokens = common.value["token"].cast(vocabulary.type)
    counts = (
        common.value["count"]
        .take(pc.index_in(vocabulary, value_set=common_tokens))
        .fill_null(0)
        .to_numpy()
    )
    text_indices = parent_indices(offsets)
    is_rare = (counts == 0)[codes]
    n_rare = np.bincount(text_indices[is_rare], minlength=len(texts))
    rare_tokens = pa.ListArray.from_arrays(
        sizes_to_offsets(n_rare), vocabulary.take(codes[is_rare])
    )
    gains = np.bincount(text_indices, np.log10(counts / SMOOTHING + 1)[codes])
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets) - n_rare,
        "gain": gains,
        "rare": rare_tokens,
    }
    return pa.record_batch(columns).to_struct_array()

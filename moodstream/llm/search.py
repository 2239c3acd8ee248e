"""Exact BM25 top-k search for a set of queries over a sharded inverted index.

Texts are indexed within their input partitions, so only each shard's vocabulary is shuffled, to compute
corpus-wide document frequencies. Queries are batched into blocks that include those frequencies. Each task
searches a group of shards for one block, using its top hits so far as the pruning threshold for the next shard.
Hits from all groups are then merged. Shards and blocks are files in shared storage, so any task can be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.corpus import select_texts_with_id
from moodstream.llm.postings import SCHEMA, Postings, shard_rows
from moodstream.llm.tasks import map_batches
from moodstream.llm.wand import SCORE_UNIT, Bm25, ScoredShard
from moodstream.sources.scratch import written

SHARD_WORDS = 4_500_000

_BLOCK_BYTES = 24 * 2**20
_MAX_SHARDS_PER_TASK = 32
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SearchIndex:
    """A DataFrame of index shards and the BM25 ranking function for the indexed corpus."""

    shards: DataFrame
    ranking: Bm25


def build_index(
    docs: DataFrame, k1: float = 1.2, b: float = 0.75, shard_words: int = SHARD_WORDS
) -> SearchIndex:
    """Build an inverted index of all terms: runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    A null or empty text is a document with no terms. Texts are never split, so a very long one produces an
    oversized shard. Duplicate rows are indexed as separate documents, and rows with a null `doc_id` are dropped.
    """
    shards = _materialize_shards(_build_shards(select_texts_with_id(docs), shard_words))
    n_docs, n_words = shards.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_words"))
    ).first()
    return SearchIndex(shards, Bm25(n_docs, n_words / (n_docs or 1), k1, b))


def top_k(
    index: SearchIndex, queries: DataFrame, k: int = 10, block_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the top `k` hits per query (`query_id`, `text`) as `query_id`, 1-based `rank`, `doc_id` and `score`.

    A query consists of the distinct terms of its full text. A hit must contain at least one of them, so a query
    may return fewer than `k` rows. A null or empty query, or an empty index, returns none. Ties are broken by
    ascending `doc_id`. Queries are deduplicated, different texts with the same id share one top-`k` list, and
    queries with a null id are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = select_texts_with_id(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    )
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    repartitioned = texts.distinct().repartition(n_bytes // _BLOCK_BYTES + 1)
    blocks_with_id = _build_shards(repartitioned, block_words).withColumn(
        "block_id", F.monotonically_increasing_id()
    )
    blocks = _materialize_shards(
        _with_doc_frequencies(_materialize_shards(blocks_with_id), index)
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(blocks.count(), 1)
    n_shard_groups = max(
        math.ceil(index.shards.count() / _MAX_SHARDS_PER_TASK),
        math.ceil(2 * parallelism / n_blocks),
    )
    # Cross join shards and blocks by reading both directly from their files, avoiding a broadcast or shuffle.
    shard_block_pairs = (
        index.shards.select(F.struct("*").alias("shard"))
        .coalesce(n_shard_groups)
        .join(blocks.select(F.struct("*").alias("block")).hint("shuffle_replicate_nl"))
    )
    hits = written(
        map_batches(
            shard_block_pairs, partial(_search_batches, index.ranking, k), _HITS_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _build_shards(texts: DataFrame, max_words: int) -> DataFrame:
    return map_batches(
        texts.select("doc_id", F.col("text").cast("binary")),
        partial(shard_rows, max_words),
        SCHEMA,
    )


def _materialize_shards(shards: DataFrame) -> DataFrame:
    return written(shards, **_SHARD_WRITE_OPTIONS)


def _with_doc_frequencies(blocks: DataFrame, index: SearchIndex) -> DataFrame:
    """Add each term's corpus-wide document frequency to the query blocks, dropping blocks with no terms."""
    shard_freqs = index.shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
        "term", "size"
    )
    corpus_freqs = shard_freqs.groupBy("term").agg(F.sum("size").alias("frequency"))
    terms = blocks.select(
        "block_id", F.posexplode("terms").alias("place", "term")
    ).join(corpus_freqs, "term", "left")
    ordered_freqs = F.sort_array(
        F.collect_list(F.struct("place", F.zeroifnull("frequency").alias("frequency")))
    )
    return blocks.join(
        terms.groupBy("block_id").agg(ordered_freqs["frequency"].alias("frequencies")),
        "block_id",
    )


def _search_batches(
    ranking: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    top_hits: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    block_id = None
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            if block["block_id"].as_py() != block_id:
                queries = Postings.from_row(block)
                block_id = block["block_id"].as_py()
            if block_id not in top_hits:
                shape = len(queries.ids), k
                top_hits[block_id] = (
                    queries.ids.copy(),
                    np.zeros(shape),
                    np.zeros(shape, np.int64),
                )
            _search_shard(
                ranking,
                Postings.from_row(shard),
                queries,
                block["frequencies"].values,
                *top_hits[block_id][1:],
            )
    for query_ids, scores, doc_ids in top_hits.values():
        hits = scores.nonzero()
        yield {
            "query_id": query_ids[hits[0]],
            "doc_id": doc_ids[hits],
            "score": scores[hits] * SCORE_UNIT,
        }


def _search_shard(
    ranking: Bm25,
    postings: Postings,
    queries: Postings,
    doc_freqs: pa.Array,
    scores: np.ndarray,
    doc_ids: np.ndarray,
) -> None:
    shard_term_ids = (
        pc.index_in(queries.terms, value_set=postings.terms).fill_null(-1).to_numpy()
    )
    if shard_term_ids.max() < 0:
        return
    # Terms that appear in no query keep a document frequency of 0. Their posting lists are never read.
    aligned_freqs = np.zeros(len(postings.terms))
    aligned_freqs[shard_term_ids[shard_term_ids >= 0]] = doc_freqs.to_numpy()[
        shard_term_ids >= 0
    ]
    shard = ScoredShard(postings, ranking.impacts(postings, aligned_freqs))
    query_terms, offsets = queries.terms_by_document
    shard.improve_all(shard_term_ids[query_terms], offsets, scores, doc_ids)

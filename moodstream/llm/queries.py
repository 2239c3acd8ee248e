"""Queries that run each operator over a full corpus folder containing these Parquet tables:

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality (0 or 1), for a subset of the documents
- `benchmark`: item_id, text
- `conversations`: conv_id, turn, role, text
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import (
    chat,
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    search,
    secret_scan,
    token_files,
    unigrams,
)
from moodstream.llm.corpus import in_fold
from moodstream.llm.minhash import MinMaxHash
from moodstream.session import apply_session_defaults
from moodstream.sources.scratch import create_temp_dir

QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return apply_session_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing (`score`) and unigram (`base_score`) models.

    Both models use the same lowercased word tokens and are trained on all documents outside the 20% `held_out` fold.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold(LANGUAGE_MODEL_HELD_OUT_FOLD))
    train_docs = docs.filter(~F.col("held_out"))
    model = language_model.train_language_model(train_docs, as_words=True)
    scored = language_model.with_language_model_scores(docs, model)
    combined_scores = unigrams.unigram_scores(
        scored, unigrams.count_tokens(train_docs), keep=scored.drop("text").columns
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return combined_scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in a data mixture that weights each source by the square root of its size."""
    return mixing.schedule_sources(read_corpus_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a SHA-256 digest of the base-rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant turns as its loss mask."""
    return chat.format_conversations(read_corpus_table(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 hits for the full text of every 20th document. Self-matches are included."""
    docs = read_corpus_table(spark, folder, "documents")
    queries = docs.filter(F.col("doc_id") % 20 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.top_k(search.build_index(docs), queries, k=10)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in `doc_id` order, then read back each one's start offset, length and CRC."""
    return round_trip_token_files(read_corpus_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, MinMaxHash(shingle_words=2), threshold=0.8
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% `held_out` fold."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = quality.score_quality(docs, fit_corpus_quality_model(docs, folder))
    return scored.select(
        "doc_id", in_fold(QUALITY_HELD_OUT_FOLD).alias("held_out"), "score", "predicted"
    )


def fit_corpus_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train a quality classifier on `docs` with the folder's labels, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return quality.train_quality_model(
        docs, labels.filter(~in_fold(QUALITY_HELD_OUT_FOLD))
    )


def round_trip_token_files(
    docs: DataFrame,
    order: Column | None = None,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token files and read back their checksums. Without `output_dir`, they last until the application exits."""
    output_dir = output_dir or create_temp_dir(docs.sparkSession, "tokens")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output_dir, tokenizer_path, END_ID, order)
    return token_files.token_file_checksums(docs.sparkSession, output_dir)

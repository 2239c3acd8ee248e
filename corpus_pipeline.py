"""Pipeline that converts raw documents into a stream of token ids for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <target> <tokenizer.json>

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
Null text is treated as empty throughout, text is never truncated, and empty input produces empty output.
With `--stages <folder>`, stage outputs are persisted and an interrupted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodstream.llm.corpus import file_order_key
from moodstream.llm.decontamination import drop_contaminated
from moodstream.llm.minhash import MinMaxHash
from moodstream.llm.mixing import apply_schedule, schedule_sources
from moodstream.llm.near_duplicates import drop_near_duplicates
from moodstream.llm.quality import drop_low_quality
from moodstream.llm.queries import (
    fit_corpus_quality_model,
    read_corpus_table,
    round_trip_token_files,
)
from moodstream.session import build_session
from moodstream.sources.files import RootedFileSystem, escape_glob
from moodstream.sources.scratch import create_temp_dir, written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels. Only the text is classified.

    If `docs` has no labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_corpus_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Empty texts are kept; null ids are dropped."""
    return drop_near_duplicates(docs, MinMaxHash(shingle_words=5), threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Only the text is checked."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, until all are exhausted.

    Rows are returned in mix order. Null sources form one source, duplicates stay adjacent, and null ids are dropped.
    """
    return apply_schedule(docs, schedule_sources(docs))


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    target: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token files in the storage order of `docs`, which is the mix order, and read them back.

    Returns `doc_id`, `start`, `n_tokens` and `ids_crc32` for each row with a non-null id.
    """
    return round_trip_token_files(docs, file_order_key(), target, tokenizer_path)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    tokenizer_path: str | None = None,
    stages_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each intermediate result as a Parquet table.

    A table is moved to its stage's name in `stages_folder` only once complete, and stages whose table exists are
    skipped, so the folder is tied to one version of one corpus. Without it, the tables are deleted on application exit.
    """
    stages_fs = RootedFileSystem(
        spark, stages_folder or create_temp_dir(spark, "stages")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        if not stages_fs.exists(name):
            with stages_fs.draft() as temp_path:
                stage(spark, docs, sf_dir).write.parquet(stages_fs.locate(temp_path))
                stages_fs.move(temp_path, name)
        docs = spark.read.parquet(escape_glob(stages_fs.locate(name)))
    return written(write_tokens(spark, docs, sf_dir, target, tokenizer_path))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files for training."
    )
    parser.add_argument(
        "corpus",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "target",
        help="a new folder for the token files, which every executor can reach",
    )
    parser.add_argument("tokenizer", help="a tokenizer.json on this machine")
    parser.add_argument(
        "--stages",
        help="a shared folder that keeps each stage's table, to inspect or to resume from",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    token_index_df = run(spark, args.corpus, args.target, args.tokenizer, args.stages)
    token_index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

"""Apply one operator to a corpus directory: `python -m moodstream.llm <job> <corpus> <target>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from moodstream.llm import queries
from moodstream.llm.token_files import write_token_files
from moodstream.session import build_session

# Jobs that write a single Parquet table.
TABLE_JOBS = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.secret_spans,
    queries.similar_documents,
    queries.source_mix,
    queries.chat_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, failing rather than overwriting existing output."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"corpus-{args.job}")
    if args.job == "token_files":
        docs = queries.read_corpus_table(spark, args.corpus, "documents")
        write_token_files(docs, args.target, args.tokenizer, args.end_id)
    else:
        args.query(spark, args.corpus).write.parquet(args.target)


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "corpus",
        help="a folder with documents, labels, benchmark or conversations as <name>.parquet",
    )
    path_parser.add_argument(
        "target", help="a new folder for the result, which every executor can reach"
    )
    parser = argparse.ArgumentParser(
        "python -m moodstream.llm", description="Apply one operator to a corpus."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for query in TABLE_JOBS:
        subparsers.add_parser(
            query.__name__, parents=[path_parser], help=query.__doc__.splitlines()[0]
        ).set_defaults(query=query)
    token_parser = subparsers.add_parser(
        "token_files",
        parents=[path_parser],
        help="All documents as token ids, in `doc_id` order.",
    )
    token_parser.add_argument(
        "--tokenizer", required=True, help="a tokenizer.json on this machine"
    )
    token_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    return parser


if __name__ == "__main__":
    main()

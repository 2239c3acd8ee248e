"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, and the ranks are
`varbyte`-encoded, so the 256 most frequent tokens take one byte each. File layout (little-endian):

    magic "RVB1" | uint32 number of ranks | uint64 number of documents
    per document: int64 doc_id, int64 number of ids, int64 number of data bytes
    per rank: uint32 id
    the control bytes of each document | the data bytes of each document

The Parquet table `manifest` lists each file with its `start` offset in the global token stream. Only files in
the manifest are valid: each task attempt writes its own files, and Spark commits the rows of only one attempt.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import varbyte
from moodstream.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    batch_by_size,
)
from moodstream.llm.corpus import sanitize_text
from moodstream.llm.tasks import SLICE_BYTES, make_arrow_udf, map_batches, row_slices
from moodstream.llm.tokenizing import TextEncoder, encoder_for
from moodstream.operators.ordered import OrderedBlocks
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.scratch import staged, written

MAX_FILE_BYTES = 16 * 2**20

_MAGIC = b"RVB1"
_HEADER = struct.Struct("<4sIQ")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("n_bytes", "<i8")])
_FILES_PER_READING_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order: Column | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder accessible to all executors.

    Documents are sorted by `order`, then by `doc_id`, then by their encoded content. A null or empty text
    is stored as just `end_id`. Documents are never split, so a very long one produces an oversized file.
    Duplicate rows are all written, and rows with a null `doc_id` are dropped. Empty input writes no token files.
    """
    spark = docs.sparkSession
    fs = RootedFileSystem(spark, folder)
    if fs.exists("manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_limit = max(TextEncoder(definition).id_limit(), end_id + 1)
    id_type = np.min_scalar_type(id_limit - 1)

    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), folder, end_id, id_type
    )
    token_ids = make_arrow_udf(spark, tokenize, "binary", 2 * SLICE_BYTES)(
        sanitize_text()
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    docs_with_sort_key = docs_with_id.select(
        (F.lit(0) if order is None else order).alias("place"), "doc_id", "text"
    )
    tokenized = docs_with_sort_key.select(
        "place", F.col("doc_id").cast("bigint"), token_ids.alias("ids")
    )
    with staged(tokenized, compression="zstd") as staged_docs:
        ranked_ids = _rank_ids_by_frequency(staged_docs, id_type, id_limit)
        rank_of = np.zeros(id_limit, np.uint32)
        rank_of[ranked_ids] = np.arange(len(ranked_ids))
        encode_udf = make_arrow_udf(
            spark,
            partial(_encode_documents, rank_of, id_type),
            "n_tokens bigint, control binary, data binary",
        )
        sorted_docs = (
            staged_docs.select(
                "place", "doc_id", encode_udf(F.col("ids")).alias("coded")
            )
            .repartitionByRange("place", "doc_id")
            .sortWithinPartitions("place", "doc_id", "coded")
            .select("doc_id", "coded.*")
        )
        fs.make_folder("files")
        write_partition = partial(
            _write_files, fs.uri("files"), ranked_ids, max_file_bytes
        )
        file_entries = written(
            map_batches(
                sorted_docs,
                write_partition,
                "part int, number int, name string, n_tokens bigint",
            )
        )
    manifest = OrderedBlocks.of_rows(file_entries, "part", "number").with_sum_before(
        start=F.col("n_tokens")
    )
    manifest.select("name", "start", "n_tokens").write.parquet(fs.locate("manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the global token stream, `n_tokens` and `ids`."""
    return _scan_token_files(
        spark, folder, "ids", "array<bigint>", lambda ids: ids.astype(np.int64)
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but replace `ids` with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""
    return _scan_token_files(spark, folder, "ids_crc32", "bigint", zlib.crc32)


def decode_file(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the `doc_id` and token ids of each document in one file. A training loop needs only this function."""
    magic, n_ranks, n_docs = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    entries = np.frombuffer(content, _ENTRY_DTYPE, n_docs, _HEADER.size)
    ranked_ids = np.frombuffer(content, "<u4", n_ranks, _HEADER.size + entries.nbytes)
    payload = np.frombuffer(
        content, np.uint8, offset=_HEADER.size + entries.nbytes + ranked_ids.nbytes
    )
    offsets = sizes_to_offsets(
        np.concatenate([varbyte.control_size(entries["n_tokens"]), entries["n_bytes"]])
    )
    if offsets[-1] != len(payload):
        raise ValueError("the token file is not as long as its header says")
    streams = np.split(payload, offsets[1:-1])
    for (doc_id, n_tokens, _), control, data in zip(
        entries.tolist(), streams, streams[n_docs:]
    ):
        yield doc_id, ranked_ids.take(varbyte.decode(control, data, n_tokens))


def _tokenize(
    definition: Broadcast, job: str, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder_for(definition.value, job).encode(texts)
    return to_binary_array(
        np.insert(ids.astype(id_type), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    )


def _rank_ids_by_frequency(
    tokenized: DataFrame, id_type: np.dtype, id_limit: int
) -> np.ndarray:
    """Collect the distinct token ids by descending frequency, then id. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            raw, offsets = flat_bytes(batch["ids"])
            for rows in row_slices(offsets):
                counts += np.bincount(
                    raw[offsets[rows.start] : offsets[rows.stop]].view(id_type),
                    minlength=id_limit,
                )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partition_counts = map_batches(
        tokenized.select("ids"), count_tokens, "id bigint, count bigint"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _encode_documents(
    rank_of: np.ndarray, id_type: np.dtype, documents: pa.Array
) -> list[tuple[int, bytes, bytes]]:
    ranks_per_doc = (
        rank_of.take(np.frombuffer(raw, id_type)) for raw in documents.to_pylist()
    )
    return [(len(ranks), *varbyte.encode(ranks)) for ranks in ranks_per_doc]


def _write_files(
    folder_uri: str,
    ranked_ids: np.ndarray,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    arrow_fs, folder = FileSystem.from_uri(folder_uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    documents = (row for batch in batches for row in batch.to_pylist())
    for file_index, rows in enumerate(
        batch_by_size(documents, _stored_size, max_file_bytes)
    ):
        name = f"{partition_id:06d}-{file_index:04d}-{attempt_id}.tokens"
        entries = np.array(
            [(row["doc_id"], row["n_tokens"], len(row["data"])) for row in rows],
            _ENTRY_DTYPE,
        )
        with arrow_fs.open_output_stream(f"{folder}/{name}") as file:
            file.write(
                _HEADER.pack(_MAGIC, len(ranked_ids), len(rows))
                + entries.tobytes()
                + ranked_ids.tobytes()
            )
            for stream in ("control", "data"):
                file.write(b"".join(row[stream] for row in rows))
        yield {
            "part": [partition_id],
            "number": [file_index],
            "name": [name],
            "n_tokens": [entries["n_tokens"].sum()],
        }


def _stored_size(row: dict) -> int:
    return _ENTRY_DTYPE.itemsize + len(row["control"]) + len(row["data"])


def _scan_token_files(
    spark: SparkSession,
    folder: str,
    column: str,
    column_type: str,
    transform: Callable[[np.ndarray], object],
) -> DataFrame:
    fs = RootedFileSystem(spark, folder)
    folder_uri = fs.uri("files")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        arrow_fs, path = FileSystem.from_uri(folder_uri)
        for file_entry in (row for batch in batches for row in batch.to_pylist()):
            with arrow_fs.open_input_stream(f"{path}/{file_entry['name']}") as file:
                doc_ids, sizes, values = zip(
                    *(
                        (doc_id, len(ids), transform(ids))
                        for doc_id, ids in decode_file(file.read())
                    )
                )
            starts = file_entry["start"] + sizes_to_offsets(sizes)[:-1]
            yield {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": sizes,
                column: values,
            }

    manifest = spark.read.parquet(fs.locate("manifest"))
    n_files = manifest.count()
    n_partitions = max(
        1,
        min(n_files, spark.sparkContext.defaultParallelism),
        n_files // _FILES_PER_READING_TASK,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {column} {column_type}"
    return map_batches(
        manifest.repartitionByRange(n_partitions, "start"), read_partition, schema
    )

r"""Format conversations as training text with a loss mask, assembled column by column in one Arrow buffer.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. Roles and texts are reversibly escaped so that they
cannot be mistaken for a marker: a backslash is inserted after each `<` that is followed by a pipe or a backslash.
A newline in a role is escaped as `<\n`, with a literal backslash and n.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import (
    sizes_to_offsets,
    flat_bytes,
    parent_indices,
    concat_ranges,
)
from moodstream.llm.corpus import prepare_lookup, sanitize_text
from moodstream.llm.tasks import map_batches, row_slices
from moodstream.operators.ordered import OrderedBlocks

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
MAX_PART_BYTES = 2**20

_MARKER_BYTES = len(TURN_START + ROLE_END + TURN_END)
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.DOTALL
)
_TURN_SORT_COLUMNS = ("turn", "role", "text")
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, text string, loss array<struct<start: bigint, end: bigint>>, "
    "whole boolean"
)
_DIGEST_COLUMN_TYPES = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Format rows of (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `part`, `n_turns`, `text`, `loss`, `whole`).

    `loss` holds the content span of each turn whose role is in `loss_roles`, as a `start` and an exclusive `end`
    in code points of `text`. A conversation normally yields one row with part 0 and `whole` set. One that exceeds
    `max_part_bytes` is split at turn boundaries into rows that give the full text when concatenated in `part`
    order. A single turn is never split, regardless of its size.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept as repeated turns.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Empty input gives empty output.
    """
    sized_turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(np.iinfo(np.int64).max)).alias(
            "turn"
        ),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn(
        "size",
        F.octet_length("role").cast("bigint") + F.octet_length("text") + _MARKER_BYTES,
    )
    parts = _assign_parts(sized_turns, max_part_bytes).groupBy(
        "conversation.conv_id", "part", "whole"
    )
    turns_by_part = parts.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns"),
        F.sum("size").alias("size"),
    )
    return map_batches(
        turns_by_part, partial(_format_batches, tuple(loss_roles)), _FORMATTED_SCHEMA
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    segments = _TURN_PATTERN.split(formatted)
    if any(segments[::3]):
        raise ValueError("there is text outside of the turns")
    return [
        (unescape(role), unescape(text))
        for role, text in zip(segments[1::3], segments[2::3])
    ]


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return text.replace("<\\n", "\n").replace("<\\", "<")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests of formatted conversations for validation against their source. Per `conv_id`:

    - `n_turns`, and `turns_sha256` over each turn's role and text, each followed by a newline
    - `loss_chars` and `loss_sha256` of the unescaped text in the loss spans
    - `formatted_chars`

    Unsplit conversations are processed without a shuffle. SHA-256 cannot be parallelized, so the parts of a
    split conversation are streamed through a single task in order.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (row for batch in batches for row in batch.to_pylist())
        digests = itertools.starmap(
            _compute_digests, itertools.groupby(parts, lambda part: part["conv_id"])
        )
        for chunk in itertools.batched(digests, 10_000):
            yield dict(zip(_DIGEST_COLUMN_TYPES, zip(*chunk)))

    schema = ", ".join(map(" ".join, _DIGEST_COLUMN_TYPES.items()))
    sorted_parts = (
        formatted.filter(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(formatted.filter("whole"), digest_batches, schema).union(
        map_batches(sorted_parts, digest_batches, schema)
    )


def _assign_parts(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = prepare_lookup(
        sizes.filter(F.col("size") > max_part_bytes).select("conversation")
    )
    unsplit_df = turns.join(oversized, "conversation", "anti").selectExpr(
        "*", "0L AS part", "true AS whole"
    )
    if oversized.isEmpty():
        return unsplit_df
    blocks = OrderedBlocks.of_rows(
        turns.join(oversized, "conversation", "semi"),
        "conversation",
        *_TURN_SORT_COLUMNS,
    )
    with_offsets = blocks.with_sum_before(offset=F.col("size"))
    starts = prepare_lookup(
        with_offsets.groupBy("conversation").agg(F.min("offset").alias("start"))
    )
    split_df = with_offsets.join(starts, "conversation").withColumn(
        "part", F.expr(f"(offset - start) DIV {max_part_bytes}")
    )
    return unsplit_df.unionByName(
        split_df.drop("offset", "start").withColumn("whole", F.lit(False))
    )


def _format_batches(
    loss_roles: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for row_slice in row_slices(sizes_to_offsets(batch["size"].to_numpy())):
            rows = batch[row_slice]
            n_turns = rows["turns"].value_lengths().to_numpy()
            turns = rows["turns"].flatten()
            roles = turns.field("role")
            texts = turns.field("text")
            is_loss_turn = pc.is_in(roles, pa.array(loss_roles, roles.type)).to_numpy(
                zero_copy_only=False
            )
            text, loss = _assemble_conversations(
                roles, texts, is_loss_turn, sizes_to_offsets(n_turns)
            )
            keys = {name: rows[name] for name in ("conv_id", "part", "whole")}
            yield {**keys, "n_turns": n_turns, "text": text, "loss": loss}


def _assemble_conversations(
    roles: pa.Array, texts: pa.Array, is_loss_turn: np.ndarray, conv_offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Build the text and loss spans of each conversation, whose turns are delimited by `conv_offsets`."""
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(roles)) for marker in (TURN_START, ROLE_END, TURN_END)
    )
    columns = [
        turn_start,
        pc.replace_substring(_escape_markers(roles), "\n", "<\\n"),
        role_end,
        _escape_markers(texts),
        turn_end,
    ]
    n_columns, text_column = len(columns), 3

    flat_columns = list(map(flat_bytes, columns))
    byte_offsets = sizes_to_offsets(
        np.column_stack(
            [np.diff(column_offsets) for _, column_offsets in flat_columns]
        ).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for column, (content, column_offsets) in enumerate(flat_columns):
        output[
            concat_ranges(byte_offsets[column:-1:n_columns], np.diff(column_offsets))
        ] = content
    formatted = pa.LargeStringArray.from_buffers(
        len(conv_offsets) - 1,
        pa.py_buffer(byte_offsets[conv_offsets * n_columns]),
        buffer,
    )

    char_offsets = sizes_to_offsets(
        np.column_stack([pc.utf8_length(column) for column in columns]).ravel()
    )
    conv_starts = char_offsets[conv_offsets * n_columns][parent_indices(conv_offsets)]
    spans = [
        (char_offsets[column:-1:n_columns] - conv_starts)[is_loss_turn]
        for column in (text_column, text_column + 1)
    ]
    loss = pa.ListArray.from_arrays(
        sizes_to_offsets(is_loss_turn)[conv_offsets],
        pa.StructArray.from_arrays(spans, ["start", "end"]),
    )
    return formatted, loss


def _escape_markers(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(texts, "<\\", "<\\\\"), "<|", "<\\|"
    )


def _compute_digests(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]]) for span in part["loss"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

"""Document table helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sizing import broadcast_if, can_broadcast
from moodstream.sources.scratch import checkpoint_df

NUM_FOLDS = 5


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` from the rows with a non-null id."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of five deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def file_order_key() -> Column:
    """Return a sort key that restores the row order of the source files, which Spark does not read in order."""
    file_name = F.input_file_name()
    sort_keys = (
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return F.struct(
        *(key.alias(f"level_{level}") for level, key in enumerate(sort_keys))
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and broadcast it if it is small enough, to avoid shuffling the texts."""
    df = checkpoint_df(df)
    return broadcast_if(can_broadcast(df), df)

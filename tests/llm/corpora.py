"""Builders for small test corpora. All text is synthetic."""

import itertools
import random
import re
import string

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from tests.building import make_df

# Run the same property-based test examples every time, regardless of machine load.
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "a b block bucket buckets component_id count digest doc_key found held_out ids kept matches n_tokens offset part "
    "place position quality query_id rank row score shingles size slot spans start tokens turns words odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "İ \N{KELVIN SIGN} ß ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \U0001f3c0\xa0joined \x00 nul",
    "<|endoftext|> it's",
]

_SYLLABLES = "ka lo mi nu pe ra si to vu wé xi yo za bü de fi".split()
_WORDS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_WORDS) + 1))
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate text with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    )


def junk(seed):
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word."""
    words = generate_text(seed, 60).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{max(words, key=len)} " * 60,
    ][seed % 3]


def edited(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples.

    The remaining schema fields are null, and `CONFLICTING_COLUMNS` are added to expose name collisions.
    """
    padded_rows = [
        (doc_id, text, None, *(source or [None]), None)
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_recorded_rows(folder, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def shingles(words, size):
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Detect credentials in documents with regular expressions and a trigram index, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.once import let
from moodstream.llm.corpus import prepare_lookup, sanitize_text
from moodstream.llm.trigrams import (
    MATCH_ALL,
    document_key,
    search_index,
    trigram_index,
    trigram_query,
)


@dataclass(frozen=True)
class Rule:
    """A Java regex that must not match the empty string. Matches need at least `min_length` characters in `group`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of widely used keys and tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]{4,}@"),
)

_SPANS_SCHEMA = "array<struct<start: bigint, rule: int, kind: string, end: bigint>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start` and exclusive `end` in code points), sorted by start, then rule.

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap. A rule runs
    only on texts that satisfy its trigram query, or on all texts if it has none. `index` is a precomputed
    `trigram_index` of the same rows. Texts are never truncated, and a null or empty text has no spans.
    Returns one row per input row, including duplicates and rows with a null id.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    candidates = prepare_lookup(
        search_index(trigram_index(docs) if index is None else index, queries)
    )
    texts = docs.select(
        "doc_id", document_key().alias("doc_key"), sanitize_text().alias("text")
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    spans_per_rule = (
        F.when(
            F.lit(True) if query == MATCH_ALL else F.col("satisfies")[i],
            _find_spans(rule, i),
        ).otherwise(empty_spans)
        for i, (rule, query) in enumerate(zip(rules, queries))
    )
    sorted_spans = F.sort_array(F.concat(empty_spans, *spans_per_rule))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.join(candidates, "doc_key", "left").select(
        "doc_id", spans.alias("spans")
    )


def _find_spans(rule: Rule, rule_index: int) -> Column:
    """Return a rule's match spans, deriving offsets from the cumulative lengths of matches and the gaps between."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("bigint"))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), group))

    def to_span(match: Column) -> Column:
        fields = {
            "start": match.end - match.size,
            "rule": F.lit(rule_index),
            "kind": F.lit(rule.kind),
            "end": match.end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split("text", rule.pattern), 1, F.size(match_lengths))
        )
        end_offsets = let(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length),
            _cumulative_sum,
        )
        group_lengths = get_match_lengths(rule.group) if rule.group else match_lengths
        matches = F.arrays_zip(
            match_lengths.alias("size"),
            end_offsets.alias("end"),
            group_lengths.alias("checked"),
        )
        valid_spans = F.transform(
            F.filter(matches, lambda match: match.checked >= rule.min_length), to_span
        )
        return F.when(F.size(match_lengths) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(get_match_lengths(0), build_spans)


def _cumulative_sum(values: Column) -> Column:
    """Compute an array's cumulative sum in chunks of sqrt(n) elements, because each append copies the array."""
    zero = F.lit(0).cast("bigint")
    chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def prefix_sums(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(chunk_sums, zero), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    prefix_sums(chunk, offset), 2, chunk_size
                ),
            )
        )

    chunk_starts = F.sequence(F.lit(1), F.size(values), chunk_size)
    return let(
        F.transform(chunk_starts, lambda start: F.slice(values, start, chunk_size)),
        accumulate_chunks,
    )

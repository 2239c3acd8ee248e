"""An inverted trigram index for prefiltering regex searches (Cox, "Regular Expression
Matching with a Trigram Index", 2012).

A pattern is compiled to a Boolean trigram query that every matching text satisfies. The index and queries use
lowercase ASCII only, so a query may return false positives but never false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.corpus import sanitize_text

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8

# Patterns are parsed in Python but run by Spark as Java regexes. These escapes and classes differ between the two.
_UNSUPPORTED_ESCAPE_PATTERN = re.compile(r"(?![bBdDsSwWfnrtx])[A-Za-z0-9]")
_UNSUPPORTED_CLASS_PATTERN = re.compile(r"\[\^?\]|\[[^\]]*(?:\[|&&|\|\||--|~~)")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR query over `parts`, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds[T: (Column, bool)](self, has_trigram: Callable[[str], T]) -> T | bool:
        """Evaluate the query using a predicate that checks whether a text contains a trigram."""
        values = [
            has_trigram(part) if isinstance(part, str) else part.holds(has_trigram)
            for part in self.parts
        ]
        return (
            reduce(operator.and_ if self.needs_all else operator.or_, values)
            if values
            else True
        )


MATCH_ALL = TrigramQuery(True, ())

# The result of analyzing a subpattern: the set of all strings it can match, or a trigram query as a fallback.
_MatchInfo = set[str] | TrigramQuery


def trigram_query(pattern: str) -> TrigramQuery:
    """Build the prefilter query for a regex, or `MATCH_ALL` if it requires no trigram or uses Java-specific syntax."""
    if any(
        map(_UNSUPPORTED_ESCAPE_PATTERN.match, _ESCAPE_PATTERN.findall(pattern))
    ) or _UNSUPPORTED_CLASS_PATTERN.search(_ESCAPE_PATTERN.sub("_", pattern)):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern.encode("ascii"))))
    except (re.error, UnicodeEncodeError):
        return MATCH_ALL


def document_key() -> Column:
    """Return a row's hash key in the index. Colliding rows share postings, which can only add false positives."""
    return F.xxhash64("doc_id", sanitize_text())


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build the (`trigram`, `doc_key`) postings for all documents.

    For repeated searches, store the result sorted by trigram. If it is queried directly, only the postings the
    search needs are materialized, because Spark pushes the filter down below the shuffle.
    """
    ascii_text = F.lower(F.regexp_replace(sanitize_text(), r"[^\x00-\x7F]+", "?")).cast(
        "binary"
    )
    texts = docs.select(document_key().alias("doc_key"), ascii_text.alias("text"))
    starts = texts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("text") - 2, F.lit(1)))),
    )
    # `substring` takes constant time on binary columns, but scans from the start on string columns.
    return starts.select(
        F.substring("text", F.col("start"), 3).cast("string").alias("trigram"),
        "doc_key",
    ).distinct()


def search_index(index: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return each `doc_key` matching any query other than `MATCH_ALL`, with one Boolean per query in `satisfies`."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    doc_trigrams = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("doc_key")
        .agg(F.collect_set("trigram").alias("held"))
    )
    predicates = [
        F.lit(
            query != MATCH_ALL
            and query.holds(lambda trigram: F.array_contains("held", trigram))
        )
        for query in queries
    ]
    results = doc_trigrams.select(
        "doc_key", F.array(*predicates).cast("array<boolean>").alias("satisfies")
    )
    return results.filter(F.array_contains("satisfies", True))


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required, strings = [], {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            required, strings = [*required, strings, match_info], {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            required, strings = [*required, strings], match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return (
        _combine_queries(True, map(_as_query, [*required, strings]))
        if required
        else strings
    )


def _analyze_node(opcode: int, operand: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if operand < 128:
            return {chr(operand).lower()}
        case syntax.RANGE:
            return _merge_alternatives(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(operand[0], operand[1] + 1)
                ],
                _MAX_CHAR_CLASS_SIZE,
            )
        case syntax.IN:
            return _merge_alternatives(
                [_analyze_node(*member) for member in operand], _MAX_CHAR_CLASS_SIZE
            )
        case syntax.BRANCH:
            return _merge_alternatives(
                list(map(_analyze_sequence, operand[1])), _MAX_STRINGS
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives(
                    [{""}, _analyze_sequence(body)], _MAX_STRINGS
                )
            unrolled = _analyze_sequence(list(body) * min(min_repeats, 3))
            return unrolled if min_repeats == max_repeats <= 3 else _as_query(unrolled)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _merge_alternatives(branches: list[_MatchInfo], max_strings: int) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= max_strings
    ):
        return strings
    return _combine_queries(False, map(_as_query, branches))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    # A string that contains another alternative is redundant: any text matching it also matches the substring.
    minimal = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _combine_queries(
        False,
        (
            _combine_queries(True, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal
        ),
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | str]
) -> TrigramQuery:
    distinct = dict.fromkeys(parts)
    if not needs_all and MATCH_ALL in distinct:
        return MATCH_ALL
    clauses = tuple(part for part in distinct if part != MATCH_ALL)
    return (
        clauses[0]
        if len(clauses) == 1 and isinstance(clauses[0], TrigramQuery)
        else TrigramQuery(needs_all, clauses)
    )

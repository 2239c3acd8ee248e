"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.llm import queries
from moodstream.llm.secret_scan import RULES, Rule, find_secrets
from moodstream.llm.trigrams import (
    MATCH_ALL,
    search_index,
    trigram_index,
    trigram_query,
)
from moodstream.sources.scratch import written
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    get_physical_plan,
    generate_text,
    read_recorded_rows,
)

# The base rules in their conventional form: match first, then filter by minimum length.
REFERENCE_RULES = (
    RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
    *RULES[3:],
)

TEXTS_WITH_SECRETS = [
    f"é\U0001f3c0 PassWord' = \"{'ab12' * 8}\" API_KEY:abcdef apikey=short secret=\nabcdefgh, to\u212aen=abcdefgh",
    f"token=token:abcdefg AKIA{'X' * 15} AKIAAKIA{'7' * 12} {'f' * 23} {'0' * 24}G{'1' * 25} AKIA{'2' * 24}",
    f"-----BEGIN TEST PRIVATE KEY----- ghp_{'x' * 36} xoxb-{'x' * 10} AIza{'x' * 35} sk_live_{'x' * 24}",
    f"eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8} https://someone:madeup@example.com",
    f"{generate_text(1, 50_000)} passwd=at-the-end",
    "é token=abcdef;" * 3_000,
]


def reference_secret_spans(text):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(REFERENCE_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def passes_trigram_filter(pattern, text):
    return trigram_query(pattern).holds(lambda trigram: trigram in text.lower())


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "cab", "[ab]", "[^a]", "[a-z]", ".", r"\.", "(?:)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])).map(
            "(?:{0[0]}){0[1]}".format
        ),
    ),
    max_leaves=6,
)


@settings(DETERMINISTIC_SETTINGS, max_examples=150)
@given(PATTERNS, st.data())
def test_trigram_filter_has_no_false_negatives(pattern, data):
    assert passes_trigram_filter(
        pattern, data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB.z"))
    )


def test_trigram_filter_rejects_non_matches_or_falls_back_to_match_all():
    assert passes_trigram_filter(
        "(?i)api_?key|gh[ps]_", "an APIKEY"
    ) and passes_trigram_filter("(?i)api_?key|gh[ps]_", "ghs_")
    assert not passes_trigram_filter("(?i)api_?key|gh[ps]_", "api key ghx_")
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for (
        pattern
    ) in r"abc|d (abc)? \p{L}abc \Qabc\E [a[b]]cde [a-c&&b]de ab(?i)cde é+abc a\vb".split():
        assert trigram_query(pattern) == MATCH_ALL


def test_spans_match_full_scan_for_edge_cases_and_duplicate_rows(spark):
    rows = [
        *enumerate(TEXTS_WITH_SECRETS + EDGE_CASE_TEXTS),
        (0, TEXTS_WITH_SECRETS[0]),
        (0, TEXTS_WITH_SECRETS[1]),
        (None, TEXTS_WITH_SECRETS[0]),
    ]
    expected = [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    spans_df = find_secrets(documents(spark, rows))
    assert_same_rows(collect_sorted_rows(spans_df), expected)
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop", get_physical_plan(spans_df)
    )


def test_persisted_index_supports_new_rules(spark):
    docs_df = documents(
        spark, enumerate(["door PIN-1234", "pin-less", "a spin in-doors", "nothing"])
    )
    index_df = written(trigram_index(docs_df))
    rule = Rule("pin", r"PIN-\d{4}")
    assert search_index(index_df, [trigram_query(rule.pattern)]).count() == 3
    spans_df = find_secrets(docs_df, [rule], index_df).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert collect_sorted_rows(spans_df) == [(0, "pin", 5, 13)]


def test_handles_empty_input_and_no_indexable_rules(spark):
    assert find_secrets(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        find_secrets(documents(spark, [(1, "a" * 24)]), RULES[2:3])
    ) == [(1, reference_secret_spans("a" * 24))]


@pytest.mark.recorded
def test_corpus_counts_and_digests_match_full_scan(spark, corpus):
    def summarize_spans(doc_id, text):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in reference_secret_spans(text)
        ]
        base_kinds = ("assign:", "access:", "hex:")
        digest = hashlib.sha256(
            ",".join(span for span in spans if span.startswith(base_kinds)).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in base_kinds),
            digest,
            ",".join(spans),
        )

    expected = [summarize_spans(*row) for row in read_recorded_rows(corpus)]
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_sorted_rows(queries.secret_spans(spark, corpus)), expected)

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from moodstream.llm import licenses, queries
from moodstream.llm.containment import containment_join
from moodstream.llm.licenses import (
    PHRASES,
    SENTENCE_END_PATTERN,
    TEMPLATES,
    scan_licenses,
)
from moodstream.sources.scratch import written
from tests.building import evaluate_on_texts, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    get_physical_plan,
    generate_text,
    read_recorded_rows,
)

NOTICES = [
    "MIT-LICENSE, mit. License; submit license; MİT license; apache licenses",
    "// Permission is hereby granted, free of cost, to any person\n// obtaining a copy of this software and files.",
    "The GNU Lesser General Public License applies. All rights reserved. All rights reserved.",
    "All of it. Rights are reserved.\n\nReleased under the BSD license.",
    f"{generate_text(1, 60_000)}. Licensed under CC BY-NC 4.0. Apache License",
]


def reference_license_scan(rows):
    for doc_id, text in rows:
        words = plain_words(text)
        phrase_matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        blocks = [
            set(plain_words(block))
            for block in re.split(SENTENCE_END_PATTERN, text or "", flags=re.ASCII)
        ]
        templates = [
            (label, set(plain_words(template))) for label, template in TEMPLATES
        ]
        template_matches = [
            (len(tokens & block) / len(tokens), label)
            for block in blocks
            for label, tokens in templates
        ]
        template_matches = [match for match in template_matches if match[0] >= 0.9]
        starts = [start for start, _ in phrase_matches]
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (phrase_matches, phrase_matches + template_matches)
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        yield doc_id, len(words), len(phrase_matches), *start_bounds, *labels, max(
            template_matches, default=[0.0]
        )[0], len(template_matches)


@pytest.fixture
def text_pass_plan(spark, monkeypatch):
    """Return the physical plan of the only step that scans the document text."""
    plans = []

    def capture_plan_and_write(df):
        plans.append(get_physical_plan(df))
        return written(df)

    monkeypatch.setattr(licenses, "written", capture_plan_and_write)
    scan_licenses(documents(spark, [(1, NOTICES[0])]))
    (plan,) = plans
    return plan


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    tokens = list("abcdefghijklmnop")
    blocks, templates = (
        [
            (
                row_id,
                sorted(set(rng.choices(tokens, range(1, 17), k=rng.randrange(12)))),
            )
            for row_id in range(count)
        ]
        for count in (300, 25)
    )
    scores = [
        (b, t, len(set(block) & set(template)) / len(template))
        for b, block in blocks
        for t, template in templates
        if template
    ]
    result_df = containment_join(
        spark.createDataFrame(
            [*blocks, (-1, None)], "block_id bigint, tokens array<string>"
        ),
        spark.createDataFrame(
            [*templates, (-1, None), (-2, ["z"])],
            "template_id bigint, tokens array<string>",
        ),
        threshold,
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [row for row in scores if row[2] >= threshold]
    )


@pytest.mark.parametrize(
    "max_inline_words", [1000, 0], ids=["narrowed in the plan", "joined"]
)
def test_scan_matches_reference_for_edge_cases_and_duplicate_rows(
    spark, max_inline_words
):
    rows = [
        *enumerate(NOTICES + EDGE_CASE_TEXTS),
        (2, NOTICES[2]),
        (2, NOTICES[0]),
        (None, NOTICES[1]),
    ]
    result_df = scan_licenses(documents(spark, rows), max_inline_words=max_inline_words)
    expected = list(reference_license_scan(rows))
    assert [row[6] for row in expected[:5]] == [
        "mit",
        "mit",
        "gpl,lgpl,reserved",
        "",
        "apache,cc-by-nc",
    ]
    assert_same_rows(collect_sorted_rows(result_df.drop("links")), expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_lowercasing_uses_translate_only_for_non_ascii_sentences(text_pass_plan):
    assert re.search(
        r"THEN lower\(lambda \S+\) ELSE translate\(lambda ", text_pass_plan
    )
    assert text_pass_plan.count("translate(") == 1


def test_sentences_with_only_common_words_are_pruned_before_join(spark, monkeypatch):
    candidate_blocks = []

    def containment_join_spy(blocks_df, *args):
        candidate_blocks.extend(
            collect_sorted_rows(blocks_df.filter("size(tokens) > 0").select("block"))
        )
        return containment_join(blocks_df, *args)

    monkeypatch.setattr(licenses, "containment_join", containment_join_spy)
    docs_df = documents(
        spark,
        [
            (
                1,
                "This is the end of it. All of you can go. All rights reserved. It is free.",
            )
        ],
    )
    (result,) = scan_licenses(docs_df).collect()
    assert (result.n_words, result.links) == (17, [(2, "reserved", 1.0)])
    assert candidate_blocks == [(2,)]


@pytest.mark.parametrize("threshold", [0.1, 0.6, 0.7, 1.0])
def test_template_matches_at_threshold_regardless_of_which_words_are_missing(
    spark, threshold
):
    words = ["a", "bb", "ccc", "ddd", "eeeee"]
    blocks = [
        subset for size in range(6) for subset in itertools.combinations(words, size)
    ]
    docs_df = documents(spark, [(1, ". ".join(map(" ".join, blocks)))])
    templates_df = make_df(
        spark, "label STRING, text STRING", [("own", " ".join(words))]
    )
    (result,) = scan_licenses(docs_df, templates_df, threshold).collect()
    scores = [
        (index, "own", len(block) / len(words)) for index, block in enumerate(blocks)
    ]
    assert result.links == [row for row in scores if row[2] >= threshold]


def test_words_are_extracted_once_and_consumed_in_same_plan_node(text_pass_plan):
    assert (
        text_pass_plan.count("regexp_extract_all(")
        == text_pass_plan.count("array_contains(")
        == 1
    )
    (plan_node,) = (
        line
        for line in text_pass_plan.splitlines()
        if re.search("flatten|array_distinct", line)
    )
    assert "regexp_extract_all(" in plan_node


def test_sentences_split_on_punctuation_before_whitespace_or_on_blank_lines(spark):
    texts = ["".join(chars) for chars in itertools.product(".!? \r\na\xa0", repeat=5)]
    actual = evaluate_on_texts(
        spark, lambda text: F.split(text, SENTENCE_END_PATTERN), texts
    )
    assert actual == [
        re.split(r"[.!?]\s|\n\s*\n", text, flags=re.ASCII) for text in texts
    ]


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    delimiters = [*map(chr, range(256)), " ", "￿", "\U0001f3c0"]
    rows = [
        *enumerate(
            f"MIT{char}License. ALL{char}rights{char}{char}reserved"
            for char in delimiters
        )
    ]
    assert_same_rows(
        collect_sorted_rows(scan_licenses(documents(spark, rows)).drop("links")),
        reference_license_scan(rows),
    )

    templates_df = make_df(
        spark,
        "label STRING, text STRING",
        [("keep", "Keep out"), ("study", "Étude only")],
    )
    texts = ["KEEP OUT. ÉTUDE ONLY", "\N{KELVIN SIGN}eep out. étude only"]
    result_df = scan_licenses(documents(spark, enumerate(texts)), templates_df)
    assert collect_sorted_rows(result_df.select("doc_id", "labels")) == [
        (0, "keep,study"),
        (1, ""),
    ]


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = make_df(
        spark, "doc_id BIGINT, text BINARY", [(1, b"\xff MIT\xc3 License. MIT License")]
    )
    (result,) = scan_licenses(docs_df).collect()
    assert (result.n_words, result.n_base, result.first_word) == (5, 1, 3)


def test_custom_block_delimiter_matches_lowercased_text(spark):
    docs_df = documents(spark, [(1, "All rights<BR>reserved<Br>All rights reserved")])
    (result,) = scan_licenses(docs_df, block_end="<br>").collect()
    assert (result.n_words, result.links) == (6, [(2, "reserved", 1.0)])


def test_ignores_duplicate_and_invalid_custom_templates(spark):
    templates = [
        ("house", "For staff only"),
        ("house", "for STAFF only!"),
        (None, "staff"),
        ("blank", "..."),
        ("none", None),
    ]
    docs_df = documents(spark, [(1, "Hello. Only for our staff.")])
    (result,) = scan_licenses(
        docs_df, make_df(spark, "label STRING, text STRING", templates)
    ).collect()
    assert (result.labels, result.links) == ("house", [(1, "house", 1.0)])


def test_custom_phrases_with_shared_or_distinct_suffixes_match_without_templates(spark):
    phrases = {"staff only": "staff", "members only": "club", "secret": "secret"}
    docs_df = documents(
        spark, [(1, "Staff. Only a secret. Members only"), (2, "Secret"), (3, None)]
    )
    result_df = scan_licenses(
        docs_df, make_df(spark, "label STRING, text STRING", []), phrases=phrases
    )
    expected = [
        (1, 3, 0, 4, "club,secret,staff"),
        (2, 1, 0, 0, "secret"),
        (3, 0, None, None, ""),
    ]
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "n_base", "first_word", "last_word", "labels")
        )
        == expected
    )


def test_empty_documents_and_templates_return_no_rows(spark):
    assert (
        scan_licenses(
            documents(spark, []), make_df(spark, "label STRING, text STRING", [])
        ).collect()
        == []
    )


@pytest.mark.recorded
def test_corpus_scan_matches_reference(spark, corpus):
    actual = collect_sorted_rows(queries.license_scan(spark, corpus).drop("links"))
    assert_same_rows(actual, reference_license_scan(read_recorded_rows(corpus)))
    assert {"apache", "cc-by-nc", "gpl", "mit", "reserved"} <= {
        row[6] for row in actual
    }

import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.operators.scoring import (
    LexiconScorer,
    score_sentiment,
    score_with_functions,
)
from moodstream.schemas import LEXICON, SCORE_FIELDS
from moodstream.sources.lexicon import read_lexicon
from tests.building import LEXICON_ROWS, make_df

PHRASES = {
    "great game": (0.8, "Positive", 0.7, "Subjective"),
    "tip-off at eight": (0.0, "Neutral", 0.0, "Objective"),
    "not good": (-0.3, "Negative", 0.5, "Subjective"),
    "not... 99 good": (-0.3, "Negative", 0.5, "Subjective"),
    "not a good game": (0.6, "Positive", 0.5, "Subjective"),
    "never not good": (-0.3, "Negative", 0.5, "Subjective"),
    "very good": (0.9, "Positive", 0.75, "Subjective"),
    "VERY TERRIBLE!": (-1.0, "Negative", 1.0, "Subjective"),
    "isn’t very bad": (0.45, "Positive", 0.75, "Subjective"),
    "slightly odd call": (0.0, "Neutral", 0.3, "Objective"),
    "good start, bad finish": (0.0, "Neutral", 0.5, "Subjective"),
    "slow slow slow good": (0.0, "Neutral", 0.35, "Objective"),
    "pretty good": (0.455, "Positive", 0.775, "Subjective"),
    "halfway top notch": (0.0, "Neutral", 0.0, "Objective"),
    "filler " * 20_000 + "solid": (0.3, "Positive", 0.2, "Objective"),
    "": (0.0, "Neutral", 0.0, "Objective"),
    None: (0.0, "Neutral", 0.0, "Objective"),
}


def scores(spark, scorer, texts):
    scored_df = scorer(make_df(spark, "number INT, text STRING", enumerate(texts)))
    return [
        tuple(row)[1:]
        for row in sorted(scored_df.select("number", *SCORE_FIELDS).collect())
    ]


def in_32_bits(values):
    return tuple(
        value if isinstance(value, str) else float(np.float32(value))
        for value in values
    )


def reference_score(text):
    """Compute the expected polarity and subjectivity by applying the lexicon rules in exact arithmetic."""
    entries = {word: weights for word, *weights in LEXICON_ROWS}
    tokens = ["", "", *re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower())]
    token_scores = []
    for prev_prev_token, prev_token, token in zip(tokens, tokens[1:], tokens[2:]):
        polarity, subjectivity, _ = entries.get(token, [None] * 3)
        if polarity is None or subjectivity is None:
            continue
        intensity = entries.get(prev_token, [None] * 3)[2]
        scale = Fraction(intensity or 1000, 1_000_000)
        negator = prev_prev_token if intensity else prev_token
        negation_factor = (
            Fraction(-1, 2)
            if negator in ("no", "not", "never") or negator.endswith("n't")
            else 1
        )
        token_scores.append(
            (
                max(-1, min(1, polarity * scale)) * negation_factor,
                min(1, subjectivity * scale),
            )
        )
    return [
        float(sum(values) / len(token_scores)) for values in zip(*token_scores)
    ] or [0.0, 0.0]


@pytest.mark.parametrize("max_inline_words", [1000, 3], ids=["in the plan", "joined"])
def test_lexicon_rules(spark, lexicon, max_inline_words):
    scorer = LexiconScorer(lexicon, max_inline_words)
    assert scorer.row_wise == (max_inline_words == 1000)
    assert (
        scores(spark, scorer, [*PHRASES, *PHRASES])
        == [*map(in_32_bits, PHRASES.values())] * 2
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [row[0] for row in LEXICON_ROWS] + ["not", "Don't", "game", ","]
            )
        ).map(" ".join),
        min_size=30,
    )
)
def test_scores_match_reference_implementation_and_stay_in_range(spark, scorer, texts):
    actual = [
        (polarity, subjectivity)
        for polarity, _, subjectivity, _ in scores(spark, scorer, texts)
    ]
    assert actual == [in_32_bits(reference_score(text)) for text in texts]
    assert all(
        -1 <= polarity <= 1 and 0 <= subjectivity <= 1
        for polarity, subjectivity in actual
    )


def test_empty_lexicon_scores_text_as_neutral(spark):
    assert scores(spark, LexiconScorer(make_df(spark, LEXICON, [])), ["great"]) == [
        (0.0, "Neutral", 0.0, "Objective")
    ]


def test_builtin_lexicon_has_unique_words_and_classifies_common_phrases(spark):
    lexicon = read_lexicon(spark)
    words = [row.word for row in lexicon.collect()]
    assert len(words) == len(set(words))
    texts = ["What an amazing finish", "That wasn't very good", "Tip-off is at eight"]
    labels = [
        label
        for _, label, _, _ in scores(
            spark, lambda posts_df: score_sentiment(posts_df, lexicon), texts
        )
    ]
    assert labels == ["Positive", "Negative", "Neutral"]


def test_failing_scoring_function_defaults_only_its_own_score_to_zero(spark):
    def score_posts(posts_df):
        return score_with_functions(posts_df, float, lambda text: 1 / len(text))

    assert scores(spark, score_posts, ["-1", "oops", "", None, "nan ", "1e-60   "]) == [
        (-1.0, "Negative", 0.5, "Subjective"),
        (0.0, "Neutral", 0.25, "Objective"),
        (0.0, "Neutral", 0.0, "Objective"),
        (0.0, "Neutral", 0.0, "Objective"),
        (0.0, "Neutral", 0.25, "Objective"),
        (0.0, "Neutral", 0.125, "Objective"),
    ]

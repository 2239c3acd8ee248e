"""Post text cleaning and tokenization into words, hashtags and scoring tokens."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex patterns, in which whitespace means only space, tab, LF, VT, FF and CR.
URL_PATTERN = r"http\S+"
EXTRA_WHITESPACE_PATTERN = r"\s\s+|[\t-\r]"  # Any whitespace run except a single space, which needs no replacement.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?"

# Tokens that negate the sentiment of what follows.
NEGATORS = ("no", "not", "never")
NEGATING_SUFFIX = "n't"


def strip_urls(text: Column) -> Column:
    """Remove URLs, matched as a lowercase `http` (even mid-word) followed by non-whitespace characters."""
    return F.regexp_replace(text, URL_PATTERN, "")


def flatten_newlines(text: Column) -> Column:
    """Replace each CR and LF with a space, leaving other whitespace unchanged."""
    return F.translate(text, "\r\n", "  ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace, including line breaks, with a single space. Does not trim."""
    return F.regexp_replace(text, EXTRA_WHITESPACE_PATTERN, " ")


def clean_text(text: Column) -> Column:
    """Normalize text for scoring and storage by removing URLs and collapsing whitespace."""
    return collapse_whitespace(strip_urls(text))


def preview(text: Column, length: int = 40) -> Column:
    """Return a snippet for logs and tables: the first `length` code points, always followed by `...`."""
    return F.concat_ws("", F.substring(text, 1, length), F.lit("..."))


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check for the keyword as a case-insensitive literal substring, including inside words and URLs."""
    return F.lower(text).contains(F.lower(F.lit(keyword)))


def words(text: Column) -> Column:
    """Extract lowercased runs of Unicode letters and digits. Null text yields an empty array."""
    return _extract_lowercase_matches(text, WORD_PATTERN, 0)


def extract_words(text: str) -> list[str]:
    """Tokenize a Python string, such as a search query, the same way as `words`."""
    runs = groupby(text, lambda character: character.isalpha() or character.isdecimal())
    return ["".join(run).lower() for is_word, run in runs if is_word]


def hashtags(text: Column) -> Column:
    """Extract distinct hashtags, lowercased and without the `#`. Null text yields an empty array."""
    return F.array_distinct(_extract_lowercase_matches(text, HASHTAG_PATTERN, 1))


def tokens(text: Column) -> Column:
    """Tokenize English text for lexicon matching, keeping contractions intact. Null text yields an empty array."""
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("\u2019"), F.lit("'")
    )
    return F.regexp_extract_all(normalized, F.lit(TOKEN_PATTERN), 0)


def is_negator(token: Column) -> Column:
    """Check whether a token negates what follows it; false for null."""
    return F.coalesce(
        token.isin(*NEGATORS) | token.endswith(NEGATING_SUFFIX), F.lit(False)
    )


def _extract_lowercase_matches(text: Column, pattern: str, group: int) -> Column:
    # Match before lowercasing, which can add combining marks that are not letters (e.g. for U+0130).
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)
    return F.transform(matches, lambda match: F.lower(match))

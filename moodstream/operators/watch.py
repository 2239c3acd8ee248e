"""Apply multiple keyword and language filters to a single feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.lookup import nested_literal
from moodstream.functions.once import let, with_columns_once
from moodstream.functions.sentiment import label_counts, post_count
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, collect_if_small
from moodstream.functions.times import hour_start
from moodstream.operators import feed
from moodstream.operators.anchors import AnchoredRules
from moodstream.operators.posts import clean_posts
from moodstream.operators.scoring import Scorer
from moodstream.schemas import NEGATIVE, POSITIVE

MAX_INLINE_TERMS = 500
_ANCHOR_LENGTH = 4


class WatchTerms:
    """Matcher for a `schemas.WATCH_TERM` table: literal keywords, each with a required language or null for any.

    Small term lists are inlined and checked against every text. With larger lists, a text is only checked
    against terms whose prefix it contains. In both cases, call `screen` and then `route`, and apply
    any transformations that should run once per post between the two.
    """

    def __init__(
        self,
        terms: DataFrame,
        max_inline_terms: int = MAX_INLINE_TERMS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        valid_terms = terms.filter(F.col("keyword") != "").select(
            "term_id", F.lower("keyword").alias("keyword"), "lang"
        )
        term_rows = collect_if_small(valid_terms, max_inline_terms)
        self._inline = self._anchored = None
        if term_rows is not None:
            self._inline = nested_literal(
                [term.asDict() for term in term_rows],
                f"array<{valid_terms.schema.simpleString()}>",
            )
        else:
            anchor = F.substring("keyword", 1, _ANCHOR_LENGTH).alias("anchor")
            rules = valid_terms.select(F.struct("*").alias("term"), anchor)
            self._anchor_lengths = rules.agg(F.collect_set(F.length("anchor"))).first()[
                0
            ]
            self._anchored = AnchoredRules(rules, max_broadcast_bytes)

    def screen(self, posts: DataFrame) -> DataFrame:
        """Derive `clues` for `route` from each post's raw text, row by row. With inlined terms, drop non-matches."""
        if self._anchored:
            return posts.withColumn(
                "clues", F.struct(F.lower("text").alias("text"), "langs")
            )
        matched_terms = let(
            F.lower("text"),
            lambda text: F.filter(
                self._inline, lambda term: _matches_term(text, F.col("langs"), term)
            ),
        )
        return with_columns_once(posts, clues=matched_terms["term_id"]).filter(
            F.size("clues") > 0
        )

    def route(self, screened: DataFrame) -> DataFrame:
        """Return one row per screened post and matching `term_id`."""
        if not self._anchored:
            return screened.withColumn("term_id", F.explode("clues")).drop("clues")
        text = F.col("clues.text")
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in self._anchor_lengths
        )
        candidates = self._anchored.candidates(screened, F.concat(*ngrams), "seq")
        matched = candidates.filter(
            _matches_term(text, F.col("clues.langs"), F.col("term"))
        )
        return matched.withColumn("term_id", F.col("term.term_id")).drop(
            "term", "clues"
        )


def term_sentiment(events: DataFrame, terms: WatchTerms, scorer: Scorer) -> DataFrame:
    """Aggregate post counts and sentiment per watch term and event-time hour. Each post is scored only once."""
    scored = scorer(
        clean_posts(terms.screen(feed.extract_new_posts(events)), F.col("feed_time"))
    )
    return (
        terms.route(
            feed.deduplicate_events(
                scored, "clues", hour_start("ts"), "polarity_v", "polarity"
            )
        )
        .groupBy("term_id", "hour_start")
        .agg(
            post_count(),
            *label_counts("polarity", POSITIVE, NEGATIVE),
            F.avg("polarity_v").alias("avg_polarity"),
        )
    )


def _matches_term(lower_text: Column, langs: Column, term: Column) -> Column:
    return lower_text.contains(term["keyword"]) & (
        term["lang"].isNull() | F.array_contains(langs, term["lang"])
    )

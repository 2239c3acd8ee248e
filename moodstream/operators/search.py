"""Full-text search over points: ad hoc queries, saved searches, phrase matching and BM25 ranking.

A word is a sequence of Unicode letters or digits. All matching is case-insensitive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.once import with_columns_once
from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import avg_polarity
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, broadcast_if, can_broadcast
from moodstream.functions.text import words, extract_words
from moodstream.operators.anchors import AnchoredRules
from moodstream.operators.dashboard import filter_tags
from moodstream.schemas import NEGATIVE
from moodstream.sources.scratch import written

POSTING_FIELDS = ("word", "point_id", "uses", "first_position", "text_words")

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Spark sizes tasks by compressed shuffle bytes, but in-memory postings are tens of times larger than their text.
INDEXING_TASK_BYTES = 4 * 2**20

_MIN_TASK_BYTES = 2**16
_MIN_TEXT_BYTES = 16


def search_posts(
    points: DataFrame, terms: str | Sequence[str], polarity: str | None = None
) -> DataFrame:
    """Return points containing every word in `terms`, optionally filtered by polarity. Empty queries match nothing."""
    text = F.col("text")
    query_words = search_words(terms)
    candidates = filter_tags(points, polarity_cat=polarity).filter(
        F.lit(bool(query_words))
    )
    # Prefilter by substring so few texts need tokenising. ASCII only: other case mappings can depend on context.
    for word in filter(str.isascii, query_words):
        candidates = candidates.filter(F.lower(text).contains(word))
    return candidates.filter(_contains_all(words(text), F.lit(query_words)))


class SavedSearches:
    """Matcher for a `schemas.SAVED_SEARCH` table. Each search only checks points that contain its longest word."""

    def __init__(
        self, searches: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._searches = searches
        longest = F.array_max(
            F.transform(
                "search_words",
                lambda word: F.struct(F.length(word), word.alias("word")),
            )
        )
        self._rules = AnchoredRules(
            _parse_searches(searches).withColumn("anchor", longest["word"]),
            max_broadcast_bytes,
        )

    def words(self) -> DataFrame:
        """Return one row per `search_id` and distinct `word`, with the search's distinct word count as `needed`."""
        distinct_words = F.array_distinct("search_words")
        required_count = F.size(distinct_words).alias("needed")
        word = F.explode(distinct_words).alias("word")
        return _parse_searches(self._searches).select("search_id", required_count, word)

    def matches(self, points: DataFrame) -> DataFrame:
        """Return one row per point and `search_id` where the text contains all the search words, in any order."""
        matched = self._candidates(points).filter(
            _contains_all(F.col("text_words"), F.col("search_words"))
        )
        return matched.select("search_id", *points.columns)

    def summary(self, points: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return hit counts, sentiment, last hit time and `extra_aggs` per search, including searches with no hits."""
        hits = self.matches(points).groupBy("search_id")
        totals = hits.agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("polarity_cat") == NEGATIVE).alias("negative_hits"),
            avg_polarity(),
            F.max("point_time").alias("last_time"),
            *extra_aggs,
        )
        return (
            self._searches.select("search_id")
            .join(totals, "search_id", "left")
            .fillna(0, ["hits", "negative_hits"])
        )

    def phrase_matches(self, points: DataFrame) -> DataFrame:
        """Return the count (including overlaps) and first position of exact phrase matches for multi-word searches."""
        phrase = F.col("search_words")
        text = F.col("text_words")

        def get_match_start(word: Column, index: Column) -> Column:
            return F.when(
                (word == phrase[0])
                & (F.slice(text, index + 1, F.size(phrase)) == phrase),
                index + 1,
            )

        candidates = self._candidates(points).filter(F.size(phrase) > 1)
        with_starts = with_columns_once(
            candidates, starts=F.array_compact(F.transform(text, get_match_start))
        )
        return with_starts.filter(F.size("starts") > 0).select(
            "search_id",
            "point_id",
            F.size("starts").alias("occurrences"),
            F.col("starts")[0].alias("first_position"),
        )

    def _candidates(self, points: DataFrame) -> DataFrame:
        tokenised = with_columns_once(points, text_words=words(F.col("text")))
        return self._rules.candidates(
            tokenised, F.col("text_words"), "point_id"
        ).filter(_matches_polarity())


def ranked_search(
    points: DataFrame,
    searches: DataFrame,
    limit: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the top points by BM25 score for each saved search, among those containing any of its words."""
    terms = (
        _parse_searches(searches)
        .withColumn("word", F.explode(F.array_distinct("search_words")))
        .drop("search_words")
    )
    use_broadcast = can_broadcast(terms, max_broadcast_bytes)
    query_words = terms.select("word", F.lit(True).alias("sought")).distinct()

    # Keep each text's first word as well as the query words, so one scan also yields the corpus statistics.
    is_first_word = F.col("first_position") == 1
    occurrences = _explode_words(points, "polarity_cat").join(
        broadcast_if(use_broadcast, query_words), "word", "left"
    )
    postings = written(
        _aggregate_occurrences(
            occurrences.filter(F.col("sought") | (F.col("index") == 0))
        )
    )
    num_docs, avg_doc_len = (
        postings.filter(is_first_word)
        .agg(F.count("*"), F.coalesce(F.avg("text_words"), F.lit(1.0)))
        .first()
    )
    doc_freq = F.count("*")
    matched = postings.filter("sought")
    idf = matched.groupBy("word").agg(
        F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )

    tf, doc_len = F.col("uses"), F.col("text_words")
    term_score = (
        F.col("rarity")
        * (BM25_K1 + 1)
        * tf
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * doc_len / avg_doc_len))
    )
    weighted_terms = terms.join(idf, "word")
    scored = (
        matched.join(
            F.broadcast(weighted_terms) if use_broadcast else written(weighted_terms),
            "word",
        )
        .filter(_matches_polarity())
        .groupBy("search_id", "point_id")
        .agg(F.sum(term_score).alias("relevance"))
    )
    # Rank on scores rounded to nine decimals so floating-point summation order cannot break ties.
    ranked = top_per_group(
        scored,
        ["search_id"],
        [F.rint(F.col("relevance") * 1e9).desc(), "point_id"],
        limit,
    )
    return ranked.select("search_id", "place", "point_id", "relevance")


def build_postings(
    points: DataFrame, *extra_cols: str, tasks: int | None = None
) -> DataFrame:
    """Return `POSTING_FIELDS` and `extra_cols` for each distinct word of each point, ignoring duplicate rows.

    Texts are smaller than their postings, so they are shuffled first and the aggregation needs no further shuffle.
    `tasks` sets the number of partitions and defaults to the result of `estimate_indexing_tasks`.
    """
    texts = points.select("point_id", "text", *extra_cols).repartition(
        tasks or estimate_indexing_tasks(points), "point_id"
    )
    return _aggregate_occurrences(_explode_words(texts.distinct(), *extra_cols)).select(
        *POSTING_FIELDS, *extra_cols
    )


def estimate_indexing_tasks(
    points: DataFrame, task_bytes: int = INDEXING_TASK_BYTES
) -> int:
    """Scan the texts and return a task count that limits each task to about `task_bytes` and keeps the cores busy."""
    text_bytes = points.agg(
        F.zeroifnull(F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))))
    ).first()[0]
    min_tasks = min(
        points.sparkSession.sparkContext.defaultParallelism,
        text_bytes // _MIN_TASK_BYTES + 1,
    )
    return max(math.ceil(text_bytes / task_bytes), min_tasks)


def search_words(terms: str | Sequence[str]) -> list[str]:
    """Return the sorted, distinct words of a search query."""
    return sorted(
        set(extract_words(terms if isinstance(terms, str) else " ".join(terms)))
    )


def _explode_words(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode texts into one row per `word`, with its zero-based `index` and the text's word count as `text_words`."""
    tokenised = with_columns_once(points, words=words(F.col("text")))
    with_length = tokenised.select(
        "point_id", *extra_cols, "words", F.size("words").alias("text_words")
    )
    return with_length.select("*", F.posexplode("words").alias("index", "word")).drop(
        "words"
    )


def _aggregate_occurrences(occurrences: DataFrame) -> DataFrame:
    grouped = occurrences.groupBy(
        *(name for name in occurrences.columns if name != "index")
    )
    return grouped.agg(
        F.count("*").cast("int").alias("uses"),
        (F.min("index") + 1).alias("first_position"),
    )


def _parse_searches(searches: DataFrame) -> DataFrame:
    return searches.select(
        "search_id",
        F.col("polarity").alias("wanted_polarity"),
        words(F.col("search_text")).alias("search_words"),
    )


def _contains_all(text_words: Column, query_words: Column) -> Column:
    return F.size(F.array_except(query_words, text_words)) == 0


def _matches_polarity() -> Column:
    return F.col("wanted_polarity").isNull() | (
        F.col("wanted_polarity") == F.col("polarity_cat")
    )

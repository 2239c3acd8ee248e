"""Detect license notices in documents using only DataFrame operations.

Text is ASCII-lowercased and tokenized into runs of letters, digits and non-ASCII characters. A license is detected
by an exact phrase match, or when a single sentence contains nearly all of a template's words, in any order.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.once import let, with_columns_once
from moodstream.functions.sizing import collect_if_small
from moodstream.llm.containment import containment_join, prefix_filter_tokens
from moodstream.llm.corpus import sanitize_text
from moodstream.sources.scratch import checkpoint_df, written

# Java tests a character class's ranges in order, so a letter matches the first one. A negated class would test them all.
WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"

# Terminal punctuation followed by whitespace, or a blank line. Both start with the same character class, so most
# characters need only one test. A single newline does not end a block, since notices in source files are wrapped.
SENTENCE_END_PATTERN = r"[.!?\n](?:(?<!\n)\s|(?<=\n)\s*\n)"

# Lowercase license names mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs taken from the standard notices of public licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

MAX_INLINE_WORDS = 50_000


def default_templates(spark: SparkSession) -> DataFrame:
    """Return `TEMPLATES` as a DataFrame with `label` and `text` columns."""
    rows = (
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
        for label, text in TEMPLATES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
    block_end: str = SENTENCE_END_PATTERN,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Scan each row's text for license notices and return the following columns.

    - `doc_id`, `n_words`
    - `n_base`, `first_word`, `last_word`, `base_labels`: the number of phrase matches, the zero-based word offsets
      of the first and last match (null if there are none), and the matched labels
    - `n_links`, `links`: the template matches, each with its zero-based `block` index, `label` and `containment`
    - `labels`: the distinct phrase and template labels, sorted and comma-separated
    - `score`: the maximum containment, or 0 if no template matches

    Text is never truncated, and null or empty text has no words or labels. Each input row produces one output
    row, including duplicates and rows with a null ID. Templates are deduplicated, and those with a null label
    or no words are ignored.
    """
    templates = default_templates(docs.sparkSession) if templates is None else templates
    tokenized_templates = templates.dropna(subset="label").select(
        "label", F.array_distinct(_words(sanitize_text())).alias("tokens")
    )
    template_sets = checkpoint_df(
        tokenized_templates.distinct().withColumn(
            "template_id", F.monotonically_increasing_id()
        )
    )
    vocabulary = collect_if_small(
        template_sets.select(F.explode("tokens")).distinct(), max_inline_words
    )
    prefix_tokens = collect_if_small(
        prefix_filter_tokens(template_sets, threshold), max_inline_words
    )

    def prune_tokens(words: Column) -> Column:
        # Out-of-vocabulary words add no overlap, and a block without a prefix token matches no template, so pruning them
        # shrinks the table without changing the result. Pruned blocks become null to preserve later block indices.
        tokens = F.array_distinct(
            words
            if vocabulary is None
            else F.filter(words, _token_predicate(vocabulary))
        )
        return (
            tokens
            if prefix_tokens is None
            else F.when(F.exists(words, _token_predicate(prefix_tokens)), tokens)
        )

    def summarize_blocks(blocks: Column) -> Column:
        # Keep the words inside this expression. Materializing them as a column would copy each into and out of a row.
        return F.struct(
            F.size(F.flatten(blocks)).cast("bigint").alias("n_words"),
            let(
                F.flatten(blocks), lambda words: _find_phrase_matches(words, phrases)
            ).alias("places"),
            F.transform(blocks, prune_tokens).alias("blocks"),
        )

    # A custom pattern may contain letters, so match it against the lowercased text.
    text = (
        sanitize_text()
        if block_end == SENTENCE_END_PATTERN
        else _ascii_lower(sanitize_text())
    )
    texts = docs.select("doc_id", text.alias("text"))
    scanned = with_columns_once(
        texts,
        found=let(F.transform(F.split("text", block_end), _words), summarize_blocks),
    )
    doc_summaries = written(
        scanned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    blocks = doc_summaries.select(
        "row", F.posexplode("blocks").alias("block", "tokens")
    )
    template_matches = (
        containment_join(
            blocks.withColumn("block_id", F.struct("row", "block")),
            template_sets,
            threshold,
        )
        .join(template_sets.select("template_id", "label"), "template_id")
        .groupBy("block_id.row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block_id.block", "label", "containment"))
            ).alias("links")
        )
    )
    return _summarize_matches(
        doc_summaries.join(template_matches, "row", "left").withColumn(
            "links", F.coalesce("links", F.array())
        )
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much cheaper than `translate`, but would also change non-ASCII letters."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _token_predicate(tokens: list[Row]) -> Callable[[Column], Column]:
    return lambda word: word.isin([token for (token,) in tokens])


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the start offset (`word`) and `label` of every exact phrase match."""

    def match_phrase(phrase_words: list[str], label: str) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            is_match = reduce(
                operator.and_,
                (
                    F.get(words, start + offset) == word
                    for offset, word in enumerate(phrase_words)
                ),
            )
            return F.when(
                is_match,
                F.struct(
                    start.cast("bigint").alias("word"), F.lit(label).alias("label")
                ),
            )

        return F.array_compact(F.transform(words, match_at))

    def match_phrases_ending_in(last_word: str) -> Column:
        matches = (
            match_phrase(phrase.split(), label)
            for phrase, label in phrases.items()
            if phrase.split()[-1] == last_word
        )
        return F.when(F.array_contains(words, last_word), F.concat(*matches)).otherwise(
            no_matches
        )

    no_matches = F.array().cast("array<struct<word: bigint, label: string>>")
    return F.concat(
        no_matches,
        *map(
            match_phrases_ending_in, sorted({phrase.split()[-1] for phrase in phrases})
        ),
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return matches.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "links.label")).alias("labels"),
        F.coalesce(F.array_max("links.containment"), F.lit(0.0)).alias("score"),
        F.size("links").cast("bigint").alias("n_links"),
        "links",
    )

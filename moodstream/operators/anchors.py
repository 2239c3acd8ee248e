"""Candidate generation for matching rules to posts, using a join key to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sizing import MAX_BROADCAST_BYTES, can_broadcast


class AnchoredRules:
    """Rules with an `anchor` column: a join key that a post must contain for the rule to match."""

    def __init__(
        self, rules: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._rules = rules
        self._small = can_broadcast(rules, max_broadcast_bytes)

    def candidates(self, posts: DataFrame, keys: Column, id_col: str) -> DataFrame:
        """Join each post to every rule whose anchor is among the post's `keys`.

        Uses a broadcast join if the rules are small enough. Otherwise only the keys and `id_col` are
        shuffled, and the matches are joined back to the posts. Rows that share an id must be exact duplicates.

        Avoid higher-order (lambda) functions when filtering the result. They disable whole-stage code
        generation for the join, which causes the entire post to be copied once per key.
        """
        anchors = F.explode(F.array_distinct(keys)).alias("anchor")
        if self._small:
            return (
                posts.select("*", anchors)
                .join(F.broadcast(self._rules), "anchor")
                .drop("anchor")
            )
        matches = (
            posts.select(id_col, anchors)
            .join(self._rules, "anchor")
            .drop("anchor")
            .distinct()
        )
        return posts.join(matches, id_col)

"""An exact set-containment join on DataFrames, using the PPJoin filters (Xiao, Wang, Lin and Yu, 2008).

Tokens in each set are sorted by block frequency, rarest first. If a block contains `needed` of a template's
tokens (the minimum overlap), both sets must have at least `needed` tokens from their first shared token onward:

- prefix filter: index only the prefix of rare tokens in each template;
- length filter: prune blocks with fewer than `needed` tokens;
- positional filter: prune blocks with fewer than `needed` tokens from the shared token onward.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.corpus import prepare_lookup
from moodstream.sources.scratch import checkpoint_df


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return all (`block_id`, `template_id`) pairs whose `containment` is at least `threshold`.

    Containment is the fraction of the template's tokens found in the block. Both inputs have a unique id and
    `tokens`, an array of distinct strings. Null or empty sets never match. Tokens that appear in no template
    may be omitted from the blocks. `blocks` is scanned twice.
    """
    min_overlap = _min_overlap(F.col("ranks"), threshold)
    ranks = _frequency_ranks(blocks, templates)
    ranked_templates = prepare_lookup(
        _to_rank_arrays(templates, "template_id", ranks).withColumn(
            "needed", min_overlap
        )
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - F.col("needed") + 1)
    prefix_index = prepare_lookup(
        ranked_templates.select(
            "template_id", "needed", F.explode(prefix).alias("rank")
        ).join(ranks, "rank")
    )

    prefix_hits = blocks.select(
        "block_id", "tokens", F.explode("tokens").alias("token")
    ).join(prefix_index, "token", "semi")
    ranked_blocks = _to_rank_arrays(
        prefix_hits.drop("token").distinct(), "block_id", ranks
    )
    candidates = (
        ranked_blocks.select(
            "block_id",
            F.col("ranks").alias("held"),
            F.posexplode("ranks").alias("position", "rank"),
        )
        .join(prefix_index, "rank")
        .filter(F.size("held") >= F.col("needed"))
        .filter(F.size("held") - F.col("position") >= F.col("needed"))
        .select("block_id", "template_id", "held")
        .distinct()
    )
    overlap = F.size(F.array_intersect("held", "ranks"))
    verified = candidates.join(ranked_templates, "template_id").filter(
        overlap >= F.col("needed")
    )
    return verified.select(
        "block_id", "template_id", (overlap / F.size("ranks")).alias("containment")
    )


def prefix_filter_tokens(templates: DataFrame, threshold: float) -> DataFrame:
    """Return distinct `token` values such that any block matching a template at `threshold` contains at least one.

    Each template contributes one more token than a matching block may be missing. The longest tokens are
    chosen, since long words tend to be rare.
    """
    longest_first = F.array_sort(
        "tokens", lambda left, right: F.length(right) - F.length(left)
    )
    prefix = F.slice(
        longest_first,
        1,
        F.size("tokens") - _min_overlap(F.col("tokens"), threshold) + 1,
    )
    return templates.select(F.explode(prefix).alias("token")).distinct()


def _min_overlap(tokens: Column, threshold: float) -> Column:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    return F.ceil(F.size(tokens) * ratio.numerator / ratio.denominator).cast("int")


def _frequency_ranks(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each template `token` a `rank` in ascending order of block frequency."""
    token = F.explode("tokens").alias("token")
    token_counts = (
        templates.select(token)
        .distinct()
        .join(blocks.select(token).groupBy("token").count(), "token", "left")
    )
    sorted_tokens = checkpoint_df(token_counts).orderBy(F.zeroifnull("count"), "token")
    return prepare_lookup(
        sorted_tokens.select("token", F.monotonically_increasing_id().alias("rank"))
    )


def _to_rank_arrays(token_sets: DataFrame, id_col: str, ranks: DataFrame) -> DataFrame:
    ranked_tokens = token_sets.select(id_col, F.explode("tokens").alias("token")).join(
        ranks, "token"
    )
    return ranked_tokens.groupBy(id_col).agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )

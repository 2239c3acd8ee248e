"""Exact set-similarity join for frequently co-occurring items, such as hashtags in posts.

Two items are linked if they share at least `min_shared` baskets and the Jaccard similarity of their
basket sets is at least `min_overlap`. A full self-join would generate millions of pairs from one post
with thousands of hashtags, so only narrow baskets are paired directly. Wide baskets are handled by
four exact pruning rules:

* Items in fewer than `min_shared` baskets cannot be linked.
* Items with identical basket sets are deduplicated and linked to a single representative.
* An item's widest baskets generate no candidates as long as their combined weight is below the link threshold,
  since any link must then appear in a narrower one. This is the prefix filter of Chaudhuri, Ganti and Kaushik,
  "A Primitive Operator for Similarity Joins in Data Cleaning" (ICDE 2006).
* Only connectivity matters. Each item in a wide basket is first compared with a few others, and items in the same
  resulting component are never paired. The remaining pairs are distributed across tasks in blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.operators.graphs import connected_components
from moodstream.session import MAX_PARALLELISM_CONF, default_settings
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics

MAX_NARROW_BASKET_WIDTH = 12
BLOCK_ITEMS = 128

_NUM_NEIGHBOURS = 3


def build_cooccurrence_edges(
    members: DataFrame,
    min_shared: int,
    min_overlap: Fraction,
    narrow_width: int = MAX_NARROW_BASKET_WIDTH,
) -> DataFrame:
    """Return edges from `a` to `b` that have the same connected components as the full link graph.

    `members` has a row per `basket` and `item`, with the basket's `width` (its number of items) and
    `weight` (the number of identical baskets it represents).
    """

    def meets_thresholds(shared: Column, union_size: Column) -> Column:
        return (shared >= min_shared) & (
            shared * min_overlap.denominator >= union_size * min_overlap.numerator
        )

    def is_linked(shared: Column) -> Column:
        return meets_thresholds(shared, F.col("a_total") + F.col("b_total") - shared)

    items = _compute_item_stats(members, narrow_width, meets_thresholds)
    is_duplicate = F.col("item") != F.col("stand_in")
    in_prefix = F.col("width") <= F.col("reach")
    is_wide = F.col("width") > narrow_width
    num_blocks = F.ceil(F.col("width") / BLOCK_ITEMS)
    deduplicated = members.join(items.filter(~is_duplicate), "item").withColumn(
        "blocks", num_blocks
    )
    deduplicated, metrics = checkpoint_with_metrics(
        deduplicated.withColumn(
            "block", F.pmod(F.xxhash64("item", "basket"), num_blocks)
        ),
        held_back=F.count_if(~in_prefix),
        wide=F.count_if(in_prefix & is_wide),
    )
    edges = items.filter(is_duplicate).select("stand_in", "item").toDF("a", "b")
    if metrics["wide"]:
        neighbour_links = _sample_neighbour_links(
            deduplicated.filter(in_prefix & is_wide), deduplicated, is_linked
        )
        edges = edges.union(neighbour_links)
        prefix_members = _with_components(
            deduplicated.filter(in_prefix), neighbour_links
        )
    else:
        prefix_members = deduplicated.filter(in_prefix).withColumns(
            {"group": F.col("item"), "inside": F.lit(False)}
        )

    # `a` has the lower width cutoff (`reach`), so only baskets outside its prefix can be missing from `shared`.
    pairs = (
        _cross_component_pairs(prefix_members)
        .filter(is_linked(F.least("a_total", "b_total")))
        .groupBy("a", "b", "a_total", "b_total", "held_back")
        .agg(F.sum("weight").alias("shared"))
        .filter(is_linked(F.col("shared") + F.col("held_back")))
    )
    with default_settings(members.sparkSession, MAX_PARALLELISM_CONF):
        pairs = checkpoint_df(pairs)
    if metrics["held_back"]:
        suffix_weights = _sum_shared_weights(
            pairs.filter(~is_linked(F.col("shared"))),
            deduplicated.filter(~in_prefix),
            deduplicated,
        )
        pairs = pairs.join(suffix_weights, ["a", "b"], "left").filter(
            is_linked(F.col("shared") + F.zeroifnull("weight"))
        )
    return edges.union(pairs.select("a", "b"))


def _compute_item_stats(
    members: DataFrame,
    narrow_width: int,
    meets_thresholds: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each linkable item with its `total` weight and the representative for its basket set (`stand_in`).

    Baskets up to width `reach` generate candidate pairs; `held_back` is the total weight of the wider ones.
    """
    # Two sums of 64-bit hashes fingerprint an item's basket set without collecting it.
    fingerprints = {
        f"mark_{seed}": F.xxhash64(F.lit(seed), "basket").cast("decimal(28)")
        for seed in (1, 2)
    }
    by_width = members.groupBy("item", "width").agg(
        F.sum("weight").alias("weight"),
        *(F.sum(basket_hash).alias(name) for name, basket_hash in fingerprints.items()),
    )
    item_window = Window.partitionBy("item")
    could_link = meets_thresholds(
        F.sum("weight").over(item_window.orderBy(F.desc("width"))),
        F.sum("weight").over(item_window),
    )
    items = checkpoint_df(
        by_width.withColumn("proposes", could_link | (F.col("width") <= narrow_width))
        .groupBy("item")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.when(F.col("proposes"), F.col("width"))).alias("reach"),
            F.sum(F.when(F.col("proposes"), 0).otherwise(F.col("weight"))).alias(
                "held_back"
            ),
            *(F.sum(name).alias(name) for name in fingerprints),
        )
        .filter(meets_thresholds(F.col("total"), F.col("total")))
    )
    representatives = checkpoint_df(
        items.groupBy("total", *fingerprints).agg(F.min("item").alias("stand_in"))
    )
    return checkpoint_df(
        items.join(representatives, ["total", *fingerprints]).drop(*fingerprints)
    )


def _sample_neighbour_links(
    wide_members: DataFrame, members: DataFrame, is_linked: Callable[[Column], Column]
) -> DataFrame:
    """Find links between neighbouring items in a pseudorandom ordering of each block of a wide basket."""
    current = F.struct("total", "item")
    block_window = Window.partitionBy("basket", "block").orderBy(
        F.hash("item", "basket")
    )
    neighbours = F.array(
        *(
            F.lead(current, offset).over(block_window)
            for offset in range(1, _NUM_NEIGHBOURS + 1)
        )
    )
    candidates = wide_members.withColumn("following", neighbours).withColumn(
        "other", F.explode(F.array_compact("following"))
    )
    # The join fans out over the baskets of `a`, so use the item with fewer baskets as `a`.
    a = F.least(current, "other")
    b = F.greatest(current, "other")
    pairs = candidates.select(a["item"], b["item"], a["total"], b["total"]).toDF(
        "a", "b", "a_total", "b_total"
    )
    pairs = checkpoint_df(pairs.filter(is_linked(F.col("a_total"))).distinct())
    weighted_pairs = pairs.join(
        _sum_shared_weights(pairs, members, members), ["a", "b"]
    )
    return checkpoint_df(
        weighted_pairs.filter(is_linked(F.col("weight"))).select("a", "b")
    )


def _with_components(members: DataFrame, known_links: DataFrame) -> DataFrame:
    """Add each item's connected component (`group`) and whether it is the largest in the basket (`inside`)."""
    joined = members.join(
        connected_components(known_links).toDF("item", "group"), "item", "left"
    )
    grouped = checkpoint_df(joined.withColumn("group", F.coalesce("group", "item")))
    sizes = grouped.groupBy("basket", "group").count()
    largest = checkpoint_df(
        sizes.groupBy("basket").agg(
            F.max_by("group", F.struct("count", "group")).alias("largest")
        )
    )
    return checkpoint_df(
        grouped.join(largest, "basket").withColumn(
            "inside", F.col("group") == F.col("largest")
        )
    )


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Return each cross-component pair once per basket. The join skips pairs within the largest component."""

    def join_side(name: str, *extra_columns: Column | str) -> DataFrame:
        columns = {name: F.col("item"), f"{name}_rank": F.struct("reach", "item")}
        columns |= {f"{name}_{column}": F.col(column) for column in ("total", "group")}
        return members.select(
            "basket",
            *(column.alias(alias) for alias, column in columns.items()),
            *extra_columns,
        )

    inside_key = F.explode(
        F.when(F.col("inside"), F.lit([False])).otherwise(F.lit([False, True]))
    ).alias("inside")
    block_key = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = join_side("a", "weight", "held_back", "blocks", inside_key).withColumn(
        "block", block_key
    )
    joined = left.join(join_side("b", "inside", "block"), ["basket", "inside", "block"])
    return joined.filter(
        (F.col("a_rank") < F.col("b_rank")) & (F.col("a_group") != F.col("b_group"))
    )


def _sum_shared_weights(
    pairs: DataFrame, a_baskets: DataFrame, b_baskets: DataFrame
) -> DataFrame:
    """For each pair, sum the `weight` of the given baskets of `a` that also contain `b`."""
    return (
        pairs.select("a", "b")
        .join(a_baskets.select(F.col("item").alias("a"), "basket", "weight"), "a")
        .join(b_baskets.select(F.col("item").alias("b"), "basket"), ["b", "basket"])
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )

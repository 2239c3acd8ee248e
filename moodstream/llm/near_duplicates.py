"""Cluster near-duplicate documents using min-max hash LSH bands, verified against the full shingle sets.

The connected components match those of an all-pairs comparison within each bucket, without materializing the pairs:

1. Documents with identical shingle sets are linked to the one with the lowest ID, and only that one is bucketed.
2. Each bucket member is compared with a single hub, which connects a cluster of near duplicates in linear time.
3. In buckets that still span multiple components, a member is pruned if it shares too few shingles with all other
   components combined to have another edge.
4. Remaining members outside a bucket's largest component are compared with all remaining members, in tiles of
   bounded size.

Per-bucket aggregates are checkpointed before being joined back to the members. Otherwise Spark would reuse the
aggregate's partitioning for the join and could not split a skewed bucket that holds much of the corpus.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import sizes_to_offsets
from moodstream.llm.corpus import select_texts_with_id, prepare_lookup
from moodstream.llm.minhash import MinMaxHash
from moodstream.llm.tasks import make_arrow_udf
from moodstream.operators.graphs import connected_components
from moodstream.sources.scratch import checkpoint_df, written

TILE_SHINGLES = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the lowest ID in the component) and `kept`
    (true for the document with that ID).

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`. Text
    shorter than a shingle produces a single shingle. Null, empty or blank text has no shingles and remains a
    singleton. Text is never truncated. Rows with a null ID are dropped. Rows with the same ID are treated as one
    document, with the edges of all its texts and the size of its largest set. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    sketch_udf = make_arrow_udf(
        spark, hasher.sketches, "size bigint, digest binary, buckets array<bigint>"
    )
    sketches = written(
        texts.select("doc_id", sketch_udf(F.col("text")).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )

    nonempty_sketches = sketches.filter(F.col("size") > 0)
    exact_duplicates = checkpoint_df(_find_exact_duplicates(nonempty_sketches))
    canonical_sketches = nonempty_sketches.join(
        prepare_lookup(exact_duplicates.select("doc_id", "digest")),
        ["doc_id", "digest"],
        "anti",
    )
    candidates = checkpoint_df(_find_bucket_candidates(canonical_sketches))
    candidate_texts = texts.join(
        prepare_lookup(candidates.select("doc_id")), "doc_id", "semi"
    ).distinct()
    shingle_udf = make_arrow_udf(spark, hasher.sets, "array<bigint>")
    shingle_sets = written(
        candidate_texts.select("doc_id", shingle_udf(F.col("text")).alias("shingles"))
    )

    components = connected_components(
        _hub_edges(candidates, shingle_sets, min_jaccard).union(
            exact_duplicates.select("doc_id", "original")
        )
    )
    shingle_counts = sketches.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    result = _merge_components(
        shingle_counts.withColumn("component_id", F.col("doc_id")), components
    )
    unresolved = _unresolved_members(
        _merge_components(
            candidates.withColumn("component_id", F.col("doc_id")), components
        ),
        shingle_sets,
        min_jaccard,
    )
    remaining_edges = checkpoint_df(
        _tile_edges(unresolved, shingle_sets, min_jaccard, tile_shingles)
    )
    if not remaining_edges.isEmpty():
        result = _merge_components(result, connected_components(remaining_edges))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash(), threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest ID in each group from `near_duplicate_groups`, with all columns preserved.

    If several rows share that ID, the tie is broken by row content. Rows with a null ID are dropped.
    """
    dropped_ids = (
        near_duplicate_groups(docs, hasher, threshold)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    result = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    duplicate_ids = prepare_lookup(
        result.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    result = result.join(prepare_lookup(dropped_ids), "doc_id", "anti")
    if not duplicate_ids.isEmpty():
        deduplicated = (
            result.join(duplicate_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.min_by("row", F.to_json("row")))
        )
        result = result.join(duplicate_ids, "doc_id", "anti").union(deduplicated)
    return result.select("row.*")


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, min_jaccard: Fraction
) -> T:
    """Check whether two sets sharing `overlap` elements have a Jaccard similarity of at least `min_jaccard`."""
    return (
        overlap * min_jaccard.denominator
        >= (size_sum - overlap) * min_jaccard.numerator
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    canonical_ids = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("rows")
    )
    joined = sketches.select("doc_id", "digest").join(
        checkpoint_df(canonical_ids.filter(F.col("rows") > 1)), "digest"
    )
    return joined.filter(F.col("doc_id") != F.col("original")).drop("rows")


def _find_bucket_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared `buckets` and the sum of those buckets' sizes (`company`)."""
    members = sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = checkpoint_df(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    agg_exprs = (
        F.min("size").alias("size"),
        F.collect_set("bucket").alias("buckets"),
        F.sum("count").alias("company"),
    )
    return members.join(shared_buckets, "bucket").groupBy("doc_id").agg(*agg_exprs)


def _hub_edges(
    candidates: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    # Use the member with the largest total bucket size as the hub, since it is closest to the center of its cluster.
    members = candidates.select(
        "doc_id", "company", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("a")
    )
    members_with_hub = members.select("bucket", F.col("doc_id").alias("b")).join(
        checkpoint_df(hubs), "bucket"
    )
    pairs = (
        members_with_hub.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    pairs_with_sets = pairs.join(shingle_sets.toDF("a", "a_set"), "a").join(
        shingle_sets.toDF("b", "b_set"), "b"
    )
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
    return pairs_with_sets.filter(
        _meets_jaccard_threshold(
            overlap, F.size("a_set") + F.size("b_set"), min_jaccard
        )
    ).select("a", "b")


def _merge_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("component_id", "root"), "component_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).select(
        df.columns
    )


def _unresolved_members(
    candidates: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the bucket members that may still have an edge to another component in the same bucket."""
    spans_components = (F.min("component_id") != F.max("component_id")).alias(
        "spans_groups"
    )
    members = candidates.select(
        "doc_id", "component_id", "size", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        spans_components, F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    # Skip two-member buckets, since their only pair was already checked in the hub comparison.
    unresolved_buckets = bucket_stats.filter(
        F.col("spans_groups") & (F.col("count") > 2)
    ).select("bucket", "smallest")
    members = checkpoint_df(members.join(checkpoint_df(unresolved_buckets), "bucket"))

    member_sets = shingle_sets.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shingles = member_sets.select(
        "doc_id", "component_id", F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = checkpoint_df(
        shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("spans_groups")
        .select("shingle")
    )
    max_overlaps = (
        shingles.join(cross_component_shingles, "shingle", "semi")
        .groupBy("doc_id")
        .agg(F.count("*").alias("common"))
    )
    best_case_size = F.greatest("smallest", "common")
    unresolved = members.join(max_overlaps, "doc_id").filter(
        _meets_jaccard_threshold(
            F.col("common"), F.col("size") + best_case_size, min_jaccard
        )
    )
    return checkpoint_df(unresolved.select("bucket", "doc_id", "component_id", "size"))


def _tile_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between components by tiling each bucket. Grid rows partition the probes, and columns all members."""
    component_sizes = members.groupBy("bucket", "component_id").agg(
        F.sum("size").alias("load")
    )
    grids = component_sizes.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("rows"),
        F.ceil(F.sum("load") / tile_shingles).alias("columns"),
    )

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("is_probe")
        )

    probe_row, member_column = (
        F.pmod(F.xxhash64("doc_id"), F.col(dimension)) + 1
        for dimension in ("rows", "columns")
    )
    member_tiles = F.transform(
        F.sequence(F.lit(1), "rows"), lambda row: make_tile(row, member_column, False)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(1), "columns"),
        lambda column: make_tile(probe_row, column, True),
    )
    tiles = F.when(F.col("component_id") == F.col("largest"), member_tiles).otherwise(
        F.concat(member_tiles, probe_tiles)
    )
    members_with_grid = members.join(
        checkpoint_df(grids.filter(F.col("rows") > 0)), "bucket"
    ).join(shingle_sets, "doc_id")
    by_tile = members_with_grid.select(
        "bucket", "component_id", "shingles", F.inline(tiles)
    ).groupBy("bucket", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _spanning_edges(tile, min_jaccard), "a bigint, b bigint"
    )


def _spanning_edges(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Compare a tile's probes with its members and return only the edges that merge previously separate components."""
    component_ids = tile["component_id"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    unique_shingles, shingle_ids = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    probe_mask = np.zeros(len(unique_shingles), bool)
    edges: list[tuple[int, int]] = []
    for probe in np.flatnonzero(is_probe):
        probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
        probe_mask[probe_shingle_ids] = True
        overlaps = np.add.reduceat(
            probe_mask[shingle_ids], offsets[:-1], dtype=np.int64
        )
        probe_mask[probe_shingle_ids] = False
        matched_components = np.unique(
            component_ids[
                _meets_jaccard_threshold(overlaps, sizes + sizes[probe], min_jaccard)
                & (component_ids != component_ids[probe])
            ]
        )
        edges += [
            (component_ids[probe], component_id) for component_id in matched_components
        ]
        component_ids[np.isin(component_ids, matched_components)] = component_ids[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

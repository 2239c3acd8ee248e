"""Iterative graph algorithms over edge tables.

Each iteration is materialized to shared storage, which truncates the plan and limits recomputation after an
executor loss to one step. Both sides of each join are read from there, which lets Spark split skewed join keys.

Self-join results are written as tables so that Spark uses their actual size. A checkpoint would retain the size
estimate, which each self-join squares, until query planning stalls multiplying million-digit numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sizing import MAX_BROADCAST_BYTES, broadcast_if, total_bytes
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics, written


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, given one `node` to `parent` edge per node.

    A root is a parent with no parent of its own. Nodes in or below a cycle are excluded. Uses
    pointer jumping, so the number of iterations is logarithmic in the maximum depth.
    """
    unresolved = checkpoint_df(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
        )
    ).withColumn("settled", F.lit(False))
    resolved_dfs: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        updated = unresolved.join(ancestors, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
            F.coalesce("next_settled", F.lit(True)).alias("settled"),
        )
        updated = written(updated)
        n_nodes, n_resolved = updated.agg(F.count("*"), F.count_if("settled")).first()
        resolved_dfs.append(updated.filter("settled"))
        unresolved = updated.filter(~F.col("settled"))
        # A tree's shallowest unresolved node always resolves, so no progress means only cycles remain.
        if n_resolved in (0, n_nodes):
            return reduce(DataFrame.union, resolved_dfs).drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest node (`root`) in its component, given undirected `a`-`b` edges.

    Each iteration links every node to its smallest lower-valued neighbour, contracts the resulting
    trees to their roots, and repeats on the remaining edges between trees.
    """
    root_mappings: list[DataFrame] = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges or not root_mappings:
        roots = find_roots(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        root_mappings.append(roots.select("node", "root"))
        for endpoint in ("a", "b"):
            joined = edges.join(
                root_mappings[-1].toDF(endpoint, "root"), endpoint, "left"
            )
            edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges, n_edges = _deduplicate_edges(edges)
    if len(root_mappings) == 1:
        return root_mappings[0]
    return find_roots(
        reduce(DataFrame.union, root_mappings).toDF("node", "parent")
    ).select("node", "root")


def page_rank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute PageRank over `source` to `target` links, returning `node`, `links_out`, `links_in` and `rank`.

    Duplicate links each count. Dangling nodes (no outgoing links) distribute their rank across all nodes.

    Each iteration adds a uniform base rank to every node, which then propagates along the links. To avoid
    a global aggregation per iteration, propagation runs once with a base of 1 and is weighted afterwards.
    """
    edges = checkpoint_df(
        links.groupBy("source", "target").agg(F.count("*").alias("links"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, links, 0L, target, 0L, links) AS (node, links_out, links_in)"
    )
    degrees = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("links_out", "links_in"))
    )
    nodes, metrics = checkpoint_with_metrics(
        degrees, count=F.count("*"), size=total_bytes()
    )
    can_broadcast = metrics["size"] <= max_broadcast_bytes
    transitions = checkpoint_df(
        edges.withColumnRenamed("source", "node")
        .join(broadcast_if(can_broadcast, nodes), "node")
        .select(
            "node",
            "target",
            (damping * F.col("links") / F.col("links_out")).alias("share"),
        )
    )

    mass_dfs = [nodes.select("node", F.lit(1.0).alias("mass"))]
    for _ in range(iterations):
        contributions = transitions.join(
            broadcast_if(can_broadcast, mass_dfs[-1]), "node"
        ).groupBy(F.col("target").alias("node"))
        mass_dfs.append(
            checkpoint_df(
                contributions.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
            )
        )
    node_masses = reduce(
        DataFrame.union,
        (df.withColumn("age", F.lit(step)) for step, df in enumerate(mass_dfs)),
    )

    # Each base rank replaces the mass lost by earlier ones, so that the ranks always sum to 1.
    mass_by_step = dict(node_masses.groupBy("age").sum("mass").collect())
    base_ranks: list[float] = []
    for _ in mass_dfs:
        propagated_mass = sum(
            base * mass_by_step.get(step, 0)
            for step, base in enumerate(base_ranks, start=1)
        )
        base_ranks.insert(0, (1 - propagated_mass) / (metrics["count"] or 1))
    ranks = node_masses.groupBy("node").agg(
        F.sum(F.col("mass") * F.lit(base_ranks)[F.col("age")]).alias("rank")
    )
    return nodes.join(ranks, "node")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )
    distinct_edges = written(normalized.distinct())
    return distinct_edges, distinct_edges.count()

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from moodstream.operators.cooccurrence import build_cooccurrence_edges
from moodstream.operators.graphs import connected_components, find_roots, page_rank
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def reference_connected_components(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item, len(items), weight)
        for basket_id, (items, weight) in enumerate(baskets)
        for item in items
    ]
    return make_df(spark, "basket BIGINT, item INT, width INT, weight BIGINT", rows)


def test_find_roots_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 150)]
    star = [(node, 200) for node in range(201, 260)]
    cycles = [
        (300, 300),
        (301, 302),
        (302, 303),
        (303, 301),
        (304, 303),
        (305, 306),
        (306, 305),
    ]
    roots_df = find_roots(
        make_df(spark, "node BIGINT, parent BIGINT", chain + star + cycles)
    )
    assert_same_rows(
        collect_sorted_rows(roots_df),
        [(node, 0, node) for node, _ in chain] + [(node, 200, 1) for node, _ in star],
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)),
        (7, 7),
    ]
    assert dict(
        collect_sorted_rows(connected_components(make_df(spark, "a INT, b INT", edges)))
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_page_rank_matches_reference_implementation(spark, max_broadcast_bytes):
    rng = random.Random(5)
    edges = [
        (rng.randrange(20), rng.choice([0, rng.randrange(5, 30)])) for _ in range(100)
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    ranks = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(4):
        dangling_share = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        ) / len(ranks)
        contributions = {
            node: sum(ranks[a] / out_degree[a] for a, b in edges if b == node)
            for node in ranks
        }
        ranks = {
            node: 0.15 / len(ranks) + 0.85 * (contributions[node] + dangling_share)
            for node in ranks
        }
    ranks_df = page_rank(
        make_df(spark, "source INT, target INT", edges),
        4,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        [
            (node, out_degree[node], in_degree[node], rank)
            for node, rank in ranks.items()
        ],
    )


@pytest.mark.parametrize("narrow_width", [1, 3, 100])
def test_cooccurrence_components_match_brute_force(spark, narrow_width, monkeypatch):
    monkeypatch.setattr("moodstream.operators.cooccurrence.BLOCK_ITEMS", 3)
    rng = random.Random(narrow_width)
    baskets = []
    for _ in range(150):
        cluster = range(first := rng.randrange(0, 120, 6), first + 6)
        items = rng.sample(cluster, rng.choice([1, 2, 2, 3])) + rng.sample(
            range(120), rng.choice([0, 0, 5])
        )
        baskets.append((set(items), rng.choice([1] * 9 + [2])))

    def has_edge(a, b):
        cooccurrences = sum(weight for items, weight in baskets if {a, b} <= items)
        return cooccurrences >= 2 and 5 * cooccurrences >= sum(
            weight for items, weight in baskets if {a, b} & items
        )

    expected = reference_connected_components(
        pair for pair in combinations(range(120), 2) if has_edge(*pair)
    )
    assert len(set(expected.values())) > 3
    edges_df = build_cooccurrence_edges(
        make_basket_items_df(spark, baskets), 2, Fraction(1, 5), narrow_width
    )
    assert reference_connected_components(collect_sorted_rows(edges_df)) == expected


def test_wide_basket_yields_no_more_edges_than_items(spark):
    baskets = [(range(3000), 2), (range(3000, 6000), 1)]
    edges = collect_sorted_rows(
        build_cooccurrence_edges(
            make_basket_items_df(spark, baskets), 2, Fraction(1, 5)
        )
    )
    assert sorted(edges) == [(0, item) for item in range(1, 3000)]


def test_overlapping_wide_baskets_are_connected_without_generating_all_pairs(spark):
    rng = random.Random(1)
    baskets = [(rng.sample(range(9_600), 2_400), 1) for _ in range(24)]
    frequent_items = [
        item
        for item, count in Counter(
            item for items, _ in baskets for item in items
        ).items()
        if count > 1
    ]
    edges_df = build_cooccurrence_edges(
        make_basket_items_df(spark, baskets), 2, Fraction(1, 5)
    )
    assert edges_df.count() < 3 * 24 * 2_400
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("root").count()
    ) == [(min(frequent_items), len(frequent_items) - 1)]

import itertools

import numpy as np
import pyarrow as pa
import pytest

from moodstream.llm import queries
from moodstream.llm.minhash import MinMaxHash
from moodstream.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    read_recorded_rows,
    shingles,
    spaced_words,
)


def brute_force_clusters(
    rows, shingle_size, is_candidate_pair=lambda left_id, right_id: True
):
    shingle_sets = [
        (doc_id, set(shingles(spaced_words(text), shingle_size)))
        for doc_id, text in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    shingle_counts = {}
    for (a, left), (b, right) in itertools.combinations(shingle_sets, 2):
        if b not in clusters[a] and 0 < 4 * max(len(left), len(right)) <= 5 * min(
            len(left), len(right)
        ):
            if 9 * len(left & right) >= 4 * (
                len(left) + len(right)
            ) and is_candidate_pair(a, b):
                clusters.update(
                    dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
                )
    for doc_id, doc_shingles in shingle_sets:
        shingle_counts[doc_id] = max(shingle_counts.get(doc_id, 0), len(doc_shingles))
    return [
        (doc_id, shingle_counts[doc_id], min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def test_min_and_max_hash_collision_rates_match_jaccard_similarity():
    rng = np.random.default_rng(1)
    hasher = MinMaxHash()
    unions = [rng.integers(-(2**63), 2**63, 1_000) for _ in range(150)]
    left, right = (
        hasher.signatures([union[part] for union in unions])
        for part in (np.s_[:900], np.s_[100:])
    )
    for matches in np.hsplit(left == right, 2):
        assert matches.mean() == pytest.approx(0.8, abs=0.01)
        assert matches.reshape(-1, hasher.band_size).all(
            axis=1
        ).mean() == pytest.approx(0.8**8, abs=0.02)


def test_clusters_match_brute_force_for_edge_cases_chains_and_threshold_boundary(spark):
    def make_numbered_text(prefix, start, stop):
        return " ".join(f"{prefix}{number}" for number in range(start, stop))

    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "Two Words",
        "two\nwords",
        "É",
        "é",
        long_text,
        edited(long_text, 1, 2_000),
    ]
    texts += [
        make_numbered_text("at", 0, 5),
        make_numbered_text("at", 0, 6),
        make_numbered_text("below", 0, 80),
        make_numbered_text("below", 0, 100),
    ]
    texts += [
        make_numbered_text("chain", offset, offset + 50) for offset in range(0, 100, 4)
    ] + [generate_text(2, 40)] * 100
    rows = [
        *enumerate(texts[::-1], start=-5),
        (0, generate_text(2, 40)),
        (900, generate_text(3, 9)),
        (900, "two words"),
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, [*rows, (None, "x")]), MinMaxHash(shingle_words=2)
    )
    assert_same_rows(collect_sorted_rows(clusters_df), brute_force_clusters(rows, 2))


def test_tiled_comparison_finds_pairs_missed_by_bucket_representative_despite_executor_loss(
    spark, executor_losses
):
    variants = [edited(generate_text(4, 150), seed, 3) for seed in range(40)]
    texts = [
        *variants,
        *(edited(variants[seed % 30], 100 + seed, 1 + seed % 4) for seed in range(90)),
    ]
    # Two LSH bands of size 1 put nearly all texts in the same two buckets, where one representative matches only a few.
    hasher = MinMaxHash(bands=2, band_size=1)
    buckets = [
        set(bucket_ids.tolist())
        for _, _, bucket_ids in hasher.sketches(pa.array(texts, pa.binary()))
    ]
    expected = brute_force_clusters(
        enumerate(texts), 5, lambda a, b: buckets[a] & buckets[b]
    )
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 80
    clusters_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), hasher, tile_shingles=3_000
    )
    assert_same_rows(collect_sorted_rows(clusters_df), expected)
    assert executor_losses


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(5, 200)
    expected = [(1, text), (4, edited(text, 2, 30)), (5, None), (6, None)]
    docs_df = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text.replace("k", "K")),
            (3, edited(text, 1, 2)),
            (None, "x"),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.recorded
def test_corpus_clusters_match_brute_force(spark, corpus):
    clusters_df = queries.near_duplicate_components(spark, corpus)
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        brute_force_clusters(read_recorded_rows(corpus), 2),
    )

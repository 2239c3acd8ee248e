import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodstream.llm import queries
from moodstream.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    shingle_weights,
)
from moodstream.llm.simhash import HammingIndex, window_fingerprints
from moodstream.llm.words import LETTERS_AND_DIGITS, split_words
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    plain_words,
    generate_text,
    read_recorded_rows,
    shingles,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(1000 + item_id, size)
    for item_id, size in enumerate([6, *range(14, 60), 300, 9_000])
}


def benchmark(spark, rows):
    return make_df(spark, "item_id BIGINT, text STRING", rows)


def matches(items, texts, config=MatchConfig(), weights=None):
    index = ItemIndex(
        [(item_id, text.encode()) for item_id, text in items.items()], config, weights
    )
    return index.matches(pa.array([text.encode() for text in texts]))


@pytest.mark.parametrize("sizes", [[1, 2, 31], [40, 9_000], [10_000]])
def test_window_fingerprints_match_naive_weighted_simhash(sizes):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**64, size=9_100, dtype=np.uint64)
    weights = rng.integers(1, 5, 9_100)
    votes = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64) * 2.0
        - 1
    ) * weights[:, None]
    for size, actual in zip(sizes, window_fingerprints(hashes, weights, sizes)):
        starts = range(len(hashes) - size + 1)
        majority_bits = (
            np.flatnonzero(votes[start : start + size].sum(axis=0) > 0)
            for start in starts[::97]
        )
        expected = [sum(1 << int(bit) for bit in bits) for bits in majority_bits]
        assert (len(actual), actual[::97].tolist()) == (len(starts), expected)


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 15, replace=False))
        for i in range(6_000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).neighbours(probes))) == set(
        zip(*expected)
    )


def test_matches_items_regardless_of_position_case_and_punctuation():
    for n_before, n_after in [(0, 0), (0, 30), (30, 0), (4_090, 5)]:
        texts = [
            f"{generate_text(1, n_before)} {', '.join(item.title().split())} {generate_text(2, n_after)}"
            for item in BENCHMARK_ITEMS.values()
        ]
        assert matches(BENCHMARK_ITEMS, texts) == [
            [(item_id, n_before, len(item.split()), 1.0)]
            for item_id, item in BENCHMARK_ITEMS.items()
        ]


def test_matches_edited_items_with_high_recall_and_valid_similarity():
    n_matched = n_expected = 0
    for (item_id, item), n_edits in itertools.product(
        list(BENCHMARK_ITEMS.items())[:-1], (1, 2, 3)
    ):
        text = f"{generate_text(3, 20)} {edited(item, item_id, n_edits)} {generate_text(4, 20)}"
        item_shingles, doc_shingles = (
            shingles(plain_words(content), 2) for content in (item, text)
        )
        windows = (
            Counter(doc_shingles[start : start + len(item_shingles)])
            for start in range(len(doc_shingles))
        )
        max_jaccard = max(
            (window & Counter(item_shingles)).total()
            / (window | Counter(item_shingles)).total()
            for window in windows
        )
        (doc_matches,) = matches({item_id: item}, [text])
        assert all(0.8 <= match[-1] <= max_jaccard for match in doc_matches)
        n_matched = n_matched + len(doc_matches)
        n_expected = n_expected + (max_jaccard >= 0.8)
    assert n_matched >= 0.9 * n_expected > 60


def test_drops_document_matching_item_except_last_word(spark):
    items_df = benchmark(spark, [(7, generate_text(8, 38))])
    docs_df = documents(spark, [(1, generate_text(8, 37)), (2, generate_text(8, 20))])
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df).drop("matches")
    ) == [(1, True, 36 / 37), (2, False, 0)]
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [2]


@pytest.mark.parametrize("lightest", [4, 1], ids=["even weights", "uneven weights"])
def test_truncated_item_matches_iff_similarity_meets_threshold(lightest):
    weights = np.random.default_rng(2).integers(lightest, 5, 2**22, np.uint8)
    outcomes = Counter()
    index = ItemIndex(
        [(item_id, item.encode()) for item_id, item in BENCHMARK_ITEMS.items()],
        MatchConfig(),
        weights,
    )
    for item_id, item in BENCHMARK_ITEMS.items():
        words = item.split()
        trims = [
            trim
            for trim in itertools.product(
                {0, 1, len(words) // 10, len(words) // 5}, repeat=2
            )
            if any(trim)
        ]
        texts = pa.array(
            [
                " ".join(words[left : len(words) - right]).encode()
                for left, right in [(0, 0), *trims]
            ]
        )
        hashes, offsets = split_words(texts, LETTERS_AND_DIGITS).shingles(2)
        item_hashes, *fragments = np.split(hashes, offsets[1:-1])
        for fragment_hashes, actual in zip(fragments, index.matches(texts[1:])):
            similarity = index.similarity(fragment_hashes, item_hashes)
            assert actual == [(item_id, 0, len(fragment_hashes) + 1, similarity)] * (
                similarity >= 0.8
            )
            outcomes[bool(actual)] += 1
    assert min(outcomes[True], outcomes[False]) > 100


def test_downweights_boilerplate_shared_by_many_items(spark):
    boilerplate = generate_text(5, 40)
    items = {
        item_id: f"{boilerplate} {generate_text(item_id, 4)} end{item_id}"
        for item_id in range(10, 90)
    }
    other_question = f"{boilerplate} {generate_text(10, 2)} quite another question"
    assert matches({10: items[10]}, [other_question], MatchConfig(radius=20)) != [[]]
    weights = shingle_weights(benchmark(spark, items.items()), shingle_words=2)
    assert matches(
        items, [other_question, items[10]], MatchConfig(radius=20), weights
    ) == [[], [(10, 0, 45, 1.0)]]


def test_shingle_weights_are_independent_of_index_sharding(spark):
    boilerplate = generate_text(5, 60)
    items_df = benchmark(
        spark, [(item_id, f"{boilerplate} end{item_id}") for item_id in range(4)]
    )
    docs_df = documents(
        spark,
        [
            (
                1,
                f"some other words stand in front of it {boilerplate} end0 and more follow",
            )
        ],
    )
    unsharded, sharded = (
        find_contamination(docs_df, items_df, max_index_bytes=size).first()
        for size in (10**8, 12_000)
    )
    assert unsharded == sharded
    assert [match.similarity for match in unsharded.matches] == [
        1,
        *[pytest.approx(59 * 3 / (59 * 3 + 2 * 4))] * 3,
    ]


def test_does_not_match_item_split_across_adjacent_texts():
    words = BENCHMARK_ITEMS[30].split()
    assert matches(
        BENCHMARK_ITEMS,
        [" ".join(words[:20]), " ".join(words[20:]), generate_text(6, 20_000)],
    ) == [[], [], []]


@pytest.mark.parametrize(
    "max_index_bytes", [10**8, 10_000], ids=["one index", "several"]
)
def test_handles_edge_case_documents_and_items(spark, max_index_bytes):
    items_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[1]),
            (1, BENCHMARK_ITEMS[1]),
            (2, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[3]),
            (4, None),
            (5, "x"),
        ],
    )
    repeated_item_text = (
        f"{generate_text(7, 200_000)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}"
    )
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (10, repeated_item_text),
            (10, repeated_item_text),
            (None, BENCHMARK_ITEMS[3]),
        ],
    )
    result_df = find_contamination(docs_df, items_df, max_index_bytes=max_index_bytes)
    expected = [(doc_id, False, 0.0, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, True, 1.0, [(None, 0, 16, 1.0)])]
    expected += [(10, True, 1.0, [(1, 200_000, 14, 1.0), (2, 200_000, 14, 1.0)])] * 2
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.matches))) for row in result_df.collect()],
        expected,
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 10"))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )
    for items in ([], [(1, None)]):
        result_df = find_contamination(
            documents(spark, [(1, "a b")]), benchmark(spark, items)
        )
        assert collect_sorted_rows(result_df) == [(1, False, 0, [])]


@pytest.mark.recorded
def test_flags_corpus_documents_containing_items_without_false_positives(spark, corpus):
    item_shingles = [
        set(shingles(plain_words(text), 3))
        for _, text in read_recorded_rows(corpus, "benchmark", ("item_id", "text"))
    ]
    shingles_by_doc_id = {
        doc_id: set(shingles(plain_words(text), 3))
        for doc_id, text in read_recorded_rows(corpus)
    }
    max_containment = {
        doc_id: max(len(item & doc) / len(item) for item in item_shingles)
        for doc_id, doc in shingles_by_doc_id.items()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, corpus).collect()
        if row.contaminated
    }
    full_overlap_ids, high_overlap_ids = (
        {doc_id for doc_id, score in max_containment.items() if score >= threshold}
        for threshold in (1, 0.7)
    )
    assert full_overlap_ids and full_overlap_ids <= flagged_ids <= high_overlap_ids

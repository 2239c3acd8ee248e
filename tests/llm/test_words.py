import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.llm.arrays import sizes_to_offsets, batch_by_size
from moodstream.llm.tasks import row_slices
from moodstream.llm.words import LETTERS_AND_DIGITS, LOWER_CASE, split_words
from tests.llm.corpora import (
    DETERMINISTIC_SETTINGS,
    plain_words,
    shingles,
    spaced_words,
)

TEXTS = st.lists(st.text("abAB É\n\t\x0b\x00\x1f\u00a0.-1", max_size=30), max_size=6)


def binary(texts):
    return pa.array([b"skipped", *(text.encode() for text in texts)])[1:]


@settings(DETERMINISTIC_SETTINGS)
@given(
    TEXTS,
    st.sampled_from([(LOWER_CASE, spaced_words), (LETTERS_AND_DIGITS, plain_words)]),
)
def test_split_words_matches_regex_reference(texts, tokenization):
    char_map, reference_split = tokenization
    vocabulary, codes, offsets = split_words(binary(texts), char_map)
    words = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    assert [words[start:stop] for start, stop in itertools.pairwise(offsets)] == list(
        map(reference_split, texts)
    )


@settings(DETERMINISTIC_SETTINGS)
@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    hashes, offsets = split_words(binary(texts), LOWER_CASE).shingles(shingle_size)
    expected = [shingles(spaced_words(text), shingle_size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = list(itertools.chain(*expected))
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_slices_respect_size_limit_except_for_oversized_rows():
    sizes = [2, 3, 0, 9, 1, 4, 1]
    expected = [[2, 3, 0], [9], [1, 4], [1]]
    assert (
        [sizes[row_slice] for row_slice in row_slices(sizes_to_offsets(sizes), 5)]
        == list(batch_by_size(sizes, int, 5))
        == expected
    )

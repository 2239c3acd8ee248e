import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from moodstream.llm import context_mixing, queries
from moodstream.llm.context_mixing import ContextMixer
from moodstream.llm.language_model import (
    LanguageModel,
    train_language_model,
    with_language_model_scores,
)
from moodstream.llm.unigrams import count_tokens, unigram_scores
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_recorded_rows,
    spaced_words,
)

TRAINING_DOCS = list(
    enumerate([*(generate_text(seed, 300) for seed in range(60)), *EDGE_CASE_TEXTS])
)
DOCS_TO_SCORE = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(100, 40_000), "KA Lo unseen"]),
    (1, "ka"),
    (1, "ka"),
    (None, "ka"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_DOCS), table_bits=20)


def bits_per_byte(model, text):
    return model.mixer.code_lengths([text.encode()])[0] / (len(text.encode()) + 1)


def reference_unigram_scores(training_docs, docs_to_score):
    counts = Counter(
        token for _, text in training_docs for token in [*spaced_words(text), None]
    )
    total = counts.total()
    for doc_id, text in docs_to_score:
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"ka l", b"\xff\xff\xff\xff", b"#$%&"):
        prediction = model.mixer._predict(
            int.from_bytes(context) << 8 | np.arange(256, dtype=np.uint64)
        )
        bit_probs = 1 / (1 + np.exp(-prediction.refined * (2 * prediction.bits - 1)))
        assert bit_probs.reshape(256, 8).prod(axis=1).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_unseen_text_compresses_better_than_shuffled_text(model):
    text = generate_text(200, 500)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    assert bits_per_byte(model, text) < 2.3 < 5 < bits_per_byte(model, shuffled)


def test_learned_weights_outperform_uniform_weights(model):
    text = generate_text(201, 80)
    assert bits_per_byte(model, text) < 0.98 * bits_per_byte(
        LanguageModel(ContextMixer(model.mixer.counts)), text
    )


def test_final_mixer_adapts_within_a_text_and_resets_between_texts(model):
    phrase = b"some other tongue than it knows "
    short_bits, long_bits, rescored_bits = model.mixer.code_lengths(
        [phrase * 16, phrase * 1600, phrase * 16]
    )
    assert long_bits < 0.8 * 100 * short_bits
    assert short_bits == rescored_bits


def test_code_lengths_are_independent_of_batch_size(model, monkeypatch):
    texts = [
        generate_text(300, 40_000).encode(),
        random.Random(1).randbytes(200_000).hex().encode(),
        b"ka",
    ]
    expected = model.mixer.code_lengths(texts)
    monkeypatch.setattr(context_mixing, "_GROUP_BYTES", 1)
    assert model.mixer.code_lengths(texts) == pytest.approx(expected, rel=1e-9)


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, TRAINING_DOCS[::-1], partitions=1), table_bits=20
    )
    assert all(
        np.array_equal(table, vars(retrained.mixer)[name])
        for name, table in vars(model.mixer).items()
    )


def test_hash_table_grows_with_corpus_to_limit_collisions(spark):
    small, large = (
        train_language_model(documents(spark, rows)).mixer.counts
        for rows in (TRAINING_DOCS[:1], TRAINING_DOCS)
    )
    assert len(large) >= 4 * len(small)
    assert all(0.1 < counts.any(axis=1).mean() < 0.6 for counts in (small, large))


def test_saturated_hash_table_detects_unseen_contexts_and_preserves_seen_counts(spark):
    mixer = train_language_model(documents(spark, TRAINING_DOCS), table_bits=14).mixer
    assert mixer.counts.any(axis=1).mean() > 0.8
    unseen_ngrams = np.random.default_rng(0).integers(
        2**40, size=2_000, dtype=np.uint64
    )
    assert (mixer._predict(unseen_ngrams).inputs[-1] == 0).mean() > 0.8
    seen_ngrams, _ = next(
        context_mixing.count_grams([(text or "").encode() for _, text in TRAINING_DOCS])
    )
    assert np.array_equal(
        mixer._predict(seen_ngrams).inputs,
        ContextMixer(mixer.counts)._predict(seen_ngrams).inputs,
    )


def test_serialization_round_trip_preserves_scores(model):
    restored = LanguageModel.from_bytes(
        LanguageModel(model.mixer, as_words=True).to_bytes()
    )
    assert restored.as_words is True
    assert bits_per_byte(restored, generate_text(202, 80)) == bits_per_byte(
        model, generate_text(202, 80)
    )


def test_scores_each_row_independently(spark, model):
    scored_df = with_language_model_scores(
        documents(spark, DOCS_TO_SCORE), model
    ).select("doc_id", "score", "bits_per_byte")
    texts = [(text or "").encode() for _, text in DOCS_TO_SCORE]
    expected = [
        (doc_id, -bits * math.log10(2), bits / (len(text) + 1))
        for (doc_id, _), text, bits in zip(
            DOCS_TO_SCORE, texts, model.mixer.code_lengths(texts).tolist()
        )
    ]
    assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_word_model_normalizes_case_and_whitespace_and_evaluates_udf_once(spark, model):
    docs_df = documents(spark, enumerate(["ka lo", " KA\t\nLo "]))
    scored_df = with_language_model_scores(
        docs_df, LanguageModel(model.mixer, as_words=True)
    ).select("score", "bits_per_byte")
    assert [row.bits_per_byte for row in scored_df.collect()] == [
        bits_per_byte(model, "ka lo")
    ] * 2
    assert "pythonUDF1" not in get_physical_plan(scored_df)


def test_empty_corpus_yields_eight_bits_per_byte_and_no_known_tokens(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, table_bits=8)
    counts = count_tokens(empty_df)
    assert bits_per_byte(model, "any") == pytest.approx(8)
    assert collect_sorted_rows(
        unigram_scores(documents(spark, [(1, "any")]), counts)
    ) == [(1, 2, 0, 0, 0.0)]
    assert unigram_scores(with_language_model_scores(empty_df, model), counts).isEmpty()


@pytest.mark.parametrize(
    "max_common_bytes",
    [0, 2_000, 10**7],
    ids=["all joined", "both", "all in the tasks"],
)
def test_unigram_scores_match_reference(spark, max_common_bytes):
    counts = count_tokens(documents(spark, TRAINING_DOCS))
    scored_df = unigram_scores(
        documents(spark, DOCS_TO_SCORE), counts, max_common_bytes=max_common_bytes
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        reference_unigram_scores(TRAINING_DOCS, DOCS_TO_SCORE),
    )


@pytest.mark.recorded
def test_corpus_scoring_excludes_held_out_split_from_training(spark, corpus):
    scored_rows = queries.language_model_scores(spark, corpus).collect()
    corpus_rows = read_recorded_rows(corpus)
    held_out = {row.doc_id: row for row in scored_rows if row.held_out}
    assert held_out.keys() == {
        doc_id for doc_id, _ in corpus_rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    assert_same_rows(
        baseline,
        reference_unigram_scores(
            [row for row in corpus_rows if row[0] not in held_out], corpus_rows
        ),
    )
    assert np.median([row.bits_per_byte for row in held_out.values()]) < 2.5

"""Tests for trained models on held-out data. The slang posts are synthetic."""

import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodstream.operators.discovery import topic_sentiment, with_topics
from moodstream.operators.learning import (
    LabelModel,
    LearnedScorer,
    ScoreModel,
    train_label_models,
    train_score_model,
)
from moodstream.operators.stages import prepare_posts_for_scoring
from moodstream.plans import learning
from moodstream.plans.workspace import create_recording_scorer
from moodstream.schemas import LABELS, MESSAGE, POINT, RATED_POST
from moodstream.sources.recording import Recording
from moodstream.streaming.learned import LABELLED_POSTS, start_labelling
from tests.building import (
    NOON,
    FileStreamSource,
    at,
    make_df,
    make_message,
    point,
    write_table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

SLANG = {
    "zesty": ("Positive", "Subjective", 0.8),
    "not zesty": ("Negative", "Subjective", -0.4),
    "bricked": ("Negative", "Objective", -0.6),
    "tipoff": ("Neutral", "Objective", 0.0),
}
EDGE_CASE_TEXTS = ["", " ", "\U0001f3c0", "unheard-of"]


def generate_slang_posts(count, seed):
    rng = random.Random(seed)
    for phrase in rng.choices(list(SLANG), k=count):
        yield " ".join(
            [*rng.choices("the game was a big night for them".split(), k=3), phrase]
        ), *SLANG[phrase]


def ratings(spark, count, seed, extra_rows=()):
    rows = [
        (0, NOON, text, polarity, subjectivity)
        for text, polarity, subjectivity, _ in generate_slang_posts(count, seed)
    ]
    return make_df(spark, RATED_POST, [*rows, *((0, NOON, *row) for row in extra_rows)])


def texts(spark, values):
    return make_df(spark, "text STRING", [(value,) for value in values])


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    noisy_rows = [
        (None, "Positive", None),
        ("zesty", "unsure", "objective"),
        ("zesty", "Negative", "Objective"),
    ] * 5
    train_label_models(
        ratings(spark, 400, 1, noisy_rows), ratings(spark, 100, 2), str(model_dir)
    )
    return model_dir


def test_saved_models_include_held_out_accuracy(models):
    assert json.loads((models / "accuracy.json").read_text()) == {
        "polarity": 1.0,
        "subjectivity": 1.0,
    }


def test_label_model_is_case_insensitive_and_labels_every_text(spark, models):
    predictions_df = LabelModel.load(str(models), "polarity").predict(
        texts(spark, ["NOT Zesty", "not zesty", *EDGE_CASE_TEXTS])
    )
    predictions_by_text = {
        text: (label, confidence)
        for text, label, confidence in collect_sorted_rows(predictions_df)
    }
    assert predictions_by_text["NOT Zesty"] == predictions_by_text["not zesty"]
    assert all(
        label in LABELS["polarity"] and 1 / 3 <= confidence <= 1
        for label, confidence in predictions_by_text.values()
    )


def test_learned_scorer_can_replace_lexicon_scorer(spark, models):
    scored_df = LearnedScorer(str(models))(texts(spark, SLANG)).select(
        "text", "polarity", "subjectivity"
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(text, *labels[:2]) for text, labels in SLANG.items()],
    )


def test_streaming_labels_match_batch_and_model_change_requires_new_checkpoint(
    spark, models, tmp_path, store, run
):
    source = FileStreamSource(spark, tmp_path / "raw", MESSAGE)
    for message_id, text in enumerate(["zesty", "so bricked"]):
        start_labelling(
            source.land(make_message(message_id, {"text": text})),
            str(models),
            store,
            run,
        ).awaitTermination()
    batch_df = LabelModel.load(str(models), "polarity").predict(
        texts(spark, ["zesty", "so bricked"])
    )
    assert collect_sorted_rows(
        store.read(LABELLED_POSTS).select("text", "polarity", "confidence")
    ) == collect_sorted_rows(batch_df)
    (tmp_path / "other").symlink_to(models)
    with pytest.raises(ValueError, match="new checkpoint"):
        start_labelling(source.stream, str(tmp_path / "other"), store, run)


def test_score_model_fits_valid_scores_and_predicts_within_range(spark, tmp_path):
    def make_points_df(seed):
        rows = [
            point(0, polarity=score, text=text)
            for text, _, _, score in generate_slang_posts(400, seed)
        ]
        return make_df(
            spark,
            POINT,
            rows
            + [
                point(0, polarity=invalid, text="zesty")
                for invalid in (None, float("nan"), -99.0)
            ],
        )

    train_score_model(make_points_df(1), make_points_df(2), str(tmp_path))
    assert (
        json.loads((tmp_path / "error.json").read_text())["mean_squared_error"] < 0.01
    )
    predictions_df = ScoreModel.load(str(tmp_path)).predict(
        texts(spark, ["bricked not zesty " * 50, *EDGE_CASE_TEXTS])
    )
    assert all(-1 <= score <= 1 for _, score in collect_sorted_rows(predictions_df))


def test_reports_predict_every_held_out_text_without_data_leakage(spark, tmp_path):
    train_rows = [(at(0), *post) for post in generate_slang_posts(200, 3)]
    held_out_rows = [
        (at(hours=12), text, "Negative", "Objective", -1.0)
        for text in ["zesty"] * 500 + [*EDGE_CASE_TEXTS, None]
    ]
    rows = list(enumerate(train_rows + held_out_rows))
    write_table(
        tmp_path / "rated_posts.parquet",
        RATED_POST,
        [(n, *row[:-1]) for n, row in rows],
    )
    write_table(
        tmp_path / "post_points.parquet",
        POINT,
        [point(n, row[0], row[-1], row[1]) for n, row in rows],
    )
    labels = {
        n: labels
        for n, *labels in collect_sorted_rows(
            learning.learn_sentiment_labels(spark, str(tmp_path))
        )
    }
    scores = dict(
        collect_sorted_rows(learning.learn_stored_scores(spark, str(tmp_path)))
    )
    assert sorted(labels) == sorted(scores) == list(range(200, len(rows) - 1))
    assert labels[200] == ["Positive", "Subjective"]
    assert scores[200] == pytest.approx(0.8, abs=0.1)


def test_topic_sentiment_recovers_synthetic_topics_and_counts_every_point(spark):
    rng = random.Random(6)
    topic_words = {
        1.0: "rain wind storm cloud frost hail sun fog",
        -1.0: "drum bass gig album song riff band tour",
    }
    rows = [
        point(
            0,
            polarity=polarity,
            text=" ".join(rng.sample(topic_words[polarity].split(), 3)),
        )
        for polarity in [*topic_words] * 200
    ]
    points_df = make_df(
        spark,
        POINT,
        [*rows, point(0, polarity=0.0, text=None), point(0, polarity=0.0, text="the")],
    )
    topics = sorted(
        topic_sentiment(points_df, topics=2).collect(),
        key=lambda topic: topic.avg_polarity,
    )
    assert [(topic.posts, topic.avg_polarity) for topic in topics] == [
        (200, -1.0),
        (2, 0.0),
        (200, 1.0),
    ]
    assert [set((topic.top_words or "").split()) for topic in topics] == [
        set(topic_words[-1.0].split()),
        set(),
        set(topic_words[1.0].split()),
    ]


def test_topics_are_assigned_regardless_of_word_frequency(spark):
    rare_word_texts = [
        " ".join(f"word{text_id}x{position}" for position in range(100))
        for text_id in range(250)
    ]
    points_df = make_df(
        spark,
        POINT,
        [
            point(0, text=text)
            for text in [
                *rare_word_texts,
                *map("chant {}".format, rare_word_texts),
                "chant",
            ]
        ],
    )
    assert with_topics(points_df).filter("topic IS NULL OR top_words = ''").isEmpty()


def test_score_model_trains_with_more_terms_than_hash_buckets(spark, monkeypatch):
    monkeypatch.setattr("moodstream.operators.learning.TERM_BUCKETS", 64)
    words = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    points_df = make_df(
        spark,
        POINT,
        [point(0, NOON, 0.9, word) for word in words]
        + [point(0, NOON, -0.9, "")] * 900,
    )
    positive_df = (
        ScoreModel.train(points_df)
        .predict(texts(spark, words))
        .filter("predicted_polarity > 0")
    )
    # A few words hash to the same bucket as the start-of-text token, so they look like empty text to the model.
    assert positive_df.count() > 0.9 * len(words)


@pytest.mark.recorded
class TestRecorded:
    @pytest.fixture
    def folder(self, recordings):
        return str(recordings / "sf0.01")

    def test_label_accuracy_beats_majority_baseline_by_ten_percentage_points(
        self, spark, folder
    ):
        rated_df = Recording(spark, folder).read("rated_posts")
        held_out_rows = (
            learning.learn_sentiment_labels(spark, folder)
            .join(rated_df, "rating_id")
            .collect()
        )
        for label_col, labels in LABELS.items():
            valid_rows = [row for row in held_out_rows if row[label_col] in labels]
            correct_count = sum(
                row[label_col] == row[f"predicted_{label_col}"] for row in valid_rows
            )
            assert correct_count >= max(
                Counter(row[label_col] for row in valid_rows).values()
            ) + 0.1 * len(valid_rows)

    def test_score_mse_beats_mean_baseline_by_twenty_percent(self, spark, folder):
        valid_df = (
            Recording(spark, folder)
            .points()
            .filter(F.col("polarity_val").between(-1, 1))
        )
        held_out_df = learning.learn_stored_scores(spark, folder).join(
            valid_df, "point_id"
        )
        residual = F.col("predicted_polarity") - F.col("polarity_val")
        mse, variance = held_out_df.agg(
            F.avg(residual * residual), F.var_pop("polarity_val")
        ).first()
        assert mse <= 0.8 * variance

    def test_streaming_labels_mostly_agree_with_strong_lexicon_scores(
        self, spark, folder
    ):
        recording = Recording(spark, folder)
        scored_rows = create_recording_scorer(recording)(
            prepare_posts_for_scoring(recording.read("raw_messages"))
        ).collect()
        labels = {
            row.message_id: row.polarity
            for row in learning.stream_learned_polarity(spark, folder).collect()
        }
        assert labels.keys() == {row.message_id for row in scored_rows}
        agreements = [
            labels[row.message_id] == row.polarity
            for row in scored_rows
            if abs(row.polarity_v) >= 0.5
        ]
        assert sum(agreements) >= 0.58 * len(agreements)

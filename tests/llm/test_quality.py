import zlib

import numpy as np
import pytest

from moodstream.llm import queries
from moodstream.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_text,
    read_recorded_rows,
)

TRAINING_DOCS = [
    (seed, generate_text(seed, 60) if seed % 4 else junk(seed)) for seed in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in TRAINING_DOCS]
SETTINGS = {"max_examples": 150, "min_steps": 1_500}


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, TRAINING_DOCS),
        make_df(spark, LABEL_SCHEMA, LABELS),
        **SETTINGS,
    )


def test_drops_only_low_quality_unseen_docs_and_preserves_columns(spark, model):
    good_rows = [(seed, generate_text(seed, seed - 999)) for seed in range(1000, 1100)]
    docs_df = documents(
        spark, good_rows + [(seed, junk(seed)) for seed in range(2000, 2030)]
    )
    assert collect_sorted_rows(
        drop_low_quality(docs_df, QualityModel.from_bytes(model.to_bytes()))
    ) == collect_sorted_rows(documents(spark, good_rows))


def test_training_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, model
):
    docs_df = documents(
        spark,
        [*TRAINING_DOCS[::-1], *TRAINING_DOCS[:9], (None, "x"), (500, "x"), (501, "x")],
        partitions=5,
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*LABELS, *LABELS[:9], (None, 0), (500, None), (501, 7), (502, 0)],
    )
    retrained = train_quality_model(docs_df, labels_df, **SETTINGS)
    assert all(
        np.array_equal(table, vars(retrained)[name])
        for name, table in vars(model).items()
    )


def test_scores_each_row_independently_using_its_full_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "ka",
        "ka",
        f"{generate_text(1, 50_000)} {junk(3) * 5_000}",
    ]
    single_partition_df, multi_partition_df = (
        score_quality(documents(spark, [*enumerate(texts), (None, "ka")], n), model)
        for n in (1, 7)
    )
    assert_same_rows(
        collect_sorted_rows(single_partition_df),
        collect_sorted_rows(multi_partition_df),
    )
    scores = {
        doc_id: score
        for doc_id, score, predicted in collect_sorted_rows(single_partition_df)
        if predicted == (score >= 0.3)
    }
    assert len(scores) == len(texts) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[6] == scores[7] == scores[None]
        and scores[8] < 0.3
    )


def test_empty_training_set_yields_equal_class_probabilities(spark):
    model = train_quality_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, LABELS)
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "any")]), model)
    ) == [(1, 0.5, 1)]
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.recorded
def test_predicts_held_out_corpus_labels_accurately(spark, corpus):
    labels = dict(read_recorded_rows(corpus, "labels", ("doc_id", "quality")))
    scored_rows = queries.quality_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )

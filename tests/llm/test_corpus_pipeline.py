from collections import Counter

import pytest

import corpus_pipeline
from moodstream.llm.mixing import schedule_sources
from moodstream.llm.token_files import token_file_checksums
from moodstream.sources.scratch import written
from tests.building import write_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    junk,
    generate_text,
)

BENCHMARK_ITEM = generate_text(9_000, 30)
CLEAN_DOCS = [
    (seed, generate_text(seed, 600), "hot" if seed % 10 else "rare")
    for seed in range(200)
]
EDGE_CASE_DOCS = [
    (200 + i, text, None)
    for i, text in enumerate([*EDGE_CASE_TEXTS[:4], generate_text(200, 40_000)])
]
LOW_QUALITY_DOCS = [(seed, junk(seed), "hot") for seed in range(300, 360)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[1][1], "rare"),
    (401, edited(CLEAN_DOCS[2][1], 1, 3), "hot"),
    (None, generate_text(401, 50), "hot"),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500, 80)} {BENCHMARK_ITEM} {generate_text(501, 80)}", "hot")
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    write_table(folder / "documents.parquet", DOCUMENT_SCHEMA, [])
    write_table(
        folder / "benchmark.parquet",
        "item_id BIGINT, text STRING",
        [(0, BENCHMARK_ITEM)],
    )
    write_table(
        folder / "labels.parquet",
        LABEL_SCHEMA,
        [
            (row[0], int(row[0] < 300))
            for row in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS[::2] + EDGE_CASE_DOCS
        ],
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the input documents and each stage's output by name, with outputs materialized as many small files."""
    tables = {
        "documents": documents(
            spark,
            CLEAN_DOCS
            + EDGE_CASE_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + [CLEAN_DOCS[5]],
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = written(
            stage(spark, [*tables.values()][-1], folder), maxRecordsPerFile=25
        )
    return tables


def ids(docs):
    return {
        row[0]
        for row in (docs if isinstance(docs, list) else docs.select("doc_id").collect())
    }


def test_each_filter_drops_only_targeted_documents(outputs):
    assert ids(outputs["quality"]) == ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert ids(outputs["near_dedup"]) == ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
    )
    assert collect_sorted_rows(outputs["decontamination"]) == collect_sorted_rows(
        documents(outputs["documents"].sparkSession, CLEAN_DOCS + EDGE_CASE_DOCS)
    )


def test_mixing_downweights_largest_source_and_preserves_rows_and_columns(outputs):
    source_by_doc_id = dict(outputs["mixing"].select("doc_id", "source").collect())
    sources = [
        source_by_doc_id[row.doc_id]
        for row in outputs["token_ids"].orderBy("start").collect()
    ]
    prefix_counts = Counter(sources[: len(sources) - sources[::-1].index("rare")])
    assert (
        prefix_counts["rare"] == 20
        and 2.5 < prefix_counts["hot"] / prefix_counts["rare"] < 3.8
    )
    assert collect_sorted_rows(outputs["mixing"]) == collect_sorted_rows(
        outputs["decontamination"]
    )
    assert outputs["mixing"].columns == outputs["documents"].columns


def test_token_stream_is_contiguous_and_follows_mixing_order(outputs):
    scheduled_rows = (
        schedule_sources(outputs["decontamination"])
        .filter("in_mix")
        .orderBy("position")
        .collect()
    )
    token_rows = outputs["token_ids"].orderBy("start").collect()
    assert [row.doc_id for row in token_rows] == [row.doc_id for row in scheduled_rows]
    assert [row.start for row in token_rows] == [
        0,
        *(row.start + row.n_tokens for row in token_rows[:-1]),
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        [(doc_id, "ka lo", None, None, 5) for doc_id in range(6)],
    )
    started_stages = []

    def run_with_filters(**conditions):
        def make_stage(name):
            return name, lambda _, docs_df, __: started_stages.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [*map(make_stage, conditions), corpus_pipeline.STAGES[-1]],
        )
        return corpus_pipeline.run(
            spark, str(tmp_path), stages_folder=str(tmp_path / "stages")
        )

    with pytest.raises(Exception, match="stopped"):
        run_with_filters(
            first="doc_id > 0", second="if(doc_id = 5, raise_error('stopped'), true)"
        )
    assert [table.name for table in (tmp_path / "stages").iterdir()] == ["first"]
    assert ids(run_with_filters(first="doc_id > 0", second="doc_id < 5")) == {
        1,
        2,
        3,
        4,
    }
    assert started_stages == ["first", "second", "second"]


def test_empty_corpus_produces_empty_token_stream(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).collect() == []
    assert token_file_checksums(spark, str(tmp_path)).collect() == []

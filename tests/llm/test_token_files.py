import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodstream.llm import queries, varbyte
from moodstream.llm.token_files import decode_file, read_token_files, write_token_files
from moodstream.llm.tokenizing import TextEncoder, WordEncoder, encoder_for
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    generate_text,
    read_recorded_rows,
)

TEXT_FRAGMENTS = [
    *"abZ'sté İJµªß.,|<>1 \n\x0b\x1f\x85\u00a0\u0301\u030c\u0338",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "ΟΣ",
]


@pytest.fixture(scope="module")
def word_level(tokenizers_folder):
    return tokenizers_folder / queries.TOKENIZER_FILE


@pytest.fixture(scope="module")
def encoders(word_level):
    tokenizer_json = word_level.read_text()
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json, max_bytes=3_000)


def reference_token_stream(rows, tokenizer_path, eos_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def test_varbyte_encodes_known_values():
    assert varbyte.encode(np.array([1, 256, 65_536, 2**32 - 1, 7])) == (
        bytes([0b11_10_01_00, 0]),
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7]),
    )


@settings(DETERMINISTIC_SETTINGS)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(numbers):
    control, data = (
        np.frombuffer(stream, np.uint8)
        for stream in varbyte.encode(np.array(numbers, np.uint32))
    )
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers


@settings(DETERMINISTIC_SETTINGS, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_text, by_word = (
        encoder.encode(pa.array(texts, pa.binary())) for encoder in encoders
    )
    assert [part.tolist() for part in by_word] == [part.tolist() for part in by_text]


def test_word_encoder_is_used_only_for_word_level_tokenizers(
    tokenizers_folder, word_level
):
    assert type(encoder_for(word_level.read_text())) is WordEncoder
    assert (
        type(encoder_for((tokenizers_folder / "byte_bpe_50k.json").read_text()))
        is TextEncoder
    )


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, word_level
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    rows = sorted(
        [*enumerate(texts, start=-3), (20, texts[23])], key=lambda row: row[0]
    )
    docs_df = documents(spark, [*rows[::-1], (None, "no id")])
    output_dir = tmp_path / "my tokens"
    write_token_files(
        docs_df, str(output_dir), str(word_level), 2, max_file_bytes=2_000
    )
    files = sorted((output_dir / "files").glob("*.tokens"))
    shutil.copy(files[0], output_dir / "files" / "left-by-a-lost-executor.tokens")

    expected = list(reference_token_stream(rows, word_level, 2))
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )
    assert [
        ids.tolist() for file in files for _, ids in decode_file(file.read_bytes())
    ] == [row[3] for row in expected]
    counts = Counter(token for row in expected for token in row[3])
    content = files[-1].read_bytes()
    assert (
        np.array(
            sorted(counts, key=lambda token: (-counts[token], token)), "<u4"
        ).tobytes()
        in content
    )
    assert len(files) > 5
    with pytest.raises(ValueError, match="not as long"):
        next(decode_file(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), str(word_level), 2)


def test_supports_custom_tokenizer_sort_order_and_eos_id(
    spark, tmp_path, tokenizers_folder
):
    rows = list(enumerate(["Two  spaces", *EDGE_CASE_TEXTS]))
    tokenizer_path = tokenizers_folder / "byte_bpe_50k.json"
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        str(tokenizer_path),
        70_000,
        order=-F.col("doc_id"),
    )
    actual = sorted(
        map(tuple, read_token_files(spark, str(tmp_path)).collect()), reverse=True
    )
    assert actual == list(reference_token_stream(rows[::-1], tokenizer_path, 70_000))


def test_empty_input_round_trip_returns_no_rows(spark):
    assert queries.round_trip_token_files(documents(spark, [])).collect() == []


@pytest.mark.recorded
def test_corpus_round_trip_checksums_match_reference_tokenizer(
    spark, corpus, word_level
):
    stream = reference_token_stream(sorted(read_recorded_rows(corpus)), word_level, 2)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stream]
    assert sorted(map(tuple, queries.token_ids(spark, corpus).collect())) == expected

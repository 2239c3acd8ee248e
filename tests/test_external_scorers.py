"""Test scorers with external dependencies using a stub TextBlob package and a stub ONNX model."""

import json
import math
import sys

import numpy as np
import pytest

from moodstream.operators.external_scorers import TransformerScorer, textblob_scorer
from tests.building import make_df
from tests.comparing import collect_sorted_rows

# Each token's contribution to the stub model's negative, neutral and positive logits.
LOGITS = {
    "[PAD]": [9, 0, 0],
    "[CLS]": [0, 1, 0],
    "[UNK]": [0, 0, 0],
    "yay": [0, 0, 3],
    "boo": [3, 0, 0],
}

TEXTBLOB_STUB_SOURCE = """
from types import SimpleNamespace

class TextBlob:
    def __init__(self, text):
        self.sentiment = SimpleNamespace(polarity=float(text), subjectivity=0.75)
"""


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number * 8 + 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*pair) for pair in fields)


def build_logit_sum_model():
    """Build a serialized ONNX model that sums `LOGITS` over the unmasked tokens."""
    float32, int64 = 1, 7

    def make_node(op_type, inputs, output, *attributes):
        return 1, encode_protobuf(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *((5, a) for a in attributes),
        )

    def make_matrix_value_info(name, elem_type):
        shape = encode_protobuf(
            (1, encode_protobuf((2, "rows"))),
            (1, encode_protobuf((2, f"{name}_columns"))),
        )
        return encode_protobuf(
            (1, name),
            (2, encode_protobuf((1, encode_protobuf((1, elem_type), (2, shape))))),
        )

    table = np.array(list(LOGITS.values()), np.float32)
    graph = encode_protobuf(
        make_node("Gather", ["table", "input_ids"], "tokens"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            encode_protobuf((1, "to"), (3, float32), (20, 2)),
        ),
        make_node(
            "Einsum",
            ["mask", "tokens"],
            "logits",
            encode_protobuf((1, "equation"), (4, "bt,btc->bc"), (20, 3)),
        ),
        (2, "sum"),
        (
            5,
            encode_protobuf(
                (1, len(table)),
                (1, 3),
                (2, float32),
                (8, "table"),
                (9, table.tobytes()),
            ),
        ),
        (11, make_matrix_value_info("input_ids", int64)),
        (11, make_matrix_value_info("attention_mask", int64)),
        (12, make_matrix_value_info("logits", float32)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("model")
    vocabulary = {token: token_id for token_id, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(build_logit_sum_model())
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {0: "NEGATIVE", 1: "neutral", 2: "Positive"}})
    )
    return str(model_dir)


def polarity_from_logits(negative, neutral, positive):
    return (math.exp(positive) - math.exp(negative)) / sum(
        map(math.exp, (negative, neutral, positive))
    )


def test_transformer_scores_full_text_in_chunks(spark, model_folder):
    expected = {
        "yay": polarity_from_logits(0, 1, 3),
        "boo boo yay": polarity_from_logits(6, 1, 3),
        "x x x x x x x x boo": polarity_from_logits(3, 1, 0) / 9,
        "": 0.0,
        None: 0.0,
    }
    scorer = TransformerScorer(spark, model_folder, max_tokens=5, pieces_per_call=3)
    scored_df = scorer(
        make_df(spark, "text STRING", [(text,) for text in expected]).coalesce(1)
    )
    assert dict(
        collect_sorted_rows(scored_df.select("text", "polarity_v"))
    ) == pytest.approx(expected, abs=1e-6)


def test_transformer_fails_fast_on_missing_model_files(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="model.onnx, tokenizer.json, config.json"
    ):
        TransformerScorer(spark, str(tmp_path))


def test_missing_textblob_raises_instead_of_scoring_zero(monkeypatch):
    monkeypatch.setitem(sys.modules, "textblob", None)
    with pytest.raises(ModuleNotFoundError, match="textblob"):
        textblob_scorer()


def test_textblob_scores_pass_through_and_default_to_zero_on_error(spark, tmp_path):
    (tmp_path / "textblob.py").write_text(TEXTBLOB_STUB_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "textblob.py"))
    scored_df = textblob_scorer()(
        make_df(spark, "text STRING", [("-0.5",), ("fails",)])
    )
    assert collect_sorted_rows(scored_df) == [
        ("-0.5", -0.5, "Negative", 0.75, "Subjective"),
        ("fails", 0.0, "Neutral", 0.0, "Objective"),
    ]

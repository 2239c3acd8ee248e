"""Scorers with external dependencies: the TextBlob package or a pre-trained transformer model."""

from __future__ import annotations

import importlib.util
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.once import with_columns_once
from moodstream.operators.scoring import FunctionScorer, Scorer
from moodstream.sources.files import RootedFileSystem

_MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
_LABEL_SIGNS = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}


def textblob_scorer() -> Scorer:
    """Return a TextBlob polarity and subjectivity scorer. The package must also be installed on every executor."""
    if importlib.util.find_spec("textblob") is None:
        raise ModuleNotFoundError("this scorer needs the textblob package")
    cache: dict = {}

    def get_sentiment(text: str):
        from textblob import TextBlob

        if text not in cache:
            cache.clear()
            cache[text] = TextBlob(text).sentiment
        return cache[text]

    return FunctionScorer(
        lambda text: get_sentiment(text).polarity,
        lambda text: get_sentiment(text).subjectivity,
    )


class TransformerScorer(Scorer):
    """Scorer backed by an ONNX sentiment classifier. Requires the `onnxruntime` and `tokenizers` packages.

    `model_dir` must contain `model.onnx`, `tokenizer.json` and a `config.json` whose `id2label` names the classes
    positive, negative and optionally neutral. Polarity is P(positive) - P(negative), and subjectivity is
    P(positive) + P(negative). Texts longer than `max_tokens` are split into chunks, and the chunk scores
    are averaged, weighted by token count.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = 512,
        pieces_per_call: int = 32,
    ):
        files = RootedFileSystem(spark, model_dir)
        if missing := [name for name in _MODEL_FILES if not files.exists(name)]:
            raise FileNotFoundError(f"{model_dir} lacks {', '.join(missing)}")
        id2label = json.loads(files.read_text("config.json"))["id2label"]
        labels = [id2label[str(class_id)].lower() for class_id in range(len(id2label))]
        if not set(labels) <= set(_LABEL_SIGNS):
            raise ValueError(
                f"the model's classes must be among {list(_LABEL_SIGNS)}, not {labels}"
            )
        spark.sparkContext.addFile(files.root, recursive=True)
        label_signs = np.array([_LABEL_SIGNS[label] for label in labels])
        self._score = _transformer_udf(
            os.path.basename(files.root), label_signs, max_tokens, pieces_per_call
        )

    def with_scores(self, posts: DataFrame) -> DataFrame:
        return with_columns_once(posts, scores=self._score("text"))


def _transformer_udf(
    model_dir_name: str, label_signs: np.ndarray, max_tokens: int, pieces_per_call: int
):
    def predict_probabilities(session, chunks: list, pad_id: int) -> np.ndarray:
        for chunk in chunks:
            chunk.pad(max(map(len, chunks)), pad_id=pad_id)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        inputs = {
            model_input.name: np.array(
                [getattr(chunk, encoding_attrs[model_input.name]) for chunk in chunks],
                dtype=np.int64,
            )
            for model_input in session.get_inputs()
        }
        logits = session.run(None, inputs)[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @F.pandas_udf("polarity double, subjectivity double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import onnxruntime
        from tokenizers import Tokenizer

        model_dir = SparkFiles.get(model_dir_name)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            f"{model_dir}/model.onnx", options, ["CPUExecutionProvider"]
        )
        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)

        def split_into_chunks(text: str) -> list:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_content_tokens)
            return [
                (len(chunk), tokenizer.post_process(chunk))
                for chunk in (encoding, *encoding.overflowing)
                if len(chunk)
            ]

        for texts in batches:
            indexed_texts = enumerate(texts.fillna(""))
            chunk_entries = [
                (length, row, chunk)
                for row, text in indexed_texts
                for length, chunk in split_into_chunks(text)
            ]
            chunk_entries.sort(key=lambda entry: entry[0])
            weighted_sums = np.zeros((len(texts), len(label_signs)))
            for start in range(0, len(chunk_entries), pieces_per_call):
                lengths, rows, chunks = zip(
                    *chunk_entries[start : start + pieces_per_call]
                )
                np.add.at(
                    weighted_sums,
                    list(rows),
                    predict_probabilities(session, chunks, pad_id)
                    * np.array(lengths)[:, None],
                )
            probabilities = weighted_sums / np.maximum(
                weighted_sums.sum(axis=1, keepdims=True), 1e-9
            )
            yield pd.DataFrame(
                {
                    "polarity": probabilities @ label_signs,
                    "subjectivity": probabilities @ np.abs(label_signs),
                }
            )

    return score

"""Label the raw-post stream with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.learning import LabelModel
from moodstream.operators.stages import prepare_posts_for_scoring
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.store import Store, Table
from moodstream.streaming.runner import RunConfig
from moodstream.streaming.sinks import start_appending

LABELLED_POSTS = Table(
    "labelled_posts",
    "message_id BIGINT, text STRING, ts TIMESTAMP, polarity STRING, confidence DOUBLE",
    streamed=True,
)


def start_labelling(
    messages: DataFrame, model_path: str, store: Store, run: RunConfig
) -> StreamingQuery:
    """Append each cleaned raw post to `LABELLED_POSTS` with the polarity predicted by the saved model.

    The checkpoint records the model path. Restarting with a different one raises `ValueError` to avoid mixing labels.
    """
    checkpoint = RootedFileSystem(messages.sparkSession, run.checkpoint)
    model = LabelModel.load(model_path, "polarity")
    if not checkpoint.exists("model"):
        checkpoint.create_text("model", str(model_path))
    if (saved_path := checkpoint.read_text("model")) != str(model_path):
        raise ValueError(
            f"{run.checkpoint} belongs to the model in {saved_path}; use a new checkpoint for a new model"
        )
    column_mapping = {
        "predicted_polarity": "polarity",
        "polarity_confidence": "confidence",
    }
    labelled = model.predict(prepare_posts_for_scoring(messages)).withColumnsRenamed(
        column_mapping
    )
    return start_appending(labelled, store, LABELLED_POSTS, run)

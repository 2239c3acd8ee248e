"""Builders for small test inputs. All accounts, posts and links here and in the tests are synthetic."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodstream.schemas import LIKE_COLLECTION, MEASUREMENT, POST_COLLECTION

NOON = datetime(2025, 4, 30, 12)
NOON_US = 1_746_014_400_000_000

LEXICON_ROWS = [
    ("great", 800, 700, None),
    ("good", 600, 500, None),
    ("solid", 300, 200, None),
    ("odd", 0, 600, None),
    ("slow", -200, 300, None),
    ("bad", -600, 500, None),
    ("terrible", -900, 900, None),
    ("very", None, None, 1500),
    ("slightly", None, None, 500),
    ("pretty", 250, 1000, 1100),
    ("halfway", 400, None, None),
    ("top notch", 900, 900, None),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds=0, **kwargs):
    """Return the UTC timestamp at the given offset from `NOON`."""
    return NOON + timedelta(seconds=seconds, **kwargs)


def arrow_table(schema, rows):
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path, schema, rows):
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def evaluate_on_texts(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, "number INT, text STRING", enumerate(texts))
    results = (
        df.select("number", column_fn(df["text"]).alias("result"))
        .toArrow()
        .sort_by("number")
    )
    return results["result"].to_pylist()


def commit_line(record, operation="create", collection=POST_COLLECTION, rkey="key"):
    commit = {
        "operation": operation,
        "collection": collection,
        "rkey": rkey,
        "record": record,
    }
    return json.dumps({"kind": "commit", "commit": commit}, ensure_ascii=False)


def post_line(text, rkey="key", operation="create", parent=None, **fields):
    reply = {"reply": {"parent": {"uri": parent}}} if parent else {}
    return commit_line(
        {"text": text, "langs": ["en"], **reply, **fields}, operation, rkey=rkey
    )


def like_line(subject_uri):
    return commit_line({"subject": {"uri": subject_uri}}, collection=LIKE_COLLECTION)


def with_event_metadata(line, seconds, did="fan"):
    """Add the account DID and a timestamp `seconds` after `NOON` to a feed line, matching collector output."""
    return json.dumps(
        {"did": did, "time_us": NOON_US + seconds * 10**6, **json.loads(line)}
    )


def write_landing_files(folder, lines_by_hour):
    """Write one JSONL file per entry and return the folder. Each key sets the file's mtime, in hours after `NOON`."""
    folder.mkdir(exist_ok=True)
    for hours, lines in lines_by_hour.items():
        (folder / f"{hours}.jsonl").write_text("\n".join(lines))
        os.utime(folder / f"{hours}.jsonl", (0, NOON_US // 10**6 + hours * 3_600))
    return str(folder)


def address(did, rkey):
    return f"at://{did}/{POST_COLLECTION}/{rkey}"


def make_message(number, value, time=NOON, partition=0):
    """Build a topic message row, serializing `value` as JSON unless it is bytes or None."""
    encoded = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    return number, partition, time, None, encoded


def point(
    number,
    time=NOON,
    polarity=0.5,
    text="text",
    loaded=None,
    tag="Positive",
    measurement=MEASUREMENT,
):
    return (
        number,
        measurement,
        tag,
        "Objective",
        polarity,
        0.25,
        text,
        time,
        loaded or time,
    )


class FileStreamSource:
    """A streaming source backed by a folder of Parquet files. Each `land` call adds one file."""

    def __init__(self, spark, folder, schema):
        self._folder, self._schema = Path(folder), schema
        self._folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def land(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        write_table(self._folder / f"{file_index}.parquet", self._schema, rows)
        return self.stream

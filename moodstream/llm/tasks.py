"""Helpers for running NumPy code on executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodstream.llm.arrays import flat_bytes
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.scratch import create_temp_dir

# Intermediate arrays take about 20x the size of the input text, so a task processes this many bytes at a time.
SLICE_BYTES = 2 * 2**20

# Spark closes a batch only after a row exceeds the limit, so leave headroom for that row within two slices.
_BATCH_BYTES = 2 * SLICE_BYTES - 2**18
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already zipped for `--py-files`."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        fs = RootedFileSystem(spark, create_temp_dir(spark, "code"))
        zip_name = f"{_PACKAGE_DIR.name}-tasks.zip"
        fs.write_bytes(zip_name, _zip_package())
        sc.addPyFile(fs.uri(zip_name))
        _shipped_contexts.add(sc)


def row_slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of total size at most `max_size`, given row offsets. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches into slices based on the byte size of the `text` column."""
    for batch in batches:
        for rows in row_slices(flat_bytes(batch["text"])[1], max_bytes):
            yield batch[rows]


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over one string or binary column. `func` maps binary array slices to one value per row."""
    _prepare_tasks(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            _to_arrow_array(func(values[rows]), arrow_type)
            for rows in row_slices(flat_bytes(values)[1], max_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda column: F.arrow_udf(apply, spark_type)(column.cast("binary"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of column name to Arrow array, NumPy array or list."""
    _prepare_tasks(df.sparkSession)
    fields = list(to_arrow_type(DataType.fromDDL(schema)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {
                    field.name: _to_arrow_array(columns[field.name], field.type)
                    for field in fields
                }
            )

    return df.mapInArrow(apply, schema)


def _prepare_tasks(spark: SparkSession) -> None:
    ship_package(spark)
    # Both the JVM and Python hold each batch in memory. Evaluation is lazy, so the size limit must stay set.
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )

"""Helpers for running Python on Arrow batches in Spark tasks and converting between Arrow and NumPy."""

import io
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lendmill import storage
from lendmill.scratch import create_long_lived_folder

type Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 20 times as much memory as the text batch itself.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * storage.MEBIBYTE

_MAX_VOCABULARY_BYTES = 256 * storage.MEBIBYTE

_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to an array of the same length."""
    _prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(file.read_bytes())


def cumulative_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def positions_within_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def split_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return array.cast(pa.binary())


def join_binary(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array with no nulls into values and offsets. Inverse of ``split_binary``."""
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def merge_binary(array: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings in each group delimited by ``group_offsets``."""
    data, offsets = join_binary(array)
    return split_binary(data, offsets[group_offsets])


def _prepare_session(spark: SparkSession) -> None:
    """Set the batch size limit if unset, and ship the package to executors unless it was loaded from an archive."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = storage.join_path(
        create_long_lived_folder(spark, "code"),
        f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip",
    )
    with storage.new_file(spark, path) as write:
        write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _PREPARED_CONTEXTS.add(spark.sparkContext)

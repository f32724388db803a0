"""Helpers for running NumPy and Arrow code on text in Spark tasks, with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabfit.core.files import write_bytes
from tabfit.core.workspace import new_scratch_path

# Intermediate arrays are several times the input size, so batches are split into slices this large.
SLICE_BYTES = 2 * 1024**2

_ARCHIVE_NAME = "tabfit-for-workers.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to current and future executors so it need not be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)


def map_texts(
    spark: SparkSession,
    text: Column,
    batch_fn: Callable[[pa.LargeBinaryArray], object],
    result_type: pa.DataType,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to the UTF-8 bytes of ``text``, which must not be null.

    ``batch_fn`` receives a slice of complete texts and returns one value per text.
    """
    distribute_library(spark)

    @F.arrow_udf(from_arrow_type(result_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(chunk), result_type)
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return process_batch(text.cast("binary"))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield ``(row_slice, texts)`` chunks of at most ``SLICE_BYTES``.

    Texts are never split, so one that exceeds the limit gets its own chunk.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets = flatten_binary_array(texts)
    start = 0
    while start < len(texts):
        stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1
        )
        row_slice = slice(start, max(stop, start + 1))
        yield row_slice, texts[row_slice]
        start = row_slice.stop


def flatten_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes and the ``len(values) + 1`` offsets into it."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_binary_array(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )

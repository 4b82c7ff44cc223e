"""Helpers for running NumPy on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.session import new_scratch_path

Batches = Iterator[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-workers.zip"
# Text block size, chosen so that arrays with one element per byte fit in the CPU cache.
BLOCK_BYTES = 2**18
# Limit the batch size: several copies of each batch are held off-heap, where Spark does not track memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
SUMS_PER_ROW = 32

_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _upload_lock:
        if not PACKAGE_DIR.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = sc._jvm.org.apache.hadoop.fs.Path(
            f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
        )
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
        stream.write(buffer.getvalue())
        stream.close()
        sc.addPyFile(path.toString())


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``BLOCK_BYTES`` each. Texts are never split, so a long one can exceed that size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def per_text(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
) -> Column:
    """Apply ``function`` to ``columns`` block by block as an Arrow UDF. The text column must come first."""

    def apply_in_blocks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(array[block] for array in arrays))
                for block in text_blocks(arrays[0])
            ]
        )

    prepare_workers(spark)
    return F.arrow_udf(apply_in_blocks, result_type)(*columns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package importable on the executors."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    precision: str = "double",
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns, as ``double`` or ``float``. Empty input gives zeros.

    Each task computes a partial sum, and a shuffle merges these by slice, so only the total is collected.
    """
    size = math.prod(shape)
    dtype = {"double": np.float64, "float": np.float32}[precision]
    num_slices = math.ceil(size / SUMS_PER_ROW)
    sum_cols = [f"sum_{i}" for i in range(SUMS_PER_ROW)]

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros((SUMS_PER_ROW, num_slices), dtype)
        for batch in batches:
            partial_sum.ravel()[:size] += batch_fn(batch).ravel()
        if partial_sum.any():
            yield pa.record_batch(
                [np.arange(num_slices), *partial_sum], ["slice", *sum_cols]
            )

    partial_sums_df = map_batches(
        rows,
        sum_partition,
        ", ".join(["slice long", *(f"{name} {precision}" for name in sum_cols)]),
    )
    table = (
        partial_sums_df.groupBy("slice")
        .agg(*(F.sum(name).cast(precision) for name in sum_cols))
        .toArrow()
    )
    result = np.zeros((SUMS_PER_ROW, num_slices), dtype)
    for values, column in zip(result, table.columns[1:]):
        values[table["slice"].to_numpy()] = column.to_numpy()
    return result.ravel()[:size].reshape(shape)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)

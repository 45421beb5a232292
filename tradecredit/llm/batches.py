"""Run vectorized Python on Arrow batches inside Spark tasks, with bounded working memory."""

import ctypes
import os
import platform
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20

Columns = Mapping[str, Any]


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of up to ``max_size`` bytes or list elements. A larger row gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = np.cumsum(
        np.r_[0, length_fn(values).fill_null(0).to_numpy()], dtype=np.int64
    )
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns of the same name.

    ``compute`` receives one Arrow array per input column, sliced by the size of the first, and
    returns the new columns by name. Only the input columns are serialized to Python, so column
    pruning and predicate pushdown still apply to the others.
    """
    spark_schema = _parse_result_schema(df, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _task_memory_scope():
            for columns in (batch.flatten() for batch in batches):
                for row_slice in iter_slices(columns[0]):
                    results = compute(*(column[row_slice] for column in columns))
                    yield _to_record_batch(results, arrow_schema).to_struct_array()

    # Wrap the UDF in a generator, or Spark would duplicate the call in each filter on its result.
    computed_cols = inline(
        array(arrow_udf(evaluate, spark_schema)(struct(*input_cols)))
    )
    passthrough_cols = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*spark_schema.names).columns
    )
    return df.select(*passthrough_cols, computed_cols)


def map_slices(
    df: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    max_size: int = SLICE_SIZE,
) -> DataFrame:
    """Stream each partition through ``transform``, sliced by ``max_size`` on the first column."""
    spark_schema = _parse_result_schema(df, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch.column(0), max_size)
        )
        with _task_memory_scope():
            yield from (
                _to_record_batch(columns, arrow_schema)
                for columns in transform(sliced_batches)
            )

    return df.mapInArrow(evaluate, spark_schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    schema: str,
    transform: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``transform`` to each group as a single batch. The caller must bound the group size."""
    spark_schema = _parse_result_schema(df, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(
                transform(group.combine_chunks().to_batches()[0]), arrow_schema
            )
        )

    return df.groupBy(*keys).applyInArrow(evaluate, spark_schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


@contextmanager
def _task_memory_scope() -> Iterator[None]:
    """Reuse freed memory during a task and release it afterwards, since the worker may go idle."""
    # Freeing one large block raises glibc's mmap threshold, so smaller ones are reused, not remapped.
    np.empty(31 << 20, np.uint8)
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)


def _parse_result_schema(df: DataFrame, schema: str) -> StructType:
    _add_package_to_worker_path(df)
    return StructType.fromDDL(schema)


def _add_package_to_worker_path(df: DataFrame) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use ``--py-files``."""
    sc = df.sparkSession.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.split("[")[0] == "local" and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])

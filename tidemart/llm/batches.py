"""Cutting Arrow batches so that a worker holds a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

TOGETHER = 8 << 20  # bytes of text held at a time


def slices(batch: pa.RecordBatch, column: str, most: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``most`` bytes in a text column, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of a column without nulls."""
    return column.cast(pa.large_string()).view(pa.large_binary()).to_pylist()


def as_texts(values: list[bytes]) -> pa.Array:
    """A text column from UTF-8 bytes."""
    return pa.array(values, pa.binary()).view(pa.string())


def columns_and(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema, StructField(name, kind)])

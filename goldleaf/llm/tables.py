"""Shared plumbing of the corpus operators: stored steps, size-checked joins, columns computed from text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.session import stored

__all__ = ["add_columns", "read", "remainder", "sized", "slices", "stored", "summed", "text_bytes"]

#: Text handled at once inside a task; a longer document is handled alone.
SLICE_BYTES = 4 << 20
#: Largest table that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sized(frame: DataFrame, row_bytes: int) -> DataFrame:
    """``frame`` marked for broadcast if its counted rows fit ``BROADCAST_BYTES``, else unchanged."""
    return F.broadcast(frame) if frame.count() * row_bytes <= BROADCAST_BYTES else frame


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key's decimal text modulo ``divisor``: a stable split of documents into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds at most ``SLICE_BYTES``, one row at least."""
    if not batch.num_rows:
        return
    lengths = np.diff(text_bytes(batch.column(column))[0])
    at, total = 0, 0
    for row, n in enumerate(lengths.tolist()):
        if row > at and total + n > SLICE_BYTES:
            yield batch.slice(at, row - at)
            at, total = row, 0
        total += n
    yield batch.slice(at)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a string column; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def add_columns(
    frame: DataFrame, source: str, added: str, compute: Callable[[pa.Array], list], keep: Callable[[list], np.ndarray] | None = None
) -> DataFrame:
    """``frame`` with columns that ``compute`` derives from the text column ``source``.

    ``added`` is their schema in DDL form. A column of ``frame`` with one of
    these names, in any case, is replaced. ``keep`` turns the computed columns
    into a mask of the rows to return. Rows stay in their partition.
    """
    new = T.StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    fields = frame.schema.fields
    kept = [i for i, field in enumerate(fields) if field.name.lower() not in taken]
    at = next(i for i, field in enumerate(fields) if field.name.lower() == source.lower())
    plain = frame.toDF(*(f"c{i}" for i in range(len(fields))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"c{at}"):
                values = compute(part.column(at))
                columns = [part.column(i) for i in kept] + [pa.array(v) for v in values]
                out = pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in kept] + new.names)
                yield out if keep is None else out.filter(pa.array(keep(values)))

    schema = T.StructType([T.StructField(f"c{i}", fields[i].dataType) for i in kept] + new.fields)
    return plain.mapInArrow(run, schema).toDF(*(fields[i].name for i in kept), *new.names)


def summed(frame: DataFrame, compute: Callable[[Iterable[pa.RecordBatch]], np.ndarray], adders: int = 32) -> np.ndarray:
    """The sum of the arrays that ``compute`` makes, one for each partition of ``frame``.

    The arrays are of one fixed size. ``adders`` tasks add them up first, so
    the driver receives no more than that many, whatever the input's size.
    """

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(compute(batches))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                part = np.frombuffer(value.as_buffer(), np.float64)
                total = part.copy() if total is None else np.add(total, part, out=total)
        if total is not None:
            yield _packed(total)

    parts = frame.mapInArrow(first, "part binary").repartition(adders).mapInArrow(add, "part binary")
    total = np.zeros(1)
    for row in parts.toLocalIterator():
        total = total + np.frombuffer(row.part, np.float64)
    return total


def _packed(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.asarray(values, np.float64).tobytes()], pa.binary())], ["part"])

"""Applying a function of whole texts to the rows of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Bytes of text that are worked on at once, which bounds the work arrays and keeps them in cache.
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], at: int, measure: Callable = pc.binary_length) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about SLICE_BYTES in column ``at`` by ``measure``, one row at least."""
    for batch in batches:
        ends = np.cumsum(measure(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(ends):
            to = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
            yield batch.slice(row, to - row)
            row = to


def map_texts(docs: DataFrame, columns: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``doc_id`` (as long) and the ``columns`` (as DDL) that ``compute`` makes of each batch of texts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], names=names)

    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(apply, f"doc_id long, {columns}")


def keep_rows(docs: DataFrame, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``keep`` is true, with all their columns."""
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield batch.filter(keep(batch.column(at)))

    return docs.mapInArrow(apply, docs.schema)


def replace_texts(docs: DataFrame, replace: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with every text replaced by what ``replace`` makes of it."""
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            columns = batch.columns
            columns[at] = replace(columns[at])
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(apply, docs.schema)

"""Whole texts in bounded Arrow batches, for work that runs in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sessionlens.session import work_dir

#: Text bytes handled at a time; one longer text makes a batch of its own.
BATCH_BYTES = 4 << 20

#: ASCII upper-case letters to lower case; all other bytes stay.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def bounded(batch: pa.RecordBatch, text: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column's values."""
    return column.cast(pa.binary()).to_pylist()


def map_texts(df: DataFrame, text: str, fields: str, work: Callable[[list], list],
              keep: list[str] | None = None) -> DataFrame:
    """Append the columns ``fields`` that ``work`` derives from each batch of texts.

    ``work`` takes the texts of a batch as UTF-8 bytes (None for null) and
    returns one sequence per new field.  ``keep`` names the columns to carry
    along (default: all but the replaced ones); an input column whose name is
    also in ``fields`` is replaced.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*dict.fromkeys([*keep, text]))
    schema = StructType([source.schema[c] for c in keep] + new.fields)
    kinds = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches):
        for batch in batches:
            for part in bounded(batch, text):
                made = work(as_bytes(part.column(text)))
                arrays = [part.column(c) for c in keep] + [pa.array(v, t) for v, t in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def explode_texts(df: DataFrame, id: str, text: str, fields: str, work: Callable[..., list],
                  more: Sequence[str] = ()) -> DataFrame:
    """Any number of rows per text: its id and ``fields``.

    ``work`` takes the texts of a batch and returns, for each output row, the
    text's position in the batch, and then one sequence per field.  The columns
    ``more`` are handed to it as further arguments, as Arrow arrays.
    """
    new = StructType.fromDDL(fields)
    schema = StructType([df.schema[id]] + new.fields)
    kinds = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches):
        for batch in batches:
            for part in bounded(batch, text):
                rows, *made = work(as_bytes(part.column(text)), *map(part.column, more))
                ids = part.column(id).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids] + [pa.array(v, t) for v, t in zip(made, kinds)],
                                                 names=schema.names)

    return df.select(id, text, *more).mapInArrow(run, schema)


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns, so that none clashes with columns to be added."""
    given = {c: f"given_{c}" for c in df.columns}
    return df.select(*[F.col(c).alias(new) for c, new in given.items()]), given


def put_back(df: DataFrame, given: dict[str, str]) -> DataFrame:
    """Only the columns that were set aside, under their own names."""
    return df.select(*[F.col(new).alias(old) for old, new in given.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it from there: later
    steps don't repeat its work, and Spark knows its size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

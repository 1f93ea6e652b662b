"""Row-by-row Python work inside Arrow batches, with output batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 16 << 20


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches in small slices, so that long texts don't pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield batch.slice(start, 256)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for part in slices_of(batches):
        yield from zip(*(c.to_pylist() for c in part.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, weigh: Callable[[tuple], int] | None = None
               ) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the given rows; ``weigh`` tells the bytes of a row when rows can be large."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weigh(row) if weigh else 0
        if len(held) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def with_column_of(df: DataFrame, source: str, into: str, kind: str, start: Callable[[], Callable[[object], object]]
                   ) -> DataFrame:
    """``df`` with a column ``into`` of type ``kind``, worked out from each value of ``source``.

    ``start`` makes the function once for each task. A column named ``into`` is replaced. Values are taken and returned
    in small slices, while all other columns stay as they are.
    """
    names = [c for c in df.columns if c != into]
    value_type = arrow_schema(f"value {kind}").field(0).type
    schema = StructType([df.schema[c] for c in names]).add(into, StructType.fromDDL(f"value {kind}")[0].dataType)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_of = start()
        for part in slices_of(batches):
            values = pa.array([value_of(v) for v in part.column(source).to_pylist()], value_type)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), values], [*names, into])

    return df.mapInArrow(work, schema)


def rows_where(df: DataFrame, source: str, passes: Callable[[object], bool]) -> DataFrame:
    """The rows of ``df`` whose value of ``source`` passes, looked at in small slices."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_of(batches):
            yield part.filter(pa.array([passes(v) for v in part.column(source).to_pylist()], pa.bool_()))

    return df.mapInArrow(work, df.schema)


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             weigh: Callable[[tuple], int] | None = None) -> DataFrame:
    """Run ``work`` over each partition's rows; rows go in and out as tuples, in column order."""
    arrow = arrow_schema(schema)
    return df.mapInArrow(lambda batches: batches_of(work(rows_of(batches)), arrow, weigh), schema)

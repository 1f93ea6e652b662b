"""Runs of neighbouring cells as single rows, so that a shuffle handles one row where it would have handled hundreds.

Runs inside tasks, on Arrow batches. The cells of a workbook mostly lie together, by row or by column. Where they
don't, runs get short, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_SCHEMA = "file_id bigint, block bigint, sheet_rows binary, columns binary, lengths binary, texts binary"
CELLS_A_BATCH = 100_000
NO_TEXT = -1


def _cut(data: pa.Buffer | np.ndarray | None, ends: np.ndarray) -> pa.Array:
    """A binary column whose values are the parts of ``data`` between ``ends`` (in bytes); nothing is copied."""
    data = data if isinstance(data, pa.Buffer) else pa.py_buffer(b"" if data is None else np.ascontiguousarray(data))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    """All values of a binary column, one after the other, as numbers."""
    column = column.cast(pa.binary())
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data[ends[0]:ends[-1]] if data else b"", kind)


def cell_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of cells (``file_id``, ``block``, ``sheet_row``, ``col_idx``, ``text``) of the same block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file_id, block = batch["file_id"].to_numpy(), batch["block"].to_numpy()
        new = np.flatnonzero((file_id[1:] != file_id[:-1]) | (block[1:] != block[:-1])) + 1
        ends = np.concatenate([[0], new, [len(file_id)]])
        texts = batch["text"].cast(pa.string())
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        texts = texts.fill_null("")
        places = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        lengths = np.where(missing, NO_TEXT, np.diff(places)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(file_id[ends[:-1]]), pa.array(block[ends[:-1]].astype(np.int64)),
            _cut(batch["sheet_row"].to_numpy(), ends * 8), _cut(batch["col_idx"].to_numpy(), ends * 4),
            _cut(lengths, ends * 4), _cut(texts.buffers()[2], places[ends]),
        ], ["file_id", "block", "sheet_rows", "columns", "lengths", "texts"])


def cells_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of ``cell_runs`` again, in batches of about ``CELLS_A_BATCH``."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["sheet_rows"].cast(pa.binary()).buffers()[1], np.int32)[
            batch["sheet_rows"].offset:][:batch.num_rows + 1]) // 8
        part = np.cumsum(sizes) // CELLS_A_BATCH
        ends = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [batch.num_rows]])
        for start, end in zip(ends[:-1], ends[1:]):
            runs = batch.slice(start, end - start)
            lengths = _joined(runs["lengths"], np.int32)
            places = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))]).astype(np.int32)
            given = pa.array(lengths != NO_TEXT).buffers()[1]
            data = pa.py_buffer(_joined(runs["texts"], np.uint8))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(runs["file_id"].to_numpy(), sizes[start:end])),
                pa.array(np.repeat(runs["block"].to_numpy(), sizes[start:end])),
                pa.array(_joined(runs["sheet_rows"], np.int64)), pa.array(_joined(runs["columns"], np.int32)),
                pa.Array.from_buffers(pa.string(), len(lengths), [given, pa.py_buffer(places), data]),
            ], ["file_id", "block", "sheet_row", "col_idx", "text"])

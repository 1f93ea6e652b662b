"""Picking the job fields of many sheet rows at once from their gathered cells.

Runs inside tasks, on Arrow batches of cells that Spark has shuffled and sorted
by block. Whole blocks are worked on together; no more is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CELLS_AT_ONCE = 200_000
NO_COLUMN = -1


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted cells in tables of at least ``CELLS_AT_ONCE`` cells, none of which cuts through a block."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows and sum(b.num_rows for b in kept) >= CELLS_AT_ONCE:
            last = kept[-1].slice(kept[-1].num_rows - 1)
            keys = [np.concatenate([last[c].to_numpy(), batch[c].to_numpy()]) for c in ("file_id", "block")]
            starts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))
            if len(starts):
                yield pa.Table.from_batches([*kept, batch.slice(0, starts[-1])])
                kept, batch = [], batch.slice(starts[-1])
        if batch.num_rows:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _picked(cells: pa.Table, fields: tuple[str, ...]) -> pa.Table | None:
    """One row per sheet row with the text of each field."""
    file_id, sheet_row, col_idx = (cells[c].to_numpy() for c in ("file_id", "sheet_row", "col_idx"))
    place = sheet_row < 0
    files = np.unique(file_id[place])
    if not len(files):
        return None
    columns = np.full((len(fields), len(files)), NO_COLUMN)
    columns[-1 - sheet_row[place], np.searchsorted(files, file_id[place])] = col_idx[place]

    book = np.minimum(np.searchsorted(files, file_id), len(files) - 1)
    data = np.flatnonzero(~place & (files[book] == file_id))
    if not len(data):
        return None
    book, sheet_row, col_idx = book[data], sheet_row[data], col_idx[data]
    rows, first, row = np.unique(book * (sheet_row.max() + 1) + sheet_row, return_index=True, return_inverse=True)
    text = cells["text"].cast(pa.large_string()).combine_chunks()
    picked = {c: cells[c].take(pa.array(data[first])) for c in ("file_id", "block", "sheet_row")}
    for field, column in zip(fields, columns):
        found = np.flatnonzero(column[book] == col_idx)
        cell = np.full(len(rows), -1)
        cell[row[found]] = data[found]  # copies of a cell are equal, so any will do
        picked[field] = text.take(pa.array(cell, mask=cell < 0)).cast(pa.string())
    return pa.table(picked)


def field_texts(fields: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from cells (``file_id``, ``block``, ``sheet_row``, ``col_idx``, ``text``) to rows.

    Each block also holds the places of its fields: for field number i a row with ``sheet_row`` -1 - i and the field's
    ``col_idx``, ``NO_COLUMN`` without one. Cells of workbooks without places are passed over.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _whole_blocks(batches):
            rows = _picked(cells, fields)
            if rows is not None:
                yield from rows.to_batches()

    return pick

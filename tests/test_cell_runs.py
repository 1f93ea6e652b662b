"""Cells that travel in runs come back as they were."""

import pyarrow as pa
import pytest

from labsheet.functions import cell_runs as runs

SCHEMA = pa.schema([("file_id", pa.int64()), ("block", pa.int64()), ("sheet_row", pa.int64()), ("col_idx", pa.int32()),
                    ("text", pa.string())])


# Made-up cells: a missing text, an empty one, and one with letters of several bytes.
CELLS = [(1, 0, 3, 1, "a"), (1, 0, 4, 1, None), (1, 0, -1, 2, None), (1, 1, 4100, 1, ""), (2, 1, 4100, 7, "µ ü 字"),
         (2, 1, 4101, 7, "b"), (1, 0, 5, 1, "last")]


@pytest.mark.parametrize("at_once", [1, 2, 100])
@pytest.mark.parametrize("size", [1, 3, 7])
def test_cells_in_runs_come_back(monkeypatch, at_once, size):
    monkeypatch.setattr(runs, "CELLS_A_BATCH", at_once)
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, c)) for c in CELLS], SCHEMA)
    packed = pa.Table.from_batches(runs.cell_runs(iter(table.to_batches(size)))).combine_chunks().to_batches()[0]
    if size == 7:
        assert packed.num_rows == 4  # one for each change of block
    back = [tuple(r.values()) for b in runs.cells_of_runs(iter([packed])) for r in b.to_pylist()]
    assert back == CELLS
    first = sum(b.num_rows for b in runs.cells_of_runs(iter([packed.slice(0, 1)])))
    rest = [tuple(r.values()) for b in runs.cells_of_runs(iter([packed.slice(1)])) for r in b.to_pylist()]
    assert rest == CELLS[first:]

SELECT source_file, sheet_row, col_idx, token_free AS value FROM reader_nulled WHERE sheet_row >= 3

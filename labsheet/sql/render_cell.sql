SELECT source_file, sheet_row, col_idx, text FROM cells

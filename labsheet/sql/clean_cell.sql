SELECT source_file, sheet_row, col_idx, value FROM cleaned_cells WHERE sheet_row >= 3

SELECT source_file, sheet_row, col_idx, empty FROM cleaned_cells WHERE sheet_row >= 3

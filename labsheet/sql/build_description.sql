SELECT source_file, sheet_row, description FROM descriptions

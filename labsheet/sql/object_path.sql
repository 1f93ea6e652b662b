SELECT source_file, sheet_row, collection, collection || '/' || code AS path FROM jobs

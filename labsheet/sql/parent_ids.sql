SELECT source_file, sheet_row,
  list_filter([resin_id, substrate_id], lambda x: x IS NOT NULL AND x <> '') AS parents
FROM jobs

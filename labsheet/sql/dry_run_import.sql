SELECT source_file, sheet_row, code, name, resin_id, substrate_id, 'created' AS status,
  'dry_run' AS reason FROM jobs

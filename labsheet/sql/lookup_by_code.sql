SELECT source_file, sheet_row, code_by_code AS code_hit, resin_by_code AS resin_hit,
  substrate_by_code AS substrate_hit FROM job_flags

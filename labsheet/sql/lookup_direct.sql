SELECT source_file, sheet_row, code_direct AS code_hit, resin_direct AS resin_hit,
  substrate_direct AS substrate_hit FROM job_flags

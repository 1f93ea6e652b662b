SELECT source_file, sheet_row, code_direct OR code_by_code AS code_exists,
  resin_direct OR resin_by_code AS resin_exists, substrate_direct OR substrate_by_code AS substrate_exists
FROM job_flags

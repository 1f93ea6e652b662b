SELECT source_file, sheet_row, NOT resin_empty AS resin_valid, NOT substrate_empty AS substrate_valid
FROM job_flags

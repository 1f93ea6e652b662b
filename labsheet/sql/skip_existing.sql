SELECT source_file, sheet_row, code FROM job_flags WHERE NOT (code_direct OR code_by_code)

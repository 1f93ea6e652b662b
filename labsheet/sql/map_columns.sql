SELECT p.source_file, r.* EXCLUDE (file_id) FROM raw_rows r JOIN passing p USING (file_id)

SELECT source_file, sheet_row,
  CASE WHEN resin_empty THEN 'resin_empty'
       WHEN NOT (resin_direct OR resin_by_code) THEN 'resin_not_found'
       WHEN substrate_empty THEN 'substrate_empty'
       WHEN NOT (substrate_direct OR substrate_by_code) THEN 'substrate_not_found' END AS issue
FROM job_flags

SELECT v.source_file, v.sheet_row, v.field,
  CASE WHEN trim(v.value, k.ws) <> '' THEN s.header || ': ' || v.value END AS line
FROM job_values v JOIN spec s ON s.field = v.field, consts k
WHERE s.section IS NOT NULL

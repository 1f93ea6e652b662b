SELECT j.source_file, j.sheet_row, j.code,
  NOT (j.code IS NULL OR lower(trim(j.code, k.ws)) IN ('', 'nan', '+nan', '-nan', 'none', 'n/a')) AS valid
FROM jobs j, consts k

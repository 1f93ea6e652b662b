-- Shared steps of the record queries, for DuckDB over the five landed tables
-- (sheet_cells, workbook_files, registry_objects, column_spec, lab_collections).
-- Each query file adds one final SELECT after these common table expressions.
WITH
consts AS (
  -- The 29 characters that Python's str.strip() removes.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS ws
),
spec AS (
  SELECT header, field, required, section, line, row_number() OVER () AS spec_order FROM column_spec
),
targets AS (
  SELECT collection AS target,
         '/' || coalesce(space, '') || '/' || coalesce(project, '') || '/' || code AS collection_path,
         property_keys
  FROM lab_collections
),
workbooks AS (
  SELECT w.file_id, w.source_file, w.landed_at,
         coalesce(t.collection_path, w.target) AS collection,
         coalesce(t.property_keys, []::VARCHAR[]) AS property_keys
  FROM (
    SELECT *, coalesce(target_collection, (SELECT collection FROM lab_collections WHERE default_target)) AS target
    FROM workbook_files
    WHERE NOT starts_with(string_split(source_file, '/')[-1], '~$')
  ) w
  LEFT JOIN targets t ON t.target = w.target
),
cells AS (
  SELECT DISTINCT c.file_id, w.source_file, c.sheet_row, c.col_idx, c.kind,
    CASE c.kind
      WHEN 'text' THEN c.text_value
      WHEN 'number' THEN CASE
        WHEN c.num_value = trunc(c.num_value) AND abs(c.num_value) < 1e15
          THEN CAST(CAST(c.num_value AS HUGEINT) AS VARCHAR)
        ELSE CAST(c.num_value AS VARCHAR) END
      WHEN 'bool' THEN CASE WHEN c.bool_value THEN 'True' WHEN NOT c.bool_value THEN 'False' END
      WHEN 'date' THEN strftime(c.date_value, '%Y-%m-%d %H:%M:%S')
    END AS text
  FROM sheet_cells c JOIN workbooks w USING (file_id)
  WHERE c.sheet_idx = 1
),
reader_nulled AS (
  SELECT *,
    CASE WHEN text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                       '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN NULL ELSE text END AS token_free
  FROM cells
),
cleaned_cells AS (
  SELECT r.*,
    CASE WHEN lower(trim(r.token_free, k.ws)) IN ('', 'nan', 'none', 'n/a') THEN NULL
         ELSE trim(r.token_free, k.ws) END AS value,
    r.text IS NULL OR lower(trim(r.text, k.ws)) IN ('', 'nan', '+nan', '-nan', 'none', 'n/a') AS empty
  FROM reader_nulled r, consts k
),
headers AS (
  SELECT file_id, col_idx, text AS header FROM cells
  WHERE sheet_row = 2 AND text IS NOT NULL AND text <> ''
),
header_lists AS (
  SELECT file_id, list(header ORDER BY first_col) AS headers
  FROM (SELECT file_id, header, min(col_idx) AS first_col FROM headers GROUP BY file_id, header)
  GROUP BY file_id
),
header_check AS (
  SELECT w.*, coalesce(h.headers, []::VARCHAR[]) AS headers,
    coalesce((SELECT list(s.header ORDER BY s.spec_order) FROM spec s
              WHERE s.required AND NOT list_contains(coalesce(h.headers, []::VARCHAR[]), s.header)),
             []::VARCHAR[]) AS missing
  FROM workbooks w LEFT JOIN header_lists h USING (file_id)
),
passing AS (
  SELECT * FROM header_check WHERE len(missing) = 0
),
field_cols AS (
  SELECT h.file_id, s.field, min(h.col_idx) AS col_idx
  FROM headers h JOIN spec s ON s.header = h.header
  GROUP BY h.file_id, s.field
),
data_rows AS (
  SELECT DISTINCT file_id, sheet_row FROM cells WHERE sheet_row >= 3
),
field_cells AS (
  SELECT c.file_id, c.sheet_row, f.field, c.text, c.value
  FROM cleaned_cells c JOIN field_cols f ON f.file_id = c.file_id AND f.col_idx = c.col_idx
  WHERE c.sheet_row >= 3
),
raw_rows AS (
  SELECT d.file_id, d.sheet_row,
    max(x.text) FILTER (WHERE x.field = 'name') AS name,
    max(x.text) FILTER (WHERE x.field = 'code') AS code,
    max(x.text) FILTER (WHERE x.field = 'print_date') AS print_date,
    max(x.text) FILTER (WHERE x.field = 'responsible_person') AS responsible_person,
    max(x.text) FILTER (WHERE x.field = 'design') AS design,
    max(x.text) FILTER (WHERE x.field = 'poli_path') AS poli_path,
    max(x.text) FILTER (WHERE x.field = 'resin_id') AS resin_id,
    max(x.text) FILTER (WHERE x.field = 'substrate_id') AS substrate_id,
    max(x.text) FILTER (WHERE x.field = 'spacer') AS spacer,
    max(x.text) FILTER (WHERE x.field = 'zmin') AS zmin,
    max(x.text) FILTER (WHERE x.field = 'zmax') AS zmax,
    max(x.text) FILTER (WHERE x.field = 'max_z_height') AS max_z_height,
    max(x.text) FILTER (WHERE x.field = 'xmin') AS xmin,
    max(x.text) FILTER (WHERE x.field = 'xmax') AS xmax,
    max(x.text) FILTER (WHERE x.field = 'max_x_height') AS max_x_height,
    max(x.text) FILTER (WHERE x.field = 'ymin') AS ymin,
    max(x.text) FILTER (WHERE x.field = 'ymax') AS ymax,
    max(x.text) FILTER (WHERE x.field = 'max_y_height') AS max_y_height,
    max(x.text) FILTER (WHERE x.field = 'lense') AS lense,
    max(x.text) FILTER (WHERE x.field = 'r') AS r,
    max(x.text) FILTER (WHERE x.field = 'max_power') AS max_power,
    max(x.text) FILTER (WHERE x.field = 'infinite_fov') AS infinite_fov,
    max(x.text) FILTER (WHERE x.field = 'tilt_alpha') AS tilt_alpha,
    max(x.text) FILTER (WHERE x.field = 'tilt_beta') AS tilt_beta,
    max(x.text) FILTER (WHERE x.field = 'tilt_compensation') AS tilt_compensation
  FROM data_rows d LEFT JOIN field_cells x USING (file_id, sheet_row)
  GROUP BY d.file_id, d.sheet_row
),
clean_rows AS (
  SELECT d.file_id, d.sheet_row,
    max(x.value) FILTER (WHERE x.field = 'name') AS name,
    max(x.value) FILTER (WHERE x.field = 'code') AS code,
    max(x.value) FILTER (WHERE x.field = 'print_date') AS print_date,
    max(x.value) FILTER (WHERE x.field = 'responsible_person') AS responsible_person,
    max(x.value) FILTER (WHERE x.field = 'design') AS design,
    max(x.value) FILTER (WHERE x.field = 'poli_path') AS poli_path,
    max(x.value) FILTER (WHERE x.field = 'resin_id') AS resin_id,
    max(x.value) FILTER (WHERE x.field = 'substrate_id') AS substrate_id,
    max(x.value) FILTER (WHERE x.field = 'spacer') AS spacer,
    max(x.value) FILTER (WHERE x.field = 'zmin') AS zmin,
    max(x.value) FILTER (WHERE x.field = 'zmax') AS zmax,
    max(x.value) FILTER (WHERE x.field = 'max_z_height') AS max_z_height,
    max(x.value) FILTER (WHERE x.field = 'xmin') AS xmin,
    max(x.value) FILTER (WHERE x.field = 'xmax') AS xmax,
    max(x.value) FILTER (WHERE x.field = 'max_x_height') AS max_x_height,
    max(x.value) FILTER (WHERE x.field = 'ymin') AS ymin,
    max(x.value) FILTER (WHERE x.field = 'ymax') AS ymax,
    max(x.value) FILTER (WHERE x.field = 'max_y_height') AS max_y_height,
    max(x.value) FILTER (WHERE x.field = 'lense') AS lense,
    max(x.value) FILTER (WHERE x.field = 'r') AS r,
    max(x.value) FILTER (WHERE x.field = 'max_power') AS max_power,
    max(x.value) FILTER (WHERE x.field = 'infinite_fov') AS infinite_fov,
    max(x.value) FILTER (WHERE x.field = 'tilt_alpha') AS tilt_alpha,
    max(x.value) FILTER (WHERE x.field = 'tilt_beta') AS tilt_beta,
    max(x.value) FILTER (WHERE x.field = 'tilt_compensation') AS tilt_compensation
  FROM data_rows d LEFT JOIN field_cells x USING (file_id, sheet_row)
  GROUP BY d.file_id, d.sheet_row
),
rows_kind AS (
  SELECT p.source_file, p.collection, p.property_keys, p.landed_at, r.*,
    CASE WHEN r.name IS NULL AND r.code IS NULL THEN 'blank'
         WHEN r.name IS NULL THEN 'missing_name'
         WHEN r.code IS NULL THEN 'missing_code'
         ELSE 'job' END AS kind
  FROM clean_rows r JOIN passing p USING (file_id)
),
jobs AS (
  SELECT * EXCLUDE (kind) FROM rows_kind WHERE kind = 'job'
),
registry_direct AS (
  SELECT perm_id AS id FROM registry_objects UNION SELECT path FROM registry_objects
),
registry_codes AS (
  SELECT DISTINCT code, collection FROM registry_objects
),
job_flags AS (
  SELECT j.*,
    j.code IN (SELECT id FROM registry_direct) AS code_direct,
    coalesce(j.resin_id IN (SELECT id FROM registry_direct), false) AS resin_direct,
    coalesce(j.substrate_id IN (SELECT id FROM registry_direct), false) AS substrate_direct,
    EXISTS (SELECT 1 FROM registry_codes g WHERE g.code = j.code AND g.collection = j.collection) AS code_by_code,
    EXISTS (SELECT 1 FROM registry_codes g WHERE g.code = j.resin_id AND g.collection = j.collection) AS resin_by_code,
    EXISTS (SELECT 1 FROM registry_codes g WHERE g.code = j.substrate_id AND g.collection = j.collection)
      AS substrate_by_code,
    j.resin_id IS NULL OR lower(trim(j.resin_id, k.ws)) IN ('', 'nan', '+nan', '-nan', 'none', 'n/a') AS resin_empty,
    j.substrate_id IS NULL OR lower(trim(j.substrate_id, k.ws)) IN ('', 'nan', '+nan', '-nan', 'none', 'n/a')
      AS substrate_empty
  FROM jobs j, consts k
),
job_values AS (
  SELECT source_file, sheet_row, field, value
  FROM (SELECT source_file, sheet_row, name, code, print_date, responsible_person, design, poli_path, resin_id, substrate_id, spacer, zmin, zmax, max_z_height, xmin, xmax, max_x_height, ymin, ymax, max_y_height, lense, r, max_power, infinite_fov, tilt_alpha, tilt_beta, tilt_compensation FROM jobs)
  UNPIVOT INCLUDE NULLS (value FOR field IN (name, code, print_date, responsible_person, design, poli_path, resin_id, substrate_id, spacer, zmin, zmax, max_z_height, xmin, xmax, max_x_height, ymin, ymax, max_y_height, lense, r, max_power, infinite_fov, tilt_alpha, tilt_beta, tilt_compensation))
),
section_texts AS (
  SELECT v.source_file, v.sheet_row, s.section,
    string_agg(s.header || ': ' || v.value, chr(10) ORDER BY s.line NULLS LAST, s.spec_order) AS section_text
  FROM job_values v JOIN spec s ON s.field = v.field, consts k
  WHERE s.section IS NOT NULL AND v.value IS NOT NULL AND trim(v.value, k.ws) <> ''
  GROUP BY v.source_file, v.sheet_row, s.section
),
descriptions AS (
  SELECT j.source_file, j.sheet_row, j.name, j.print_date, j.property_keys,
    coalesce(d.description, '') AS description
  FROM jobs j LEFT JOIN (
    SELECT source_file, sheet_row, string_agg(section_text, chr(10) || chr(10) ORDER BY section) AS description
    FROM section_texts GROUP BY source_file, sheet_row
  ) d USING (source_file, sheet_row)
)

SELECT p.source_file, s.field, (SELECT count(*) FROM data_rows d WHERE d.file_id = p.file_id) AS rows
FROM passing p JOIN spec s ON NOT s.required AND NOT list_contains(p.headers, s.header)

SELECT f.field, c.kind, count(*) AS cells
FROM cells c JOIN passing p USING (file_id) JOIN field_cols f ON f.file_id = c.file_id AND f.col_idx = c.col_idx
WHERE c.sheet_row >= 3
GROUP BY f.field, c.kind

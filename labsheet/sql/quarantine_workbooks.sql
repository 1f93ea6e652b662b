SELECT h.source_file, h.missing, count(d.sheet_row) AS rows
FROM header_check h LEFT JOIN data_rows d USING (file_id)
WHERE len(h.missing) > 0
GROUP BY h.source_file, h.missing

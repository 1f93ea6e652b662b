SELECT s.field,
  (SELECT count(*) FROM data_rows d JOIN passing p USING (file_id)) AS rows,
  (SELECT count(*) FROM data_rows d JOIN passing p USING (file_id)) - count(x.text) AS absent,
  count(x.text) - count(x.value) AS nulled,
  count(x.value) AS filled
FROM spec s LEFT JOIN (SELECT f.* FROM field_cells f JOIN passing p USING (file_id)) x ON x.field = s.field
GROUP BY s.field

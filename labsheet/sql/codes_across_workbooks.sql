SELECT collection, code, list_sort(list(DISTINCT source_file)) AS files, count(*) AS jobs
FROM jobs GROUP BY collection, code HAVING count(DISTINCT source_file) >= 2

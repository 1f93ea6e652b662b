SELECT source_file, count(*) AS jobs, count(*) FILTER (WHERE description = '') AS empty
FROM descriptions GROUP BY source_file

SELECT source_file, count(*) AS blank FROM rows_kind WHERE kind = 'blank' GROUP BY source_file

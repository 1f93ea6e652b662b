SELECT source_file, sheet_row, name, code, kind AS reason FROM rows_kind
WHERE kind IN ('missing_name', 'missing_code')

SELECT source_file, headers, missing, len(missing) = 0 AS ok FROM header_check

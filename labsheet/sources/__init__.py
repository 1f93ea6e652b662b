"""Sources: the landed tables, the decoded workbook scan and the registry keys."""

SELECT source_file, sheet_row, map_from_entries(list_filter([
    {'key': '$name', 'value': name},
    {'key': CASE WHEN list_contains(property_keys, 'experimental_step.experimental_description')
                   THEN 'experimental_step.experimental_description'
                 WHEN list_contains(property_keys, 'description') THEN 'description' END,
     'value': CASE WHEN description <> '' THEN description END},
    {'key': CASE WHEN list_contains(property_keys, 'print_date') THEN 'print_date' END, 'value': print_date}
  ], lambda e: e.key IS NOT NULL AND e.value IS NOT NULL)) AS properties
FROM descriptions

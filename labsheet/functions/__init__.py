"""Column expressions: cell rendering, cleaning, emptiness and object shaping.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from labsheet.functions.cells import (
    NA_TOKENS, WHITESPACE, clean_cell, is_empty, is_valid_code, is_valid_perm_id,
    null_reader_tokens, render_cell, render_number, strip_ws,
)
from labsheet.functions.objects import (
    build_description, labelled_line, object_path, parent_ids, property_map, collection_path,
)

__all__ = [
    "NA_TOKENS", "WHITESPACE", "clean_cell", "is_empty", "is_valid_code", "is_valid_perm_id",
    "null_reader_tokens", "render_cell", "render_number", "strip_ws", "build_description",
    "labelled_line", "object_path", "parent_ids", "property_map", "collection_path",
]

"""Shape created jobs as registry objects, with descriptions, properties and parent links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsheet.functions.objects import build_description, labelled_line, object_path, parent_ids, property_map
from labsheet.spec import DESCRIPTION_KEYS, NAME_KEY, OBJECT_TYPE, PRINT_DATE_KEY, ImportSpec


def description_column(spec: ImportSpec, within: str = "") -> Column:
    """The readable description of a cleaned job, from the spec's sections and labels and the fields (of struct ``within``)."""
    return build_description([[(f.header, F.col(f"{within}{f.field}")) for f in sec] for sec in spec.sections()])


def labelled_lines(jobs: DataFrame, spec: ImportSpec) -> DataFrame:
    """One row per job and described field: ``field`` and its ``line`` (null when blank)."""
    described = [f for f in spec.fields if f.section is not None]
    entries = F.array(*[F.struct(F.lit(f.field).alias("field"), F.lit(f.header).alias("header"), F.col(f.field).alias("value"))
                        for f in described])
    return jobs.select("source_file", "sheet_row", F.inline(entries)).select(
        "source_file", "sheet_row", "field", labelled_line(F.col("header"), "value").alias("line")
    )


def object_columns() -> list[Column]:
    """Columns of a new object given a job with ``collection``, ``description`` and ``property_keys``."""
    return [
        F.lit(OBJECT_TYPE).alias("object_type"),
        F.col("code"),
        F.col("collection"),
        object_path("collection", "code").alias("path"),
        property_map("name", "description", "print_date", "property_keys").alias("properties"),
        parent_ids("resin_id", "substrate_id").alias("parents"),
    ]


def build_objects(created: DataFrame) -> DataFrame:
    """One object per created job: type, code, collection, path, properties and parents."""
    return created.select("source_file", "sheet_row", *object_columns())


def link_parents(objects: DataFrame) -> DataFrame:
    """Child-to-parent edges of new objects, ordinal 0 for the resin, ids kept as given."""
    return objects.select(F.col("path").alias("child_path"), F.posexplode("parents").alias("ordinal", "parent_id"))


def perm_id_of(path) -> Column:
    """Stable permId of an object written by the table sink: hex SHA-256 of its path."""
    return F.sha2(F.col(path) if isinstance(path, str) else path, 256)


def registry_rows(objects: DataFrame, *also: str) -> DataFrame:
    """Objects in registry-table layout, as the table sink appends them, and the columns ``also``."""
    p = F.col("properties")
    desc = F.coalesce(*[F.element_at(p, F.lit(k)) for k in DESCRIPTION_KEYS]) if len(DESCRIPTION_KEYS) > 1 \
        else F.element_at(p, F.lit(DESCRIPTION_KEYS[0]))
    return objects.select(
        perm_id_of("path").alias("perm_id"),
        "code", "collection", "path", "object_type",
        F.element_at(p, F.lit(NAME_KEY)).alias("name"),
        desc.alias("description"),
        F.element_at(p, F.lit(PRINT_DATE_KEY)).alias("print_date"),
        "parents",
        F.current_timestamp().alias("registered_at"),
        *also,
    )

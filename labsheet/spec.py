"""Import settings: the job schema, the header mapping and the target collections.

The header mapping and the description layout come from the ``column_spec``
settings table, the collections from ``lab_collections``. Both are small,
fixed-size configuration tables; they are read once on the driver (with a
hard row bound) and compiled into column expressions, so that the data itself
never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output fields of a print job, in record order. Every field is a string.
JOB_FIELDS: tuple[str, ...] = (
    "name", "code", "print_date", "responsible_person", "design", "poli_path",
    "resin_id", "substrate_id", "spacer", "zmin", "zmax", "max_z_height",
    "xmin", "xmax", "max_x_height", "ymin", "ymax", "max_y_height", "lense",
    "r", "max_power", "infinite_fov", "tilt_alpha", "tilt_beta",
    "tilt_compensation",
)

# Parent roles in the order the importer checks them.
PARENT_ROLES: tuple[tuple[str, str], ...] = (("resin", "resin_id"), ("substrate", "substrate_id"))

OBJECT_TYPE = "EXPERIMENTAL_STEP"
NAME_KEY = "$name"
DESCRIPTION_KEYS = ("experimental_step.experimental_description", "description")
PRINT_DATE_KEY = "print_date"

# Settings tables are configuration; refuse to read anything larger than this.
MAX_SETTINGS_ROWS = 10_000


@dataclass(frozen=True)
class FieldSpec:
    header: str
    field: str
    required: bool
    section: int | None
    line: int | None


@dataclass(frozen=True)
class ImportSpec:
    """Compiled settings of one import."""

    fields: tuple[FieldSpec, ...]
    default_target: str

    @property
    def required_headers(self) -> list[str]:
        return [f.header for f in self.fields if f.required]

    @property
    def optional(self) -> list[FieldSpec]:
        return [f for f in self.fields if not f.required]

    def header_of(self, field: str) -> str:
        for f in self.fields:
            if f.field == field:
                return f.header
        raise KeyError(field)

    def sections(self) -> list[list[FieldSpec]]:
        """Described fields grouped by section, each ordered by line; a field without a line comes last.

        Equal lines keep the column_spec order (``sorted`` is stable).
        """
        described = [f for f in self.fields if f.section is not None]
        out = []
        for s in sorted({f.section for f in described}):
            out.append(sorted((f for f in described if f.section == s), key=lambda f: (f.line is None, f.line or 0)))
        return out

    def mapping_frame(self, spark) -> DataFrame:
        """The header-to-field mapping as a tiny DataFrame, in spec order."""
        rows = [(f.header, f.field, f.required, i) for i, f in enumerate(self.fields)]
        return spark.createDataFrame(rows, "header string, field string, required boolean, spec_order int")


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"{what} has more than {MAX_SETTINGS_ROWS} rows; it is not a settings table")
    return rows


def load_spec(column_spec: DataFrame, lab_collections: DataFrame) -> ImportSpec:
    """Compile the two settings tables into an :class:`ImportSpec`.

    ``column_spec`` rows keep the table's own order for required headers
    (the order in which missing headers are reported).
    """
    rows = _bounded_rows(
        column_spec.select("header", "field", "required", "section", "line"), "column_spec"
    )
    unknown = sorted({r["field"] for r in rows} - set(JOB_FIELDS))
    if unknown:
        raise ValueError(f"column_spec names fields outside the job schema: {unknown}")
    fields = tuple(
        FieldSpec(r["header"], r["field"], bool(r["required"]), r["section"], r["line"]) for r in rows
    )
    defaults = _bounded_rows(
        lab_collections.where(F.col("default_target")).select("collection"), "lab_collections"
    )
    if len(defaults) != 1:
        raise ValueError(f"lab_collections must mark exactly one default target, found {len(defaults)}")
    return ImportSpec(fields=fields, default_target=defaults[0]["collection"])

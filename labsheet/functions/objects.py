"""Expressions that shape a job into a registry object: description, parents, paths, properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labsheet.functions.cells import strip_ws
from labsheet.spec import DESCRIPTION_KEYS, NAME_KEY, PRINT_DATE_KEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def labelled_line(label: str | Column, value) -> Column:
    """``label: value``, or null when the value is null or only whitespace.

    The value itself is kept as given (not trimmed, no sentinel check).
    """
    v = _col(value)
    return F.when(strip_ws(v) != "", F.concat(F.lit(label), F.lit(": "), v))


def build_description(sections: Sequence[Sequence[tuple[str, Column]]]) -> Column:
    """Join labelled lines with one newline inside a section and sections with a blank line.

    Empty sections vanish and a job without any described field gets ``''``
    (not null): ``concat_ws`` skips the nulls that ``nullif`` leaves for
    empty sections. The line is one expression that all fields pass through:
    written out for each field, the code grows too large for the JVM to compile.
    """
    rendered = [
        F.nullif(F.array_join(F.transform(
            F.array(*[F.struct(F.lit(label).alias("label"), _col(value).alias("value")) for label, value in lines]),
            lambda field: labelled_line(field["label"], field["value"])), "\n"), F.lit(""))
        for lines in sections
    ]
    if not rendered:
        return F.lit("")
    return F.concat_ws("\n\n", *rendered)


def parent_ids(resin="resin_id", substrate="substrate_id") -> Column:
    """Parent ids in order, resin then substrate, leaving out null and ``''``; equal ids both stay."""
    return F.array_compact(F.array(F.nullif(_col(resin), F.lit("")), F.nullif(_col(substrate), F.lit(""))))


def collection_path(space="space", project="project", code="code") -> Column:
    """``/SPACE/PROJECT/CODE`` with a null space or project counted as ``''``."""
    return F.concat(
        F.lit("/"), F.coalesce(_col(space), F.lit("")), F.lit("/"),
        F.coalesce(_col(project), F.lit("")), F.lit("/"), _col(code),
    )


def utc_date(timestamp) -> Column:
    """The calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def object_path(collection="collection", code="code") -> Column:
    return F.concat(_col(collection), F.lit("/"), _col(code))


def property_map(name="name", description="description", print_date="print_date",
                 property_keys="property_keys") -> Column:
    """Properties of a new object, restricted to the keys its collection accepts.

    ``$name`` is always set. A non-empty description goes under the first
    accepted description key, else it is left out. The print date is set
    when present and accepted.
    """
    keys = _col(property_keys)
    desc = _col(description)
    desc_key = F.when(F.array_contains(keys, DESCRIPTION_KEYS[0]), F.lit(DESCRIPTION_KEYS[0]))
    for alt in DESCRIPTION_KEYS[1:]:
        desc_key = desc_key.when(F.array_contains(keys, alt), F.lit(alt))
    entries = F.array(
        F.struct(F.lit(NAME_KEY).alias("key"), _col(name).alias("value")),
        F.struct(desc_key.alias("key"), F.when(desc != "", desc).alias("value")),
        F.struct(
            F.when(F.array_contains(keys, PRINT_DATE_KEY), F.lit(PRINT_DATE_KEY)).alias("key"),
            _col(print_date).alias("value"),
        ),
    )
    kept = F.filter(entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    return F.map_from_entries(kept)

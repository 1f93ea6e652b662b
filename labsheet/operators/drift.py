"""Registry objects whose content no longer matches the workbooks, since an import never updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsheet.functions.cells import strip_ws
from labsheet.operators import objects as obj
from labsheet.operators.lineage import resolve_in_registry
from labsheet.operators.outcomes import Classification

MIDNIGHT = " 00:00:00"


def _text(column: str) -> Column:
    """A text as compared: outer white space and the time of a plain date don't count, null is ''."""
    text = strip_ws(F.coalesce(F.col(column), F.lit("")))
    if column.endswith("print_date"):
        text = F.when(text.endswith(MIDNIGHT), strip_ws(F.substring_index(text, MIDNIGHT, 1))).otherwise(text)
    return text


def outdated_objects(c: Classification) -> DataFrame:
    """Objects that differ from the last job with their code, that job, and the columns that differ."""
    old = c.registry.select(
        "perm_id", "collection", "code", *[F.col(n).alias(f"old_{n}") for n in ("name", "description", "print_date")],
        F.coalesce("parents", F.array().cast("array<string>")).alias("old_parents")).distinct()
    existing = c.outcomes.where(F.col("reason") == "exists").join(old, ["collection", "code"], "left_semi")
    last = existing.groupBy("collection", "code").agg(F.max("pos").alias("pos"))
    jobs = c.landing.described(existing.join(last, ["collection", "code", "pos"], "left_semi"))
    new = obj.registry_rows(obj.build_objects(jobs), "source_file", "sheet_row")
    refs = new.select("collection", "code", F.posexplode("parents").alias("place", "pid"))
    known = resolve_in_registry(refs, c.registry).groupBy("collection", "code").agg(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("reg_perm_id", "pid").alias("id")))).alias("known"))
    both = old.join(new.drop("perm_id"), ["collection", "code"]).join(known, ["collection", "code"], "left")
    parents = F.coalesce(F.col("known.id"), F.array().cast("array<string>"))
    changed = F.array_compact(F.array(
        F.when(_text("description") != _text("old_description"), F.lit("description")),
        F.when(_text("name") != _text("old_name"), F.lit("name")),
        F.when(~parents.eqNullSafe(F.col("old_parents")), F.lit("parents")),
        F.when(_text("print_date") != _text("old_print_date"), F.lit("print_date"))))
    return both.select("perm_id", F.col("source_file").alias("by_file"), F.col("sheet_row").alias("by_row"),
                       changed.alias("changed")).where(F.size("changed") > 0)

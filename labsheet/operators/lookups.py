"""Identifier lookups against the registry snapshot.

An identifier exists when it equals an object's permId or path in any
collection, or its code in the job's target collection. The registry is
unpivoted into identifier keys ``(id, kind, collection)``. Only keys that some
job names are kept, so a registry of any size is read once and never shuffled
as a whole, however small the import. They are folded to one row per id
(``keys_by_id``) carrying whether it is a permId, a path, and the set of
collections where it is a code. Each lookup is then a single equi-join on the
id followed by ``array_contains`` on the target, which avoids the nested-loop
plan an ``OR`` join condition would produce. The folded keys are stored, those
that are named as code, resin and substrate apart, so Spark knows the size of
each: the materials that many jobs share are few, and it broadcasts them even
where very many codes exist already. The job rows then move for their codes
only. A hot id on the job side is otherwise a plain skewed partition that
AQE's skew-join split handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.functions.cells import is_empty
from labsheet.session import stored, temporary_dir
from labsheet.sources.tables import read_if_written

LOOKED_UP = (("code", "code"), ("resin_id", "resin"), ("substrate_id", "substrate"))  # column, prefix of its flags


def _null_str():
    return F.lit(None).cast("string")


def registry_keys(registry: DataFrame) -> DataFrame:
    """Identifier keys of every object: (perm_id, 'perm_id', null), (path, 'path', null), (code, 'code', collection)."""
    keys = registry.select(
        F.explode(
            F.array(
                F.struct(F.col("perm_id").alias("id"), F.lit("perm_id").alias("kind"), _null_str().alias("collection")),
                F.struct(F.col("path").alias("id"), F.lit("path").alias("kind"), _null_str().alias("collection")),
                F.struct(F.col("code").alias("id"), F.lit("code").alias("kind"), F.col("collection").alias("collection")),
            )
        ).alias("k")
    ).select("k.*")
    return keys.where(F.col("id").isNotNull())


def scan_registry(registry: DataFrame) -> DataFrame:
    """Distinct (id, collection) pairs: permIds and paths match anywhere (null), codes only in their collection."""
    return registry_keys(registry).select("id", "collection").distinct()


def keys_by_id(registry: DataFrame, named: DataFrame) -> DataFrame:
    """One row per identifier in ``named``: ``is_perm_id``, ``is_path`` and ``scopes`` (collections where it is a code).

    ``named`` has one row per ``id``; its ``used_as`` is kept.
    """
    return registry_keys(registry).join(named, "id").groupBy("id", "used_as").agg(
        F.bool_or(F.col("kind") == "perm_id").alias("is_perm_id"),
        F.bool_or(F.col("kind") == "path").alias("is_path"),
        F.collect_set(F.when(F.col("kind") == "code", F.col("collection"))).alias("scopes"),
    )


def with_lookup(df: DataFrame, keys: DataFrame, value: str, prefix: str, collection: str = "collection") -> DataFrame:
    """Add ``{prefix}_perm_id``, ``{prefix}_path``, ``{prefix}_direct``, ``{prefix}_by_code``, ``{prefix}_exists``.

    A null value never matches.
    """
    k = keys.select(
        F.col("id").alias(f"_{prefix}_id"),
        F.col("is_perm_id").alias(f"_{prefix}_ip"),
        F.col("is_path").alias(f"_{prefix}_ia"),
        F.col("scopes").alias(f"_{prefix}_sc"),
    )
    j = df.join(k, df[value] == k[f"_{prefix}_id"], "left")
    ip = F.coalesce(F.col(f"_{prefix}_ip"), F.lit(False))
    ia = F.coalesce(F.col(f"_{prefix}_ia"), F.lit(False))
    bc = F.coalesce(F.array_contains(F.col(f"_{prefix}_sc"), F.col(collection)), F.lit(False))
    return (
        j.withColumn(f"{prefix}_perm_id", ip)
        .withColumn(f"{prefix}_path", ia)
        .withColumn(f"{prefix}_direct", ip | ia)
        .withColumn(f"{prefix}_by_code", bc)
        .withColumn(f"{prefix}_exists", ip | ia | bc)
        .drop(f"_{prefix}_id", f"_{prefix}_ip", f"_{prefix}_ia", f"_{prefix}_sc")
    )


def parent_state(value: str, exists: str) -> F.Column:
    """``empty``, ``ok`` (in the registry) or ``unknown`` for a parent id."""
    return (
        F.when(is_empty(value), F.lit("empty"))
        .when(F.col(exists), F.lit("ok"))
        .otherwise(F.lit("unknown"))
    )


def registry_flags(jobs: DataFrame, registry: DataFrame, kept: bool = False) -> DataFrame:
    """Look up code, resin id and substrate id of each job; add parent states and the registry-only issue.

    The jobs are read twice, so they are stored first, unless they are ``kept`` in a table already.
    """
    out = jobs if kept else stored(jobs, "looked-up-jobs")
    uses = F.array(*[F.struct(F.col(value).alias("id"), F.lit(prefix).alias("use")) for value, prefix in LOOKED_UP])
    named = out.select(F.inline(uses)).where(F.col("id").isNotNull()).distinct().groupBy("id").agg(
        F.array_sort(F.collect_list("use")).alias("used_as"))
    keys, folder = keys_by_id(registry, named), temporary_dir(out.sparkSession, "keys")
    stored(keys.withColumn("use", F.explode("used_as")).drop("used_as"), "named-keys", folder, "use")
    for value, prefix in LOOKED_UP:
        used = read_if_written(out.sparkSession, f"{folder}/named-keys/use={prefix}", keys.drop("used_as").schema)
        out = with_lookup(out, used, value, prefix)
    out = out.withColumn("resin_state", parent_state("resin_id", "resin_exists"))
    out = out.withColumn("substrate_state", parent_state("substrate_id", "substrate_exists"))
    return out.withColumn("registry_issue", parent_issue())


def parent_issue(resin_resolved=None, substrate_resolved=None) -> F.Column:
    """First parent problem: resin before substrate, empty before unknown.

    An ``unknown`` id is accepted when the matching ``*_resolved`` column
    says an earlier job of the same run created it.
    """
    rr = F.coalesce(resin_resolved, F.lit(False)) if resin_resolved is not None else F.lit(False)
    sr = F.coalesce(substrate_resolved, F.lit(False)) if substrate_resolved is not None else F.lit(False)
    rs, ss = F.col("resin_state"), F.col("substrate_state")
    return (
        F.when(rs == "empty", F.lit("resin_empty"))
        .when((rs == "unknown") & ~rr, F.lit("resin_not_found"))
        .when(ss == "empty", F.lit("substrate_empty"))
        .when((ss == "unknown") & ~sr, F.lit("substrate_not_found"))
    )

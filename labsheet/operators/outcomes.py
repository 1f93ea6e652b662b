"""Outcome of every job under the rules of a sequential import, computed set-wise.

A sequential importer walks jobs in order (landed_at, source_file, sheet_row)
and, for each, skips a code that already exists, skips a code an earlier job
created, skips an empty parent, fails an unknown parent, else creates the
object, which later jobs may then name as a parent. Here:

1. ``registry_flags`` looks every code and parent id up in the registry.
2. Parent ids still unknown may name an object created earlier in the same
   run. Only probes whose id equals some candidate's code (same target) or
   path can ever resolve; that set is usually tiny. It is solved in rounds.
   A round looks only at the jobs that the last one made valid and at the
   probes that name them. Its result is stored; the first round that
   resolves nothing is the last.
3. The creating job of a (target, code) is the first job, in order, whose
   parents are valid: a grouped ``min`` over positions (partial aggregation
   makes a hot code cheap), joined back to the jobs.

An external registry service may answer a save badly. With a table of its
replies, a ``refused`` job stores nothing, so the next job with its code is
judged afresh. A job that gets ``no_id`` fails too, but its object exists.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.functions.objects import object_path
from labsheet.operators.lookups import parent_issue, registry_flags
from labsheet.operators.records import Landing
from labsheet.session import stored, temporary_dir
from labsheet.spec import PARENT_ROLES

NARROW = (
    "file_id", "source_file", "sheet_row", "landed_at", "collection", "property_keys", "code", "name",
    "resin_id", "substrate_id", "print_date", "responsible_person",
)

ISSUE_STATUS = {
    "resin_empty": "skipped",
    "resin_not_found": "failed",
    "substrate_empty": "skipped",
    "substrate_not_found": "failed",
}


def position() -> F.Column:
    """Processing order of a job."""
    return F.struct("landed_at", "source_file", "sheet_row")


def status_of(reason) -> F.Column:
    r = F.col(reason) if isinstance(reason, str) else reason
    out = F.when(r.isin("exists", "duplicate_in_run", "resin_empty", "substrate_empty"), "skipped")
    return out.when(r.isin("resin_not_found", "substrate_not_found", "write_error"), "failed").otherwise("created")


def key_ids(keys: DataFrame) -> DataFrame:
    """Identifiers under which a created (collection, code) can be named as a parent.

    ``scope`` is null for the path (matches in any target) and the collection
    for the bare code (matches only in that target).
    """
    return keys.select(
        "collection", "code", *[c for c in keys.columns if c not in ("collection", "code")],
        F.explode(
            F.array(
                F.struct(object_path("collection", "code").alias("id"), F.lit(None).cast("string").alias("scope")),
                F.struct(F.col("code").alias("id"), F.col("collection").alias("scope")),
            )
        ).alias("k"),
    ).select("*", "k.id", "k.scope").drop("k")


def match_ids(probes: DataFrame, ids: DataFrame) -> DataFrame:
    """Probes (pid, collection) joined to key ids by equality, honouring the id's scope."""
    p = probes.alias("p")
    k = ids.alias("k")
    j = p.join(k, F.col("p.pid") == F.col("k.id"))
    return j.where(F.col("k.scope").isNull() | (F.col("k.scope") == F.col("p.collection")))


def can_store() -> F.Column:
    """Whether a save of the job's object would store it."""
    return ~F.col("reply").eqNullSafe("refused")


class Classification:
    """Outcomes of one import run over a :class:`Landing`.

    ``replies`` (``source_file``, ``sheet_row``, ``reply``) holds the saves that don't go well; other saves succeed.
    """

    def __init__(self, landing: Landing, registry: DataFrame | None = None, replies: DataFrame | None = None):
        self.landing = landing
        self.replies = replies
        self.registry = registry if registry is not None else landing.tables.registry_objects

    @cached_property
    def flags(self) -> DataFrame:
        """Narrow jobs with registry lookups, parent states and position (stored: reused many times)."""
        narrow = self.landing.jobs.select(*NARROW).withColumn("pos", position())
        if self.replies is None:
            narrow = narrow.withColumn("reply", F.lit(None).cast("string"))
        else:
            replies = self.replies.groupBy("source_file", "sheet_row").agg(F.max("reply").alias("reply"))
            narrow = narrow.join(replies, ["source_file", "sheet_row"], "left")
        kept = getattr(self.landing, "keep_rows", False) and self.replies is None
        return stored(registry_flags(narrow, self.registry, kept), "flags")

    def probes(self, jobs: DataFrame) -> DataFrame:
        """Parent ids of ``jobs`` that are not empty and not in the registry, one row per job and role."""
        parts = []
        for role, col in PARENT_ROLES:
            parts.append(
                jobs.where(F.col(f"{role}_state") == "unknown").select(
                    "file_id", "sheet_row", "pos", "collection", F.lit(role).alias("role"), F.col(col).alias("pid")
                )
            )
        return parts[0].unionByName(parts[1])

    @cached_property
    def resolved(self) -> DataFrame:
        """(file_id, sheet_row, role) of parent ids resolved by an object created earlier in the run."""
        flags = self.flags
        cand = flags.where(~F.col("code_exists"))
        storing = cand.where(can_store())
        ids = key_ids(storing.select("collection", "code").distinct())
        m = match_ids(self.probes(cand), ids).select(
            "p.file_id", "p.sheet_row", "p.pos", "p.role",
            F.col("k.collection").alias("kcoll"), F.col("k.code").alias("kcode"),
        )
        spark = flags.sparkSession
        folder = temporary_dir(spark, "resolved")
        m = stored(m, "matches", folder)
        empty = spark.createDataFrame([], "file_id bigint, sheet_row bigint, role string")
        if m.isEmpty():
            return empty
        keys = m.select(F.col("kcoll").alias("collection"), F.col("kcode").alias("code")).distinct()
        named = stored(storing.join(keys, ["collection", "code"], "left_semi").select(
            "file_id", "sheet_row", "pos", "collection", "code", "resin_state", "substrate_state", "registry_issue"),
            "named", folder)
        valid, resolved = named.where(F.col("registry_issue").isNull()), empty
        for turn in count():
            creators = valid.groupBy(F.col("collection").alias("kcoll"), F.col("code").alias("kcode")).agg(
                F.min("pos").alias("created_pos"))
            found = m.join(creators, ["kcoll", "kcode"]).where(F.col("created_pos") < F.col("pos")).select(
                "file_id", "sheet_row", "role").distinct()
            new = stored(found.join(resolved, ["file_id", "sheet_row", "role"], "left_anti"), f"roles/turn={turn}", folder)
            if new.isEmpty():
                return resolved
            resolved = spark.read.schema(empty.schema).parquet(f"{folder}/roles").drop("turn")
            touched = named.join(new, ["file_id", "sheet_row"], "left_semi")
            roles = resolved.join(new.select("file_id", "sheet_row").distinct(), ["file_id", "sheet_row"], "left_semi")
            valid = self._with_resolved(touched, roles).where(F.col("issue").isNull())

    @staticmethod
    def _with_resolved(jobs: DataFrame, resolved: DataFrame) -> DataFrame:
        """``jobs`` with their first parent ``issue`` once the ``resolved`` roles count as found."""
        found = resolved.groupBy("file_id", "sheet_row").agg(
            F.bool_or(F.col("role") == "resin").alias("resin_resolved"),
            F.bool_or(F.col("role") == "substrate").alias("substrate_resolved"),
        )
        return jobs.join(found, ["file_id", "sheet_row"], "left").withColumn(
            "issue", parent_issue(F.col("resin_resolved"), F.col("substrate_resolved")))

    @cached_property
    def judged(self) -> DataFrame:
        """Flags plus the final parent ``issue`` (same-run objects counted)."""
        return self._with_resolved(self.flags, self.resolved)

    @cached_property
    def winners(self) -> DataFrame:
        """Per (collection, code) created in the run: the creating job's position ``win_pos``."""
        j = self.judged
        return (
            j.where(~F.col("code_exists") & F.col("issue").isNull() & can_store())
            .groupBy("collection", "code")
            .agg(F.min("pos").alias("win_pos"))
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every job with ``status`` and ``reason`` (narrow columns plus flags)."""
        j = self.judged.join(self.winners, ["collection", "code"], "left")
        reason = (
            F.when(F.col("code_exists"), F.lit("exists"))
            .when(F.col("win_pos").isNotNull() & (F.col("win_pos") < F.col("pos")), F.lit("duplicate_in_run"))
            .when(F.col("issue").isNotNull(), F.col("issue"))
            .when(F.col("reply").isNotNull(), F.lit("write_error"))
            .otherwise(F.lit("ok"))
        )
        return j.withColumn("reason", reason).withColumn("status", status_of("reason"))

    def result(self) -> DataFrame:
        return self.outcomes.select("source_file", "sheet_row", "code", "status", "reason")

    def stored(self) -> DataFrame:
        """Every job's outcome with ``collection`` and ``stored_path``, the path of the object that its save stored."""
        stores = ~F.col("code_exists") & (F.col("win_pos") == F.col("pos"))
        return self.outcomes.select("source_file", "sheet_row", "code", "status", "reason", "collection",
                                    F.when(stores, object_path("collection", "code")).alias("stored_path"))

    def created_keys(self) -> DataFrame:
        """Objects the run creates: (collection, code, path, win_pos) with the creating job's position."""
        return self.winners.withColumn("path", object_path("collection", "code"))

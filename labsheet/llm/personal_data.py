"""Personal data in texts: direct identifiers by pattern, and terms that disclose them by co-occurrence.

Direct identifiers (email and IP addresses, card and phone numbers) are found
by pattern. A term can give an identifier away as well: when most texts that
use a rare word also carry the same phone number, the word alone tells the
number, wherever it stands. How much a term ``t`` discloses an identifier ``e`` is
measured by pointwise mutual information relative to the information that ``e``
itself carries::

    disclosure(t, e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

with probabilities counted over all texts. It is 1 when ``t`` never occurs
without ``e``, and 0 when both are independent. Every occurrence of a term above
the threshold, in any text, is reported as a span and generalised when the text
is cleaned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsheet.llm.key_filter import rows_with_keys
from labsheet.llm.words import WORD_PATTERN
from labsheet.session import scratch, stored
from labsheet.sources.tables import read_table

# Each pattern starts where a run of its first character class starts, or where the last match ended. That finds the
# same matches as the pattern alone, but reads a long run once instead of once for each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = "term"
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
SPACES = r"[\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
IS_TERM = "term != '' and not term rlike '[0-9@]'"
SPAN = "struct<start:long,rank:int,end:long,kind:string>"


@dataclass(frozen=True)
class DisclosureLimits:
    """When a term counts as disclosing an identifier.

    A term must occur together with the identifier in ``min_contexts`` different
    texts, or stand within ``context_words`` words of it in as many different
    contexts, so that copies of one text are no evidence. It must disclose at
    least ``threshold`` of the identifier's information.
    """

    context_words: int = 8
    min_contexts: int = 3
    threshold: float = 0.8


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-digit rule of card numbers."""
    places = F.sequence(F.lit(1), F.length(digits))
    reverse = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(BYTE_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """``array<struct<start,end,value>>`` of all matches, in code points, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"))
    none = F.array().cast("array<struct<start:long,end:long,value:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.cast("long").alias("at"), F.concat(done["all"], F.array(one)).alias("all"))

    def join(done: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(done["at"].alias("at"), none.alias("all")), step)
        return F.struct(own["at"].alias("at"), F.concat(done["all"], F.array(own["all"])).alias("all"))

    def located(pairs: Column) -> Column:
        # An array that grows is copied with every match, so long texts are gone through in parts of few matches each.
        size = F.ceil(F.sqrt(F.size(pairs) + 1)).cast("int")
        parts = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(pairs, i * size + 1, size))
        return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), F.array(none).alias("all")), join,
                           lambda done: F.flatten(done["all"]))

    return F.get(F.transform(F.array(pairs), located), F.lit(0))  # so that the matches are found once


def _spans(text: Column, kind: str) -> Column:
    """The valid matches of one kind as spans."""
    valid = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def with_identifiers(docs: DataFrame, text: str = "text", into: str = "identifiers") -> DataFrame:
    """Add all direct identifiers of each text as spans, ordered by start and then by kind."""
    value = F.coalesce(F.col(text), F.lit(""))
    # Cheap tests that any match passes, so that most texts are read once.
    may_hold = {"email": value.contains("@"), "phone": value.contains("+"),
                "ip": value.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), "card": value.rlike(r"(?:[0-9][\x20-]?){11}[0-9]")}
    for kind, found in may_hold.items():
        docs = docs.withColumn(f"{into}_{kind}", F.when(found, _spans(value, kind)).otherwise(
            F.array().cast(f"array<{SPAN}>")))
    kinds = [f"{into}_{k}" for k in KINDS]
    return docs.withColumn(into, F.array_sort(F.concat(*kinds))).drop(*kinds)


def _pieces() -> Column:
    """``array<struct<at,part>>``: the stretches of the text before, between and after its direct identifiers."""
    def piece(i: Column) -> Column:
        start = F.coalesce(F.get("identifiers", i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get("identifiers", i)["start"], F.length("text"))
        return F.struct(start.cast("long").alias("at"), F.substring(
            F.col("text"), (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int")).alias("part"))

    return F.transform(F.sequence(F.lit(0), F.size("identifiers")), piece)


def _words(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """``(key, term)`` for each different word of a text that can be a term.

    Words that hold a digit or an @ are identifiers themselves, or parts of one, and are left to the patterns. What
    is written together with an identifier is a word as well; ``marked`` has those of the texts with identifiers.
    """
    words = texts.select("key", F.explode(F.array_distinct(F.split("text", SPACES, -1))).alias("term"))
    parts = F.flatten(F.transform(_pieces(), lambda p: F.split(p["part"], SPACES, -1)))
    attached = marked.select("key", F.explode(F.array_except(parts, F.split("text", SPACES, -1))).alias("term"))
    return words.union(attached).where(IS_TERM)


def _beside(left: bool, n_words: int) -> Column:
    """A stretch of the text on one side of the identifier ``s`` that holds its ``n_words`` nearest words whole.

    Short stretches are tried first, as most do, and the whole side last.
    """
    def cut(width: int) -> Column:
        if left:
            start = f"int(greatest(s.start - {width}, 0))"
            part, reaches_end = F.expr(f"substring(text, {start} + 1, int(s.start) - {start})"), F.col("s.start") <= width
        else:
            part = F.expr(f"substring(text, int(s.end) + 1, {width})")
            reaches_end = F.length(part) < width
        return F.when(reaches_end | (F.regexp_count(part, F.lit(WORD_PATTERN)) > n_words), part)

    side = "substring(text, 1, int(s.start))" if left else "substring(text, int(s.end) + 1)"
    return F.coalesce(*[cut(n_words * 24 * 16 ** i) for i in range(3)], F.expr(side))


def _mentions(marked: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """A row ``(key, copy, entity, context, near)`` for every direct identifier; ``near`` has the words around it."""
    around = marked.select(
        "key", "text", F.xxhash64("text").alias("copy"), F.explode("identifiers").alias("s"))
    around = around.select(
        "key", "copy", F.expr("substring(text, int(s.start) + 1, int(s.end - s.start))").alias("entity"),
        _beside(True, limits.context_words).alias("before"), _beside(False, limits.context_words).alias("after"))
    before, after = (F.filter(F.split(side, SPACES, -1), lambda w: w != "") for side in ("before", "after"))
    near = F.concat(F.slice(F.reverse(before), 1, limits.context_words), F.slice(after, 1, limits.context_words))
    return around.select("key", "copy", "entity", F.xxhash64("before", "after").alias("context"), near.alias("near"))


def disclosing_terms(texts: DataFrame, marked: DataFrame, limits: DisclosureLimits, folder: str) -> DataFrame:
    """``(entity, term, disclosure)`` of all terms that disclose an identifier, counted over all texts.

    Only identifiers that recur can have enough evidence, so only their texts
    are paired with words. A term in too many texts can't reach the threshold,
    however often it occurs with the identifier, and leaves before the pairs
    are made. Tables in between are kept in ``folder``.
    """
    mentions = stored(_mentions(marked, limits), "mentions", folder)
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    enough = limits.min_contexts
    entities = (mentions.groupBy("entity").agg(
        F.count_distinct("key").alias("with_entity"), F.count_distinct("copy").alias("copies"),
        F.count_distinct("context").alias("contexts"))
        .where((F.col("copies") >= enough) | (F.col("contexts") >= enough)).join(F.broadcast(total))  # one row
        .where("with_entity < total"))
    # disclosure >= threshold, solved for the number of texts with the term if all texts of the identifier have it
    most = F.col("with_entity") * F.pow(F.col("total") / F.col("with_entity"), F.lit(1 - limits.threshold)) * (1 + 1e-9)
    recurring = stored(mentions.select("key", "copy", "entity").distinct().join(
        entities.select("entity", "with_entity", "total", most.alias("most")), "entity"), "recurring", folder)
    rare = (_words(texts, marked).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
            .join(F.broadcast(recurring.agg(F.max("most").alias("limit"))), F.col("with_term") <= F.col("limit")))
    own = marked.join(recurring.select("key").distinct(), "key", "left_semi")
    held = _words(own, own)
    pairs = (held.join(rare.select("term", "with_term"), "term").join(recurring, "key").where("with_term <= most")
             .groupBy("entity", "term", "with_entity", "with_term", "total")
             .agg(F.count_distinct("key").alias("together"), F.count_distinct("copy").alias("copies")))
    near = (mentions.select("entity", "context", F.explode("near").alias("term")).where(IS_TERM)
            .groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= enough))
    shared = F.col("together") * F.col("total") / (F.col("with_entity") * F.col("with_term"))
    return (pairs.join(near, ["entity", "term"], "left")
            .where((F.col("copies") >= enough) | F.col("contexts").isNotNull())
            .withColumn("disclosure", F.log(shared) / -F.log(F.col("with_entity") / F.col("total")))
            .where(F.col("disclosure") >= limits.threshold).select("entity", "term", "disclosure"))


def _term_spans(texts: DataFrame, marked: DataFrame, terms: DataFrame) -> DataFrame:
    """``(key, terms)``: the spans of all occurrences of the given terms, for each text that has any."""
    keys = stored(_words(texts, marked).join(terms, "term", "left_semi").select("key").distinct(), "texts-with-terms")
    pieces = (with_identifiers(rows_with_keys(texts, "key", keys).dropDuplicates(["key"]))
              .select("key", F.posexplode(_pieces()).alias("piece", "p")))
    # Each run is a word with the space after it, so the lengths of the runs before it tell where it starts.
    runs = pieces.select("key", "piece", "p.at", F.posexplode(F.split("p.part", WORD_START, -1)).alias("n", "run"))
    earlier = Window.partitionBy("key", "piece").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("at") + F.coalesce(F.sum(F.length("run")).over(earlier), F.lit(0))
    words = runs.select("key", start.alias("start"), F.regexp_extract("run", WORD_PATTERN, 0).alias("term"))
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), (F.col("start") + F.length("term")).alias("end"),
                    F.lit(TERM).alias("kind"))
    return words.join(terms, "term", "left_semi").groupBy("key").agg(F.collect_list(span).alias("terms"))


def find_personal_data(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()) -> DataFrame:
    """All columns of ``docs`` and ``spans``, every span of personal data in the text, ordered by start and kind.

    A null text is treated as empty. Rows with a null or repeated id are
    handled on their own. Needs a ``doc_id`` and a ``text`` column; other
    columns pass through, whatever their names, apart from ``spans``.
    """
    # Neutral names while the work lasts, so that no column of the table can clash with one made here.
    names = [{"doc_id": "doc_id", "text": "text"}.get(c, f"column {i}") for i, c in enumerate(docs.columns)]
    key = F.xxhash64("doc_id", "text")  # equal rows share a key, and with it equal spans
    own = docs.toDF(*names).withColumn("key", key)
    texts = own.select("key", F.coalesce("text", F.lit("")).alias("text"))
    with scratch(docs.sparkSession, "personal-data") as folder:  # no copy of personal data stays behind
        marked = stored(with_identifiers(texts).where(F.size("identifiers") > 0), "texts", folder)
        terms = stored(disclosing_terms(texts, marked, limits, folder).select("term").distinct(), "terms", folder)
        term_spans = stored(_term_spans(texts, marked, terms), "term-spans")
    apart = F.filter(F.coalesce("terms", F.array().cast(f"array<{SPAN}>")), lambda t: ~F.exists(
        "identifiers", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (with_identifiers(own).join(term_spans, "key", "left")
            .withColumn("all spans", F.array_sort(F.concat("identifiers", apart)))
            .select(*names, "all spans").toDF(*docs.columns, "spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the direct identifiers and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    direct = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(_count, KINDS), F.sha2(spans_text(direct), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def generalise_personal_data(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<email>``.

    Overlapping spans become one placeholder, named for the first of them.
    Texts without personal data stay as they are; ``n_chars`` is brought up to
    date where the table has it.
    """
    found = find_personal_data(docs, limits)
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        placed = F.concat(state["done"], gap, F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["done"]).otherwise(placed).alias("done"))

    rest = F.aggregate("spans", empty, step, lambda state: F.concat(
        state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text"))))
    out = found.withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))).drop("spans")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(docs.columns)

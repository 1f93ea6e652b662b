"""Cell-level expressions: how a typed workbook cell becomes the text the importer sees.

A cell passes three steps. ``render_cell`` turns its stored type into text
the way a spreadsheet reader followed by ``str()`` would. ``null_reader_tokens``
nulls the reader's default missing-value markers, compared exactly. ``clean_cell``
then strips surrounding whitespace and nulls the importer's own sentinels.
``is_empty`` is the wider emptiness test used on parent ids and codes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: U+0009-000D, 001C-0020,
# 0085, 00A0, 1680, 2000-200A, 2028, 2029, 202F, 205F and 3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Default missing-value markers of the spreadsheet reader, matched exactly
# (case and spaces significant) before any trimming.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Lower-cased texts that the importer's cleaner turns into null after stripping.
CLEAN_SENTINELS = ("", "nan", "none", "n/a")

# Lower-cased texts that count as empty: the sentinels plus signed NaN spellings.
EMPTY_SENTINELS = ("", "nan", "+nan", "-nan", "none", "n/a")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(s: str) -> str:
    """A Spark SQL string literal for ``s``; every character other than ASCII letters and digits is a ``\\uXXXX`` escape."""
    return "'" + "".join(ch if ch.isascii() and ch.isalnum() else "\\u%04x" % ord(ch) for ch in s) + "'"


def text_set(values) -> Column:
    """A literal array of texts, built as one parsed expression.

    ``Column.isin`` creates every literal with its own JVM call; with 25
    fields and 19 tokens that is thousands of calls per plan. The array is
    constant-folded by the optimizer, so rows see the same literal either way.
    """
    return F.expr("array(" + ", ".join(_sql_text(v) for v in values) + ")")


def strip_ws(c) -> Column:
    """Strip the 29 Python whitespace characters from both ends.

    Most texts begin and end with a visible ASCII character. Two comparisons tell, and cost much less than the search.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    visible = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _expanded(s: Column) -> Column:
    """Plain decimal text of a number text in exponent form d.dddE[-]x."""
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # Unsigned digits without the point and trailing zeros.
    digits = F.rtrim(F.translate(F.substring_index(s, "E", 1), "-.", ""), F.lit("0"))
    exponent = F.substring_index(s, "E", -1).cast("int")

    def placed(p: Column) -> Column:
        digits, exp = p["digits"], p["exp"]
        n = F.length(digits)
        positive_exp = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))).otherwise(
            F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, F.lit(64)))
        )
        negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        return F.when(exp >= 0, positive_exp).otherwise(negative_exp)

    return F.concat(sign, computed_once(F.struct(digits.alias("digits"), exponent.alias("exp")), placed))


def _render_rare_number(number: Column) -> Column:
    """Text of a number that Spark's cast prints in exponent form, with too many digits or as a word."""
    s = number.cast("string")
    # Some Java versions print 17 digits where 16 read back to the same number.
    shorter = F.format_string("%.15e", number)
    # Java always prints two digits, where one is enough for the very smallest numbers.
    single = F.format_string("%.0e", number)
    shortest = F.when(
        (F.abs(number) < 1e-321) & (number != 0) & (single.try_cast("double") == number), F.upper(single)
    ).when((F.length(s) >= 18) & (shorter.try_cast("double") == number), F.upper(shorter)).otherwise(s)
    return computed_once(shortest, lambda t: (
        F.when(t.contains("E"), _expanded(t))
        .when(t == "NaN", F.lit("nan"))
        .when(t == "Infinity", F.lit("inf"))
        .when(t == "-Infinity", F.lit("-inf"))
        .when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2))
        .otherwise(t)
    ))


def render_number(c) -> Column:
    """Shortest decimal text of a double, never in exponent form, integral values without '.0'.

    Whole numbers and decimals of ordinary size, nearly all cells, cost a
    test or two and one cast. The long way for the others stays apart: in one
    expression the generated code grows too large for the JVM to compile, and
    then every number is slow.
    """
    number = _col(c) + F.lit(0.0)  # turns -0.0 into 0.0
    size = F.abs(number)
    s = number.cast("string")
    return (
        F.when((size < 1e15) & (F.rint(number) == number), number.cast("bigint").cast("string"))
        .when((size >= 1e-3) & (size < 1e7) & (F.length(s) < 18), s)
        .otherwise(computed_once(number, _render_rare_number))
    )


def render_cell(kind="kind", text_value="text_value", num_value="num_value",
                bool_value="bool_value", date_value="date_value") -> Column:
    """Text of a typed cell: text as is, numbers as shortest decimals, booleans as
    ``True``/``False``, dates as ``YYYY-MM-DD 00:00:00`` and formula errors as null."""
    k = _col(kind)
    return (
        F.when(k == "text", _col(text_value))
        .when(k == "number", render_number(num_value))
        .when(k == "bool", F.when(_col(bool_value), F.lit("True")).when(~_col(bool_value), F.lit("False")))
        .when(k == "date", F.date_format(_col(date_value), "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.lit(None).cast("string"))
    )


def null_reader_tokens(c) -> Column:
    """Null a text that exactly equals one of the reader's missing-value tokens."""
    c = _col(c)
    return F.when(~F.array_contains(text_set(NA_TOKENS), c), c)


def clean_cell(c, stripped=None) -> Column:
    """Reader tokens to null, strip whitespace, then null the cleaner's sentinels.

    Inner whitespace is kept; ``0`` and ``+nan`` survive (only ``is_empty``
    treats signed NaN as empty). ``stripped`` may give the stripped text where
    it is known. One longer than all tokens needs no comparison.
    """
    c = _col(c)
    t = strip_ws(c) if stripped is None else _col(stripped)
    longest = max(len(token) for token in (*NA_TOKENS, *CLEAN_SENTINELS))
    return F.when((F.octet_length(t) > longest) | (~c.isin(*NA_TOKENS) & ~F.lower(t).isin(*CLEAN_SENTINELS)), t)


def is_empty(c) -> Column:
    """True for null, blank, NaN-like text (``nan``, ``+nan``, ``-nan``) or ``none``/``n/a``."""
    c = _col(c)
    return c.isNull() | F.array_contains(text_set(EMPTY_SENTINELS), F.lower(strip_ws(c)))


def is_valid_code(c) -> Column:
    """A code is usable when it is not empty; its format is not checked."""
    return ~is_empty(c)


def is_valid_perm_id(c) -> Column:
    """A parent id is usable when it is not empty; its format is deliberately unchecked."""
    return ~is_empty(c)

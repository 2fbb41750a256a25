"""Column-level cleaning, encoding and scoring expressions.

Every function here builds a native Spark expression from built-in
functions (regular expressions, ``when`` chains, arithmetic), so Catalyst can
fold, prune and code-generate it. Nothing evaluates the data as code: list
cells are recognised by a regular expression for a list of quoted strings,
never by ``eval``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty or only white space; (?U) makes \s cover Unicode white space too.
BLANK_PATTERN = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One quoted string in either quote style, with backslash escapes. Text between escapes is matched in one run, not by character.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
# A list literal of quoted strings: [], ['a'], ["a, b", 'c'], a trailing comma.
LIST_PATTERN = (
    r"^\s*+\[\s*+(?:" + _QUOTED + r"(?:\s*+,\s*+" + _QUOTED + r")*+\s*+,?)?\s*+\]\s*+$"
)
# The content of each quoted element (group 2), whichever quote opened it.
_ELEMENT = r"""(['"])((?:(?!\1)[^\\]|\\.)*+)\1"""
# An escape sequence, or the text up to the next one. Half a surrogate pair is no character, so its backslash stays.
_ESCAPES = (
    r"\\(?:u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|U(?!0000[dD][89a-fA-F])(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4}|x[0-9a-fA-F]{2}|[0-7]{1,3}|[\s\S])|[^\\]+"
)
# Letters after a backslash and what they stand for.
SIMPLE_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\n": "", "'": "'", '"': '"', "\\": "\\", "/": "/"}
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(c: Column | str, is_double: bool = True) -> Column:
    """Null, or NaN in a floating-point column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def is_blank(c: Column | str) -> Column:
    """True for empty or all-white-space text; null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def parse_percent(c: Column | str) -> Column:
    """'95%' -> 95.0: trailing '%' signs dropped, edge blanks ignored.

    Anything that is not a plain number afterwards ('N/A', junk, empty)
    gives null. The value stays on the 0-100 scale.
    """
    text = F.regexp_replace(F.regexp_replace(_col(c), "%+$", ""), _EDGE_SPACE, "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def ordinal_score(
    c: Column | str,
    mapping: Mapping[str, float],
    missing: float,
    unknown: float,
) -> Column:
    """Exact, case-sensitive lookup of text in ``mapping``.

    Null or blank text scores ``missing``; any other unlisted text scores
    ``unknown``. Never null.
    """
    c = _col(c)
    expr = F.when(c.isNull() | is_blank(c), F.lit(float(missing)))
    for key, value in mapping.items():
        expr = expr.when(c == F.lit(key), F.lit(float(value)))
    return expr.otherwise(F.lit(float(unknown)))


# Response-time texts and their scores: faster replies score higher.
RESPONSE_TIME_SCORES = {
    "within an hour": 4.0,
    "within a few hours": 3.0,
    "within a day": 2.0,
    "a few days or more": 1.0,
}

# Room types and their scores: more private space scores higher.
ROOM_TYPE_SCORES = {
    "Entire home/apt": 3.0,
    "Private room": 2.0,
    "Hotel room": 2.0,
    "Shared room": 1.0,
}


def response_time_score(c: Column | str) -> Column:
    """Host response time on a 1-4 scale; missing or unknown text 2.5."""
    return ordinal_score(c, RESPONSE_TIME_SCORES, missing=2.5, unknown=2.5)


def room_type_score(c: Column | str) -> Column:
    """Room type on an ordinal scale; missing 0.5, unknown kinds 2."""
    return ordinal_score(c, ROOM_TYPE_SCORES, missing=0.5, unknown=2.0)


def bathroom_score(c: Column | str) -> Column:
    """Number of baths weighted by kind: shared x1, private x2, other x1.5.

    The number is the first run of ASCII digits (with a decimal part if one
    follows), 0 when the text has none; the kind tests are case-sensitive.
    Null or blank text scores 1.5.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"[0-9]+(\.[0-9]+)?", 0)
    number = F.when(digits == "", F.lit(0.0)).otherwise(digits.cast("double"))
    weight = (
        F.when(c.contains("shared"), F.lit(1.0))
        .when(c.contains("private"), F.lit(2.0))
        .otherwise(F.lit(1.5))
    )
    return F.when(c.isNull() | is_blank(c), F.lit(1.5)).otherwise(number * weight)


def is_valid_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    c = _col(c)
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def age_in_days(c: Column | str, as_of: str, fill: float | None = None) -> Column:
    """Whole days from the date's midnight to ``as_of``, rounded down.

    ``as_of`` is a 'yyyy-MM-dd[ HH:mm:ss]' text; because the elapsed time is
    measured from midnight, the floor equals the calendar-day difference.
    Text that is not a valid date gives ``fill`` (null when ``fill`` is None).
    """
    c = _col(c)
    day = F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    as_of_day = F.to_date(F.lit(as_of[:10]))
    days = F.datediff(as_of_day, day).cast("double")
    return days if fill is None else F.coalesce(days, F.lit(float(fill)))


def is_list_literal(c: Column | str) -> Column:
    """True when the text is a list literal of quoted strings."""
    return _col(c).rlike(LIST_PATTERN)


def unescape(c: Column | str) -> Column:
    r"""The text that the inside of a quoted string literal stands for.

    Decodes \n, \t and the like, \xhh, \uhhhh (surrogate pairs as one
    character), \Uhhhhhhhh and octal escapes. An escaped line end is left out; a
    backslash before any other character stays.
    """
    def hexadecimal(x: Column) -> Column:
        return F.regexp_replace(x, r"\\[uUx]", "")

    def decoded(x: Column) -> Column:
        simple = F.create_map(*[F.lit(v) for pair in SIMPLE_ESCAPES.items() for v in pair])
        return (
            F.when(~x.startswith("\\"), x)
            .when(x.rlike(r"^\\u[0-9a-fA-F]"), F.decode(F.unhex(hexadecimal(x)), "UTF-16BE"))
            .when(x.rlike(r"^\\U[0-9a-fA-F]"), F.decode(F.unhex(hexadecimal(x)), "UTF-32"))
            .when(x.rlike(r"^\\x[0-9a-fA-F]"), F.decode(F.unhex(F.lpad(hexadecimal(x), 4, "0")), "UTF-16BE"))
            .when(x.rlike(r"^\\[0-7]"), F.decode(F.unhex(F.lpad(F.conv(F.substring(x, 2, 3), 8, 16), 4, "0")), "UTF-16BE"))
            .otherwise(F.coalesce(F.element_at(simple, F.substring(x, 2, 1)), x))
        )

    c = _col(c)
    pieces = F.transform(F.regexp_extract_all(c, F.lit(_ESCAPES), F.lit(0)), decoded)
    return F.when(c.contains("\\"), F.array_join(pieces, "")).otherwise(c)


def list_elements(c: Column | str) -> Column:
    """The elements of a list-literal text as an array, escapes decoded; null if not one."""
    c = _col(c)
    raw = F.regexp_extract_all(c, F.lit(_ELEMENT), F.lit(2))
    return F.when(is_list_literal(c), F.transform(raw, unescape))


def list_length(c: Column | str) -> Column:
    """Number of elements, repeats counted; null text counts as an empty list.

    Commas and escaped quotes inside an element do not split it. A text
    that is not a list literal gives null.
    """
    c = _col(c)
    quoted = F.regexp_extract_all(c, F.lit(_QUOTED), F.lit(0))
    # Without single quotes, every two double quotes that no backslash escapes are an element.
    bare = F.replace(F.replace(c, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    pairs = (F.length(bare) - F.length(F.replace(bare, F.lit('"'), F.lit("")))) / 2
    return (
        F.when(c.isNull(), F.lit(0).cast("long"))
        .when(is_list_literal(c), F.when(c.contains("'"), F.size(quoted).cast("long")).otherwise(pairs.cast("long")))
    )


def clip(c: Column | str, low: float, high: float) -> Column:
    """Bound a value to [low, high]; null stays null."""
    c = _col(c)
    return F.when(c < low, F.lit(float(low))).when(c > high, F.lit(float(high))).otherwise(c)


def sigmoid(z: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def linear_score(weights: Mapping[str, float], intercept: float) -> Column:
    """intercept + sum(weight * column); null if any input is null."""
    expr = F.lit(float(intercept))
    for name, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(name).cast("double")
    return expr


def logistic_probability(z: Column, bound: float = 500.0) -> Column:
    """sigma(z) with z clipped to +-bound; a null logit gives null."""
    return sigmoid(clip(z, -bound, bound))


def classify(p: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return (_col(p) > F.lit(float(threshold))).cast("int")

"""Column expressions for raw season text, seasons, points and probabilities.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation; no Python runs per row. A step that
parses all fields becomes one Java method, which the JVM compiles only if it is
short, so each field takes few expressions and repeats none that is long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw field texts that mean "no value", compared after trimming and lower-casing.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null")

# Result codes of a played match, in the class order used by every model.
RESULT_CLASSES = ("A", "D", "H")

_WHITE_SPACE = " \t\n\x0b\f\r"
_DAY = r"^(\d{1,2}/\d{1,2}/(\d{2}|\d{4})|\d{4}-\d{2}-\d{2})$"
_INTEGER = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip white space of any kind (spaces, tabs, line breaks) at both ends."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_missing(c: str | Column) -> Column:
    """True when a raw field is null, blank, or a missing-value token in any case."""
    c = _col(c)
    return c.isNull() | F.lower(trim_ws(c)).isin(*MISSING_TOKENS)


def present_or_null(c: str | Column) -> Column:
    """The raw text unchanged, or null when it counts as missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trimmed_or_null(c: str | Column) -> Column:
    """The trimmed text, or null when it counts as missing."""
    c = _col(c)
    return F.when(~is_missing(c), trim_ws(c))


def is_blank_result(c: str | Column) -> Column:
    """True when a raw result is null or white space only: the match is unplayed."""
    c = _col(c)
    return c.isNull() | _col(c).rlike(r"^\s*$")


def parse_int(c: str | Column) -> Column:
    """Integer text to int; anything else (decimals, tokens, overflow) gives null."""
    return F.when(_col(c).rlike(_INTEGER), trim_ws(c).try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Decimal text to double; anything else gives null."""
    return F.when(_col(c).rlike(_DECIMAL), trim_ws(c).try_cast("double"))


def parse_match_date(c: str | Column) -> Column:
    """Day-first ``d/m/yy`` or ``d/m/yyyy`` text, or ISO ``yyyy-mm-dd``, to a date.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx. Impossible days and any
    other text give null.
    """
    t = trim_ws(c)
    day, year = F.substring_index(t, "/", 1), F.substring_index(t, "/", -1)
    month = F.substring_index(F.substring_index(t, "/", 2), "/", -1)
    century = F.when(F.length(year) == 4, "").when(year >= "69", "19").otherwise("20")
    iso = F.when(t.contains("/"), F.concat_ws("-", F.concat(century, year), month, day)).otherwise(t)
    return F.when(t.rlike(_DAY), iso.try_cast("date"))


def season_label(start_year: Column) -> Column:
    """``Y/Y+1`` with both years written with four digits."""
    return F.concat(
        F.lpad(start_year.cast("string"), 4, "0"),
        F.lit("/"),
        F.lpad((start_year + 1).cast("string"), 4, "0"),
    )


def season_from_filename(c: str | Column) -> Column:
    """Season ``20aa/20bb`` from the first run of four digits ``aabb`` in the file
    name without its final ``.csv``; null when there is none. Unchecked, so
    ``L1_2024.csv`` gives ``2020/2024``."""
    name = _col(c)
    return F.when(name.rlike(r"\d{4}"), F.regexp_replace(name, r"(?s)^.*?(\d\d)(\d\d).*$", "20$1/20$2"))


def season_from_date(c: str | Column) -> Column:
    """Season of a match date; seasons start in July."""
    return season_label(F.year(F.add_months(_col(c), -6)))


def points_for_side(ftr: str | Column, side: str) -> Column:
    """League points of one side from the result code alone: win 3, draw 1,
    loss 0; an unknown code gives null. ``side`` is ``"H"`` or ``"A"``."""
    r = _col(ftr)
    other = "A" if side == "H" else "H"
    return (
        F.when(r == side, F.lit(3))
        .when(r == "D", F.lit(1))
        .when(r == other, F.lit(0))
    )


def iso_date(c: str | Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def top_label(probs: dict[str, Column], classes=RESULT_CLASSES) -> Column:
    """The class with the largest probability, the earliest class on a tie."""
    expr = None
    for i, c in enumerate(classes):
        others_before = [probs[o] for o in classes[:i]]
        others_after = [probs[o] for o in classes[i + 1:]]
        cond = F.lit(True)
        for o in others_before:
            cond = cond & (probs[c] > o)
        for o in others_after:
            cond = cond & (probs[c] >= o)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    any_null = None
    for c in classes:
        any_null = probs[c].isNull() if any_null is None else any_null | probs[c].isNull()
    return F.when(~any_null, expr)


def confidence(probs: list[Column]) -> Column:
    """The largest probability; null when any is null."""
    return F.array_max(F.array(*probs)) if len(probs) > 1 else probs[0]


def margin(probs: list[Column]) -> Column:
    """Largest minus second-largest probability, 0 on a tie; null when any is null."""
    ranked = F.sort_array(F.array(*probs), asc=False)
    any_null = None
    for p in probs:
        any_null = p.isNull() if any_null is None else any_null | p.isNull()
    return F.when(~any_null, F.element_at(ranked, 1) - F.element_at(ranked, 2))

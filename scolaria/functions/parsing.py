"""Lenient and strict parsers for text cells: booleans, dates and whole numbers.

The lenient parsers read hand-typed spreadsheet cells and give null for anything
they cannot read. The strict parsers read the clean text export, whose values
must be well formed, and report whether each value casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scolaria.functions.text import _col, trim_white_space

# Published-flag spellings after trimming and lower-casing. The digit forms
# 1, 1.0, 0, 0.00 ... are matched by pattern instead.
TRUE_TOKENS = ("true", "vrai", "oui", "o", "yes", "y", "t", "x", "✓", "✔", "publié", "published")
FALSE_TOKENS = ("false", "faux", "non", "n", "no", "f", "✗", "×", "non publié", "unpublished")

# Date formats tried in order: (name, shape the whole text must have, Spark pattern).
# Day-first comes before month-first, so 03/04/2020 is 3 April.
DATE_FORMATS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    ("datetime", None, None),
    ("d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),
    ("yyyyMMdd", r"^\d{8}$", "yyyyMMdd"),
)

# yyyy-MM-dd, then a space or T and a time of day (hours, minutes, optional
# seconds and fraction); the time is checked, then dropped.
_DATETIME = r"^(\d{4}-\d{2}-\d{2})[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?$"

def _format_reader(name: str, shape: str | None, pattern: str | None, t: Column) -> Column:
    if name == "datetime":
        return F.when(
            t.rlike(_DATETIME), F.try_to_date(F.regexp_extract(t, _DATETIME, 1), "yyyy-MM-dd")
        )
    return F.when(t.rlike(shape), F.try_to_date(t, pattern))


def _trimmed(c: Column | str, trimmed: bool) -> Column:
    return _col(c) if trimmed else trim_white_space(c)


def parse_date(c: Column | str, formats=DATE_FORMATS, trimmed: bool = False) -> Column:
    """First format that reads the whole trimmed text as a real calendar date.

    The text is referenced once per format; pass ``trimmed=True`` for a column
    trimmed in an earlier projection so the trim runs once per cell.
    """
    t = _trimmed(c, trimmed)
    return F.coalesce(*[_format_reader(n, s, p, t) for n, s, p in formats])


def date_format_name(c: Column | str, formats=DATE_FORMATS, trimmed: bool = False) -> Column:
    """Name of the first format that reads the cell; 'empty' or 'unreadable'
    otherwise; null for a null cell."""
    t = _trimmed(c, trimmed)
    out = F.when(t == "", F.lit("empty"))
    for n, s, p in formats:
        out = out.when(_format_reader(n, s, p, t).isNotNull(), F.lit(n))
    return F.when(t.isNotNull(), out.otherwise(F.lit("unreadable")))


def parse_boolean(c: Column | str, trimmed: bool = False) -> Column:
    """Three-valued flag from French, English, digit and sign spellings."""
    t = F.lower(_trimmed(c, trimmed))
    return (
        F.when(t.rlike(r"^1(\.0+)?$") | t.isin(*TRUE_TOKENS), F.lit(True))
        .when(t.rlike(r"^0(\.0+)?$") | t.isin(*FALSE_TOKENS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_number_flag(c: Column | str) -> Column:
    """Flag from a numeric cell: rounded half to even, non-zero is true; NaN and
    infinities are unreadable."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("boolean")).otherwise(
        F.bround(x, 0) != 0
    )


# A whole number written as a decimal: sign, digits, optionally a point and zeros.
_WHOLE_DECIMAL = r"^([+-]?\d+)(?:\.0*)?$"


def parse_integer(c: Column | str, trimmed: bool = False) -> Column:
    """Whole number from a decimal text: 2020, 2020.0 and ' 2020 ' give 2020;
    fractions, other text and values outside the integer range give null."""
    t = _trimmed(c, trimmed)
    return F.when(t.rlike(_WHOLE_DECIMAL), F.regexp_extract(t, _WHOLE_DECIMAL, 1).try_cast("int"))


def strict_boolean(c: Column | str, trimmed: bool = False) -> Column:
    """Exactly True or False after trimming; every other value is null."""
    t = _trimmed(c, trimmed)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def strict_date(c: Column | str) -> Column:
    """yyyy-MM-dd only (a real calendar date), else null."""
    t = _col(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def strict_integer(c: Column | str) -> Column:
    """Digits with an optional sign, within the integer range, else null."""
    t = _col(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))

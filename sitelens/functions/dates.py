"""Date text of mixed formats to ``timestamp_ntz`` with built-in expressions.

Formats are tried in order; every step uses ``try_make_timestamp_ntz`` so an
impossible date gives null instead of failing the job:

* ISO ``y-m-d`` / ``y/m/d``, optionally with ``T`` or a space and
  ``hh:mm[:ss[.fraction]]`` and a zone; the wall clock is kept, the zone dropped.
* Numeric ``a/b/y`` or ``a-b-y``: month first; day first only if that is the
  only valid reading.
* Month names (first three letters, any case; ordinals ignored): with the day
  as written, or day 1 when only month and year appear.

Two-digit years map to 1969-2068; one- and three-digit years give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.exprs import let
from sitelens.functions.rules import MONTH_PREFIXES

_ISO = (
    r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"
    r"(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]+)?))?)?"
    r"\s*(?:Z|z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
_NUMERIC = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{1,4})$"
_MONTH_WORD = r"([A-Za-z]{3,})\.?"
_ORD = r"(?:st|nd|rd|th)?"
_MONTH_DAY_YEAR = r"(?i)^" + _MONTH_WORD + r"(?:\s+the)?\s+([0-9]{1,2})" + _ORD + r"[\s,]+([0-9]{1,4})$"
_DAY_MONTH_YEAR = r"(?i)^([0-9]{1,2})" + _ORD + r"\s+(?:of\s+)?" + _MONTH_WORD + r",?\s+([0-9]{1,4})$"
_MONTH_YEAR = r"(?i)^" + _MONTH_WORD + r",?\s+([0-9]{4})$"


def _num(s: Column) -> Column:
    return F.when(s != "", s.cast("int"))


def full_year(y: Column) -> Column:
    """Year text to a year: yy -> 1969..2068, yyyy kept, other lengths null."""
    n = _num(y)
    return (
        F.when(F.length(y) == 4, n)
        .when(F.length(y) == 2, F.when(n < 69, n + 2000).otherwise(n + 1900))
    )


def month_number(word: Column) -> Column:
    """Month number from a month word's first three letters, any case."""
    prefixes = F.array(*[F.lit(m.lower()) for m in MONTH_PREFIXES])
    idx = F.array_position(prefixes, F.lower(F.substring(word, 1, 3)))
    return F.when(idx > 0, idx.cast("int"))


def _ts(y: Column, m: Column, d: Column, hh=None, mi=None, ss=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d,
        hh if hh is not None else zero,
        mi if mi is not None else zero,
        (ss if ss is not None else F.lit(0)).cast("decimal(16,6)"),
    )


def parse_date(value: Column) -> Column:
    """Parsed timestamp_ntz of a date string, or null."""
    return let(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""), _parse_trimmed)


def _parse_trimmed(v: Column) -> Column:

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(v, pattern, i)

    iso = _ts(
        _num(g(_ISO, 1)), _num(g(_ISO, 2)), _num(g(_ISO, 3)),
        F.coalesce(_num(g(_ISO, 4)), F.lit(0)),
        F.coalesce(_num(g(_ISO, 5)), F.lit(0)),
        F.coalesce(F.when(g(_ISO, 6) != "", g(_ISO, 6).cast("decimal(16,6)")), F.lit(0)),
    )
    a, b, y = _num(g(_NUMERIC, 1)), _num(g(_NUMERIC, 2)), full_year(g(_NUMERIC, 3))
    month_first = _ts(y, a, b)
    day_first = _ts(y, b, a)
    numeric = F.coalesce(month_first, day_first)

    mdy = _ts(full_year(g(_MONTH_DAY_YEAR, 3)), month_number(g(_MONTH_DAY_YEAR, 1)), _num(g(_MONTH_DAY_YEAR, 2)))
    dmy = _ts(full_year(g(_DAY_MONTH_YEAR, 3)), month_number(g(_DAY_MONTH_YEAR, 2)), _num(g(_DAY_MONTH_YEAR, 1)))
    my = _ts(full_year(g(_MONTH_YEAR, 2)), month_number(g(_MONTH_YEAR, 1)), F.lit(1))

    return (
        F.when(v.rlike(_ISO), iso)
        .when(v.rlike(_NUMERIC), numeric)
        .when(v.rlike(_MONTH_DAY_YEAR), mdy)
        .when(v.rlike(_DAY_MONTH_YEAR), dmy)
        .when(v.rlike(_MONTH_YEAR), my)
    )

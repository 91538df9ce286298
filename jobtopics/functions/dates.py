"""Best-effort reading of start dates stored as text.

Accepted forms, after trimming blanks: ``YYYY-MM-DD``, ``YYYY/MM/DD``,
``YYYY-MM-DDThh:mm:ss``, ``YYYY-MM`` (first day of the month) and ``YYYY``
(1 January).  Anything else, ``''`` and null give no date.  Each form is
guarded by a shape regex and read with ``try_to_date`` / ``try_to_timestamp``,
so invalid calendar dates (``2021-02-30``) give null instead of an error and
the whole expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^\d{4}-\d{2}-\d{2}$"
_DAY_SLASH = r"^\d{4}/\d{2}/\d{2}$"
_DAY_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_MONTH = r"^\d{4}-\d{2}$"
_YEAR = r"^\d{4}$"


def _try_date(text: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(fmt))


def _day(t: Column) -> Column:
    return F.coalesce(
        F.when(t.rlike(_DAY), _try_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(_DAY_SLASH), _try_date(t, "yyyy/MM/dd")),
        F.when(t.rlike(_DAY_TIME),
               F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))),
    )


def _month(t: Column) -> Column:
    return F.when(t.rlike(_MONTH), _try_date(t, "yyyy-MM"))


def _year(t: Column) -> Column:
    return F.when(t.rlike(_YEAR), _try_date(t, "yyyy"))


def parse_date(col) -> Column:
    """DATE read from a text column, or null when it does not parse."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(_day(t), _month(t), _year(t))


def date_outcome(col) -> Column:
    """How a text date reads: 'day', 'month', 'year', 'empty', 'null' or 'invalid'."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(t == "", F.lit("empty"))
            .when(_day(t).isNotNull(), F.lit("day"))
            .when(_month(t).isNotNull(), F.lit("month"))
            .when(_year(t).isNotNull(), F.lit("year"))
            .otherwise(F.lit("invalid")))


def bad_date_reason(col) -> Column:
    """Why a text date does not parse: 'null', 'empty' or 'invalid' (null if it parses)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.trim(c) == "", F.lit("empty"))
            .when(parse_date(c).isNull(), F.lit("invalid")))


def year_of(col) -> Column:
    """INT year of a text date, or null."""
    return F.year(parse_date(col))


def month_of(col) -> Column:
    """'YYYY-MM' of a text date, or null."""
    return F.date_format(parse_date(col), "yyyy-MM")


def month_range(first: str, last: str) -> list[str]:
    """All months 'YYYY-MM' from ``first`` to ``last`` inclusive (a fixed calendar)."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out

"""Lenient casts: unreadable values become NULL instead of failing the job.

Used for feeds that stop at bronze and are typed on read, and to find the cells a strict
load would reject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.casts import col

DECIMAL = "decimal(18,3)"


def _clean_number(c: Column | str) -> Column:
    return F.trim(F.replace(col(c), F.lit(","), F.lit("")))


def integer(c: Column | str) -> Column:
    """32-bit integer; a fraction rounds half away from zero; anything else is NULL."""
    return _clean_number(c).try_cast("decimal(38,0)").try_cast("int")


def decimal(c: Column | str, positive_marker: str | None = None, negative_marker: str | None = None,
            suffix: bool = True) -> Column:
    """decimal(18,3) rounded half away from zero, or NULL.

    Markers are matched case-insensitively. A positive marker is only stripped (unmarked
    values stay positive); a negative marker negates the marked value.
    """
    text = _clean_number(c)
    marker = positive_marker or negative_marker
    if marker is None:
        return text.try_cast(DECIMAL)
    upper = F.upper(text)
    marked = upper.endswith(marker.upper()) if suffix else upper.startswith(marker.upper())
    body = (F.substring(text, F.lit(1), F.length(text) - len(marker)) if suffix
            else F.substring(text, F.lit(len(marker) + 1), F.length(text)))
    value = F.when(marked, F.trim(body)).otherwise(text).try_cast(DECIMAL)
    if negative_marker is not None:
        return F.when(marked, -value).otherwise(value)
    return value


def _century(yy: Column, mode: str, pivot: int, today: str | dt.date) -> Column:
    """Four-digit year text for a two-digit year under the given century rule."""
    year = yy.cast("int")
    this_year = F.year(F.lit(str(today)).cast("date"))
    if mode == "pivot":
        return F.when(year <= pivot, year + 2000).otherwise(year + 1900).cast("string")
    if mode == "prefer_future":
        return F.when(year + 2000 >= this_year, year + 2000).otherwise(year + 2100).cast("string")
    return F.when(year + 2000 <= this_year, year + 2000).otherwise(year + 1900).cast("string")


def date(c: Column | str, mode: str = "prefer_past", pivot: int = 25, today: str | dt.date = "2026-03-04") -> Column:
    """Date from loosely formatted text, or NULL.

    Keeps the digits of the trimmed text: eight read as YYYYMMDD, then MMDDYYYY; six as
    YYMMDD, then MMDDYY (century by ``mode``: ``prefer_past``, ``prefer_future`` or
    ``pivot``); otherwise an ISO date text. Year-first readings are tried first.
    """
    text = F.trim(col(c))
    digits = F.regexp_replace(text, "[^0-9]", "")
    n = F.length(digits)

    def parse(s: Column, fmt: str) -> Column:
        return F.try_to_date(s, fmt)

    ymd8 = parse(digits, "yyyyMMdd")
    mdy8 = parse(digits, "MMddyyyy")
    yymmdd = parse(F.concat(_century(F.substring(digits, 1, 2), mode, pivot, today), F.substring(digits, 3, 4)),
                   "yyyyMMdd")
    mmddyy = parse(F.concat(_century(F.substring(digits, 5, 2), mode, pivot, today), F.substring(digits, 1, 4)),
                   "yyyyMMdd")
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), parse(text, "yyyy-MM-dd"))
    return (F.when(n == 8, F.coalesce(ymd8, mdy8))
            .when(n == 6, F.coalesce(yymmdd, mmddyy))
            .otherwise(iso))


def one_sided_flag(c: Column | str, true_values: tuple[str, ...] = ("A",)) -> Column:
    """NULL stays NULL; listed tokens (trimmed, upper-cased) are true; any other text is false."""
    raw = col(c)
    return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.upper(F.trim(raw)).isin([t.upper() for t in true_values]))


def boolean(c: Column | str, true_values: tuple[str, ...] | None = None,
            false_values: tuple[str, ...] | None = None) -> Column:
    """With both lists, other tokens are NULL; with one, other text takes the opposite value."""
    raw = col(c)
    norm = F.upper(F.trim(raw))
    if true_values and false_values:
        return (F.when(norm.isin([t.upper() for t in true_values]), F.lit(True))
                .when(norm.isin([t.upper() for t in false_values]), F.lit(False)))
    if true_values:
        return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(
            norm.isin([t.upper() for t in true_values]))
    if false_values:
        return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(
            ~norm.isin([t.upper() for t in false_values]))
    return raw.try_cast("boolean")


def from_spec(c: Column | str, caster: str | None, today: str | dt.date = "2026-03-04") -> Column:
    """The lenient cast a feed spec names for a column, e.g. ``"date, pivot, pivot_year_short=50"``.

    Casters: ``integer``; ``decimal`` with at most one of ``positive_suffix``,
    ``negative_suffix``, ``positive_prefix``, ``negative_prefix``; ``date`` with
    ``prefer_past``, ``prefer_future`` or ``pivot`` (and ``pivot_year_short``); ``boolean``
    with optional ``true_values`` / ``false_values`` (``|``-separated). No caster keeps the text.
    """
    if not caster:
        return col(c)
    parts = [p.strip() for p in caster.split(",")]
    kind, flags = parts[0], parts[1:]
    options = dict(p.split("=", 1) for p in flags if "=" in p)
    words = {p for p in flags if "=" not in p}
    if kind == "integer":
        return integer(c)
    if kind == "decimal":
        for key, value in options.items():
            side, where = key.split("_", 1)
            positive = value if side == "positive" else None
            negative = value if side == "negative" else None
            return decimal(c, positive_marker=positive, negative_marker=negative, suffix=(where == "suffix"))
        return decimal(c)
    if kind == "date":
        mode = "pivot" if "pivot" in words else "prefer_future" if "prefer_future" in words else "prefer_past"
        return date(c, mode=mode, pivot=int(options.get("pivot_year_short", 25)), today=today)
    if kind == "boolean":
        trues = tuple(options["true_values"].split("|")) if "true_values" in options else None
        falses = tuple(options["false_values"].split("|")) if "false_values" in options else None
        return boolean(c, trues, falses)
    raise ValueError(f"unknown caster: {caster}")

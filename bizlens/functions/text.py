"""Text column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """The text without white space at its ends: spaces, tabs and line breaks."""
    return F.btrim(_c(c), F.lit(" \t\n\x0b\f\r"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def truncate(c: Column | str, limit: int) -> Column:
    """First ``limit`` characters (Unicode code points); NULL stays NULL."""
    return F.substring(_c(c), 1, limit)


def clean_description(c: Column | str, limit: int = 3800) -> Column:
    """Decode ``&lt;``/``&gt;``, delete every ``<...>`` run, keep ``limit`` characters.

    Decoding comes first, so an escaped bracket pair in prose is removed as a
    tag too; other entities such as ``&amp;`` are left as written.
    """
    decoded = F.replace(F.replace(_c(c), F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    stripped = F.regexp_replace(decoded, "<[^>]*>", "")
    return F.substring(stripped, 1, limit)


def blank_bucket(c: Column | str, label: str = "Blank") -> Column:
    """``label`` for NULL, empty or white-space-only text, else the text as stored."""
    col = _c(c)
    return F.when(col.isNull() | (F.regexp_replace(col, r"\s", "") == ""), F.lit(label)).otherwise(col)


def placeholder_to(c: Column | str, placeholders: tuple[str, ...], value: str) -> Column:
    """Replace exact placeholder values (e.g. ``'0'`` or ``''``) by ``value``; NULL stays NULL."""
    col = _c(c)
    return F.when(col.isin(*placeholders), F.lit(value)).otherwise(col)


def yes_no(cond: Column, yes: str = "Y", no: str = "N") -> Column:
    """``yes`` when ``cond`` is true; ``no`` when false or NULL."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))

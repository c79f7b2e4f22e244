"""Reading ids and names out of the tracker's JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c: Column | str, field: str) -> Column:
    """Field ``field`` of a JSON object as text (``->>``); NULL when missing or not an object."""
    return F.get_json_object(_c(c), f"$.{field}")


def json_id(c: Column | str, field: str = "id") -> Column:
    """An integer id inside a JSON object, given as a number or numeric text; else NULL."""
    return F.trim(json_field(c, field)).try_cast("bigint")


def id_array(c: Column | str) -> Column:
    """Elements of a JSON array as text, in order.

    NULL, ``[]``, invalid JSON and a non-array (a bare number or an object) all
    give an empty array, so unnesting keeps the parent row with no element.
    """
    parsed = F.from_json(_c(c), "array<string>", {"mode": "PERMISSIVE"})
    is_array = F.trim(_c(c)).startswith("[")
    return F.when(is_array & parsed.isNotNull(), parsed).otherwise(F.array().cast("array<string>"))


def is_valid_json(c: Column | str) -> Column:
    """True when the text parses as JSON, false when it does not, NULL for NULL."""
    col = _c(c)
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(F.try_parse_json(col).isNotNull())

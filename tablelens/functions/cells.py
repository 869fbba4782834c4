"""Normalizing recorded result cells (JSON scalars kept as text).

A cell is JSON text: an integer (``5``), a float (``12.3456``, ``1e3``), a
quoted string or ``null``. Normalized, numbers become plain decimal text with
floats rounded to 2 places half away from zero, no exponent and no trailing
zeros, so ``5`` and ``5.0`` become the same text; strings keep their JSON text;
``null`` becomes NULL. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _plain(dec: Column) -> Column:
    """Decimal text without trailing fractional zeros (and without a bare point)."""
    s = dec.cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def plain_number(text: Column) -> Column:
    """A number's text without exponent, leading zeros or trailing zeros of the fraction: ``1.0E10`` becomes ``10000000000``."""
    whole, fraction = F.regexp_extract(text, "^-?([0-9]+)", 1), F.regexp_extract(text, r"\.([0-9]+)", 1)
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.coalesce(F.regexp_extract(text, "E([-+]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    before = F.when(point <= 0, "0").otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")))
    after = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, F.length(digits)))
    before, after = F.regexp_replace(before, "^0+(?=.)", ""), F.regexp_replace(after, "0+$", "")
    plain = F.when(after == "", before).otherwise(F.concat_ws(".", before, after))
    return F.when(text.startswith("-") & (plain != "0"), F.concat(F.lit("-"), plain)).otherwise(plain)


def json_cell(value: Column, dtype: T.DataType) -> Column:
    """A value as JSON text: dates and times as strings such as ``"2026-01-31 00:00:00"``, NULL as ``null``."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        value = value.cast("string")
    return F.regexp_extract(F.to_json(F.array(value), {"ignoreNullFields": "false"}), r"(?s)^\[(.*)\]$", 1)


def plain_cell(cell: Column) -> Column:
    """A JSON scalar as it is, but for a number: that in plain form, unrounded."""
    return F.when(cell.rlike("^-?[0-9]"), plain_number(cell)).otherwise(cell)


def normalize_cell(cell: Column) -> Column:
    """The comparable text of one JSON scalar cell (NULL for JSON null)."""
    c = F.trim(cell)
    is_number = c.rlike(NUMBER_PATTERN)
    is_integer = is_number & ~c.rlike(r"[.eE]")
    as_int = c.try_cast("decimal(38,0)")
    as_float = F.round(c.try_cast("double"), 2)
    float_text = F.coalesce(_plain(as_float.try_cast("decimal(38,2)")), as_float.cast("string"))
    int_text = F.coalesce(as_int.cast("string"), c)
    return (F.when(cell.isNull() | (c == "null"), F.lit(None).cast("string"))
            .when(is_integer, int_text)
            .when(is_number, float_text)
            .otherwise(cell))


def is_number_text(v: Column) -> Column:
    """Whether a normalized cell is a number (not NULL and not a quoted string)."""
    return v.isNotNull() & ~v.startswith('"')


def cell_sort_key(v: Column) -> Column:
    """Sort key of a normalized cell: NULL first, numbers by value, then strings by code point."""
    kind = F.when(v.isNull(), 0).when(is_number_text(v), 1).otherwise(2)
    return F.struct(kind.alias("k"),
                    F.when(is_number_text(v), v.try_cast("double")).alias("x"),
                    F.when(kind == 2, F.get_json_object(F.concat(F.lit("["), v, F.lit("]")), "$[0]")).alias("s"))

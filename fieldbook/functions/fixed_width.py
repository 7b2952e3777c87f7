"""Declarative fixed-width layouts turned into one Spark ``select``.

A layout is a list of :class:`Field` values.  :func:`parse_fixed_width` maps
each field to a ``substring`` plus a lenient conversion, so parsing a table of
lines is a single projection: no UDF, no shuffle, fully code-generated, and it
runs wherever the lines are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import lenient_date, lenient_int


@dataclass(frozen=True)
class Field:
    """One field of a fixed-width record.

    ``start`` is 1-based.  ``kind`` is one of ``text``, ``int``, ``float``,
    ``double`` or ``date``.  Numeric fields hold optionally signed integers;
    ``scale`` divides them to restore implied decimals (the result is then a
    double).  ``fmt`` is the date pattern for ``date`` fields.
    """

    name: str
    start: int
    length: int
    kind: str = "int"
    scale: int | None = None
    fmt: str = "yyyyMMdd"

    @property
    def end(self) -> int:
        return self.start + self.length - 1


def field_column(line: Column, field: Field) -> Column:
    """The typed value of ``field`` in ``line``; NULL when the line is too short or the text is malformed."""
    raw = F.substring(line, field.start, field.length)
    present = F.length(line) >= field.end
    if field.kind == "text":
        value = raw
    elif field.kind == "date":
        value = lenient_date(raw, field.fmt)
    elif field.kind in ("int", "float", "double"):
        number = lenient_int(raw, "bigint" if field.length > 9 else "int")
        if field.scale:
            value = number / F.lit(field.scale)
        elif field.kind == "float":
            value = number.cast("float")
        elif field.kind == "double":
            value = number.cast("double")
        else:
            value = number
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    return F.when(present, value).alias(field.name)


def parse_fixed_width(df: DataFrame, layout: list[Field], column: str = "value") -> DataFrame:
    """Project a table of fixed-width lines onto the typed columns of ``layout``."""
    line = F.col(column)
    return df.select(*[field_column(line, f) for f in layout])

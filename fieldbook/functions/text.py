"""Lenient text-to-value conversions that never fail a job on bad content.

Spark runs with ANSI mode on, where a plain ``cast`` of ``'A12'`` to int
raises.  These helpers validate the text first and use the ``try_*`` family,
so a malformed field becomes NULL and the row is kept.  All of them are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def is_signed_integer(text: Column) -> Column:
    """True when ``text`` is an optionally signed decimal integer (no spaces)."""
    return text.rlike(SIGNED_INTEGER)


def lenient_int(text: Column, type_name: str = "int") -> Column:
    """``text`` as an integer of ``type_name``; NULL unless it is a signed integer.

    ``try_cast`` alone would accept surrounding spaces; the pattern check makes
    the rule exact: optional sign, then digits, leading zeros allowed.
    """
    return F.when(is_signed_integer(text), text.try_cast(type_name))


def lenient_date(text: Column, fmt: str = "yyyyMMdd") -> Column:
    """``text`` parsed as a date in ``fmt``; NULL for impossible or malformed dates.

    For the compact ``yyyyMMdd`` form the text must be exactly eight digits.
    """
    parsed = F.try_to_date(text, fmt)
    if fmt == "yyyyMMdd":
        return F.when(text.rlike(r"^[0-9]{8}\z"), parsed)
    return parsed


def lenient_timestamp(text: Column, fmt: str) -> Column:
    """``text`` parsed as a wall-clock timestamp in the session time zone, or NULL."""
    return F.try_to_timestamp(text, F.lit(fmt))


def not_blank(text: Column) -> Column:
    """True when ``text`` holds at least one character that is not white space."""
    return text.rlike(r"\S")


def clean_key(text: Column) -> Column:
    """Grouping key that ignores case and surrounding white space; NULL stays NULL."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))

"""Column expressions shared by the jobs."""

from fieldbook.functions.fixed_width import Field, parse_fixed_width
from fieldbook.functions.text import (
    clean_key,
    is_signed_integer,
    lenient_date,
    lenient_int,
    lenient_timestamp,
    not_blank,
)

__all__ = [
    "Field",
    "parse_fixed_width",
    "clean_key",
    "is_signed_integer",
    "lenient_date",
    "lenient_int",
    "lenient_timestamp",
    "not_blank",
]

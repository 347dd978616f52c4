"""Scalar column expressions shared by the operators (all JVM-side built-ins)."""

from forumlens.functions.text import ASCII_SPACE, normalize_whitespace, strip_spaces, title_tokens
from forumlens.functions.time import hours_between, utc_date, utc_month, utc_year

__all__ = [
    "ASCII_SPACE", "normalize_whitespace", "strip_spaces", "title_tokens",
    "hours_between", "utc_date", "utc_month", "utc_year",
    
]

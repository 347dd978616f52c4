"""Text clean-up expressions."""

from pyspark.sql import Column, functions as F

# Patterns end in \z: in Java, $ also matches before a final line terminator such as U+2028.
# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = "[ \\t\\n\\r\\f\\x0B]"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse every run of ASCII white space to one space and trim the ends.

    Markup, case and non-ASCII characters are kept; null stays null.
    """
    text = F.col(text) if isinstance(text, str) else text
    collapsed = F.regexp_replace(text, ASCII_SPACE + "+", " ")
    return F.regexp_replace(collapsed, "^ | \\z", "")


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes spaces)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, f"^{ASCII_SPACE}+|{ASCII_SPACE}+\\z", "")


def title_tokens(title: Column | str) -> Column:
    """Lower-cased maximal runs of non-white-space characters of a title."""
    title = F.col(title) if isinstance(title, str) else title
    parts = F.split(F.lower(title), ASCII_SPACE + "+")
    return F.filter(parts, lambda token: token != "")

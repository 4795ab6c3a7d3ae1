"""Text normalisation helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normal_form(col: Column) -> Column:
    """Trimmed and lower-cased, the form used to find spelling variants."""
    return F.lower(strip_ws(col))


def is_blank(col: Column) -> Column:
    """True for a string that is empty after trimming; null stays null."""
    return strip_ws(col) == ""

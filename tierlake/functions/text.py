"""Text rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table loaded by a Bronze CTAS statement: the identifier right after the
# first "bronze.tpch." in the query text.
BRONZE_TABLE_PATTERN = r"bronze\.tpch\.([A-Za-z0-9_]*)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def normalized_upper(c: Column | str) -> Column:
    """Trimmed and upper-cased; NULL stays NULL."""
    return F.upper(strip_blanks(c))


def normalized_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased; NULL stays NULL."""
    return F.lower(strip_blanks(c))


def bronze_table_of(query: Column | str) -> Column:
    """Name of the Bronze table a load statement creates, or '' when it names none."""
    return F.regexp_extract(_c(query), BRONZE_TABLE_PATTERN, 1)

"""Parse and convert dates in the sheet format (``yyyymmdd``) and the raw table format (``YYYY-MM-DD``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codemill.functions.text import matches_fully

# Placeholder for a missing date in the raw tables.
MISSING_DATE_TEXT = "nan--"


def strip_point_zero(cell: Column | str) -> Column:
    """Remove every occurrence of '.0', an artifact of storing integers in floating-point cells."""
    return F.replace(cell, F.lit(".0"), F.lit(""))


def date_cell_text(cell: Column | str) -> Column:
    """Format a date cell as ``YYYY-MM-DD`` without validation: 'TBD' becomes 'TBD--' and null becomes 'nan--'."""
    return F.coalesce(
        _format_iso_date(strip_point_zero(cell)), F.lit(MISSING_DATE_TEXT)
    )


def date_cell_value(cell: Column | str) -> Column:
    """Parse a ``yyyymmdd`` cell as a date, returning null if it is invalid."""
    digits = strip_point_zero(cell)
    return F.when(
        matches_fully(digits, "(?!0000)[0-9]{8}"),
        F.try_to_date(_format_iso_date(digits)),
    )


def real_date(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date, returning null if it is invalid."""
    return F.when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(text)
    )


def is_year(text: Column | str) -> Column:
    """Check whether a year string is exactly four ASCII digits."""
    return matches_fully(text, "[0-9]{4}")


def year_number(year_col: str) -> Column:
    """Cast a year string to an integer, returning null if it is malformed."""
    return F.when(is_year(year_col), F.expr(f"try_cast({year_col} AS int)"))


def year_bounds(date_col: Column | str) -> tuple[Column, Column]:
    """Return January 1 and December 31 of the date's year."""
    return F.trunc(date_col, "year"), F.make_date(
        F.year(date_col), F.lit(12), F.lit(31)
    )


def pair_sort_key(major: Column, minor: Column) -> Column:
    """Pack a pair of years or day numbers into one numeric sort key, with nulls first.

    Spark can use hash aggregation for the max of a number per key, but the max of a struct requires sorting all rows.
    """
    null_sentinel = F.lit(-(2**31) + 1)
    return F.coalesce(major, null_sentinel) * 2**32 + F.coalesce(minor, null_sentinel)


def _format_iso_date(digits: Column) -> Column:
    dash = F.lit("-")
    return F.concat(
        F.substring(digits, 1, 4),
        dash,
        F.substring(digits, 5, 2),
        dash,
        F.substring(digits, 7, 2),
    )

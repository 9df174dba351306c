"""Year filters and audit columns. The as-of date is passed in so that runs are reproducible."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from codemill.functions.dates import is_year

# First month in which next year's codes are published.
ROLLOVER_MONTH = 8

# Lookback period, in years, for publishing surgery center approvals.
RECENT_YEARS = 6

# Prefix for the username in a published row's ``user_id`` audit column.
USER_STAMP_PREFIX = "new data process from CMS-site by "


def effective_year(as_of: date) -> int:
    return as_of.year + (as_of.month >= ROLLOVER_MONTH)


def in_effective_year(year_col: str, as_of: date) -> Column:
    """Check whether the year equals the effective year. Compares strings to allow predicate pushdown."""
    return F.col(year_col) == f"{effective_year(as_of):04d}"


def in_recent_years(year_col: str, as_of: date) -> Column:
    """Check whether the year is at most ``RECENT_YEARS`` before ``as_of``. Future years also match."""
    return in_years(year_col, as_of.year - RECENT_YEARS, 9999)


def in_years(year_col: str, first_year: int, last_year: int) -> Column:
    """Check whether the year is well formed and in range. The range is pushed down as a string comparison."""
    return F.col(year_col).between(f"{first_year:04d}", f"{last_year:04d}") & is_year(
        year_col
    )


def audit_columns(as_of: date, user: str | None) -> dict[str, Column]:
    """Return the columns that record when and by whom a row was published. Uses the session user if none is given."""
    username = F.current_user() if user is None else F.lit(user)
    return {
        "last_edit_date": F.lit(as_of),
        "user_id": F.concat(F.lit(USER_STAMP_PREFIX), username),
    }


def run_day(as_of: date | None) -> Column:
    """Return the feed run date for a sheet row: ``as_of`` if given, otherwise the date its workbook was received."""
    return F.col("received_at").cast("date") if as_of is None else F.lit(as_of)

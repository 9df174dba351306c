"""Normalize and validate procedure codes and their flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codemill.functions.text import ascii_upper, matches_fully, trim_white_space

CODE_LENGTH = 5

# Placeholder for a missing code in the raw tables.
MISSING_TEXT = "nan"

# Quarterly flag value for codes approved for surgery centers.
APPROVED_FLAG = "YY"


def fill_missing_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(MISSING_TEXT))


def pad_code(code: Column | str) -> Column:
    """Restore leading zeros that spreadsheets strip from numeric codes. Only codes of length 3 or 4 are padded."""
    length = F.length(code)
    return F.lpad(
        code, F.when(length.between(3, 4), CODE_LENGTH).otherwise(length), F.lit("0")
    )


def normalize_code(code: Column | str) -> Column:
    """Trim whitespace and trailing footnote markers, convert to uppercase and restore leading zeros."""
    return pad_code(ascii_upper(F.rtrim(trim_white_space(code), F.lit("*"))))


def has_code_length(code: Column | str) -> Column:
    return F.length(code) == CODE_LENGTH


def is_procedure_code(code: Column | str) -> Column:
    return matches_fully(code, "[A-Z0-9]{5}")


def is_code_or_modifier(code: Column | str) -> Column:
    return matches_fully(code, "[A-Z0-9]{5}|[A-Z0-9]{2}")


def looks_like_code(cell: Column | str) -> Column:
    """Check for 3 to 5 alphanumeric characters with at least one digit, plus an optional footnote marker."""
    return matches_fully(
        trim_white_space(cell), r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]{3,5}\*?"
    )


def group_flag(asc_grp: str) -> Column:
    """Map the quarterly approval flag to its published value: 'Y' or null."""
    return F.when(F.col(asc_grp) == APPROVED_FLAG, "Y")

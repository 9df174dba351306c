"""Locale-independent text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def ascii_upper(text: Column | str) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_phrase(text: Column | str) -> Column:
    """Check whether the text contains two ASCII letters separated by one or more spaces."""
    return F.rlike(text, F.lit("[A-Za-z] +[A-Za-z]"))


def word_set(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and sorted."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0))
    )


def fingerprint(array_col: str) -> Column:
    """Compute a 128-bit hash of a string array. Spark's hash skips nulls, so the null mask is hashed too."""
    null_mask = f"transform({array_col}, text -> text IS NULL)"
    return F.expr(
        f"struct(xxhash64(1, {array_col}, {null_mask}) AS high, xxhash64(2, {array_col}, {null_mask}) AS low)"
    )

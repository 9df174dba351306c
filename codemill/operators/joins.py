"""Skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
A side that was just grouped by the join key skips that shuffle, leaving the hot key in a single task.
These joins use null-safe equality (``<=>``), which hashes differently from a grouping, so both sides are
shuffled and AQE can split the partition. None forces a broadcast: Spark chooses one if a side is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Enrich ``left`` with the non-key columns of ``right``, a lookup table with one or a few rows per key."""
    aliases = {key: f"_fact_{key}" for key in keys}
    right = (
        right if nulls_match else right.filter(all_not_null(keys))
    ).withColumnsRenamed(aliases)
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right, F.expr(join_condition), how).drop(*aliases.values())


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key has no match in ``right``.

    Unlike a native anti join, this is not pushed below the projections and aggregations that make ``left`` small.
    """
    return (
        flag_matches(left, right, keys, "_found", nulls_match)
        .filter("NOT _found")
        .drop("_found")
    )


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key has a match in ``right``."""
    right_keys = right.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(left, right_keys, keys, "left", nulls_match).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, num_salts: int = 1024
) -> DataFrame:
    """Left join with salting, for many-to-many keys whose output is much larger than the input.

    Left rows are spread across salts. Each right row is replicated only to the salts its key uses,
    so the number of replicas never exceeds the number of output rows.
    """
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), F.lit(num_salts))
    )
    # Filter null keys on the right side only, so both uses of the left side can share one computation.
    used_salts = salted.select(key, "_salt").distinct()
    replicated = lookup(
        right.filter(all_not_null([key])), used_salts, [key], "inner", nulls_match=True
    )
    return lookup(salted, replicated, [key, "_salt"]).drop("_salt")


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate requiring all columns to be non-null, in a form that supports predicate pushdown."""
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)

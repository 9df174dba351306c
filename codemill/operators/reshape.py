"""Helpers to union, unpivot and aggregate DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def convert_columns(
    df: DataFrame, columns: Iterable[str], convert: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of ``convert``."""
    return df.withColumns({column: convert(column) for column in columns})


def count_duplicates(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``value``, including nulls, for all columns in one pass."""
    return count_duplicates(
        df.unpivot(list(by), list(columns), "column_name", "value"), "row_count"
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of the ``order_by`` columns for each key, with nulls sorting lowest.

    Using an aggregate means that each task shuffles at most one row per key.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )

"""Operators for tracking history across periods such as load dates, data drops and years.

Inputs have one row per key and period. Window and broadcast sizes are therefore bounded by the number
of periods rather than the row count, regardless of key skew in the raw tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codemill.operators.reshape import union_by_name


def build_calendar(rows: DataFrame, period: str) -> DataFrame:
    """Return the distinct periods in ``rows`` with ``period_no``, ``previous_period`` and ``next_period``."""
    periods = rows.agg(F.sort_array(F.collect_set(period)).alias("periods"))
    calendar_expr = f"""inline(transform(periods, (this, i) -> struct(
        this AS `{period}`, i AS period_no,
        get(periods, i - 1) AS previous_period, get(periods, i + 1) AS next_period)))"""
    return F.broadcast(periods.selectExpr(calendar_expr))


def compare_with_previous_period(
    rows: DataFrame, calendar: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Pair each key's ``new`` value in a period with its ``old`` value in ``previous_period``.

    Returns a row whenever the key occurs in either period, with null for the missing side.
    The first calendar period produces no rows.
    """
    old_and_new_expr = f"""inline(array(
        struct(`{period}`, previous_period, NULL AS old, `{value}` AS new),
        struct(next_period AS `{period}`, `{period}` AS previous_period, `{value}` AS old, NULL AS new)))"""
    return (
        rows.join(calendar, period)
        .select(*keys, F.expr(old_and_new_expr))
        .dropna(subset=[period, "previous_period"])
        .groupBy(*keys, period, "previous_period")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )


def find_consecutive_runs(
    rows: DataFrame, calendar: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Return one row per key and maximal run of consecutive periods (gaps and islands).

    Each run has ``first_period``, ``period_count`` and ``following_period`` (null at the end of the calendar).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("period_no"))
    return (
        rows.join(calendar, period)
        .withColumn("_run", F.col("period_no") - row_number)
        .groupBy(*keys, "_run")
        .agg(
            F.min(period).alias("first_period"),
            F.count("*").alias("period_count"),
            F.max_by("next_period", "period_no").alias("following_period"),
        )
        .drop("_run")
    )


def merge_spans(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge overlapping or adjacent date ranges for each key, recording the number merged in ``span_count``.

    Bounds are inclusive and a null end is open-ended. Start dates must be unique within a key.
    """
    window = Window.partitionBy(key).orderBy(start)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_contiguous = F.bool_or(F.isnull(end)).over(preceding) | (
        F.datediff(start, F.max(end).over(preceding)) <= 1
    )
    return (
        spans.withColumn("_starts", F.when(is_contiguous, 0).otherwise(1))
        .withColumn("_period", F.sum("_starts").over(window))
        .groupBy(key, "_period")
        .agg(
            F.min(start).alias(start),
            F.when(F.every(F.isnotnull(end)), F.max(end)).alias(end),
            F.count("*").alias("span_count"),
        )
        .drop("_period")
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` on or before ``date_col``.

    Both sides are unioned into one timeline, which avoids pairing each row with every version of its key.
    """
    version_cols = [column for column in versions.columns if column != key]
    timeline = union_by_name(
        [
            versions.select(
                key,
                F.col(valid_from).alias(date_col),
                F.struct(*version_cols).alias("_version"),
            ),
            rows,
        ]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(window)
        )
        .filter("_version IS NULL")
        .select(*rows.columns, "_in_force.*")
    )

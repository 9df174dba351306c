"""Exact value counts and column profiles, all derived from pre-aggregated counts per distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import MISSING_TEXT
from codemill.functions.dates import MISSING_DATE_TEXT, date_cell_text, real_date
from codemill.functions.text import matches_fully
from codemill.operators.periods import compare_with_previous_period, build_calendar
from codemill.operators.ranking import SortKey, number_rows
from codemill.operators.reshape import count_values, union_by_name
from codemill.operators.sheets import (
    count_distinct_rows,
    drop_blank_rows,
    read_quarterly,
)
from codemill.plans.raw_views import with_load_year
from codemill.session import checkpoint
from codemill.sources.tables import ANWEB_SHEET_ROWS, RAW_ANWEB_CODES

CODED_COLUMNS = ("price1", "mult_pi", "cov", "asc_grp", "betos", "tos1", "action_cd")
COUNTED_COLUMNS = (*CODED_COLUMNS, "add_dt", "act_eff_dt", "term_dt")

PLACEHOLDERS = ("", MISSING_TEXT, MISSING_DATE_TEXT)

_MOST_FREQUENT_FIRST = SortKey("row_count", descending=True)


def profile_sheet_dates(anweb_rows: DataFrame, field: str) -> DataFrame:
    """Count quarterly sheet rows per value of a date field, in the feed's output format, and rank by frequency."""
    dates = drop_blank_rows(read_quarterly(anweb_rows, [field]).data_rows).withColumn(
        field, date_cell_text(field)
    )
    return number_rows(
        count_distinct_rows(dates, [field]),
        [],
        [_MOST_FREQUENT_FIRST, SortKey(field)],
        "position",
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, share and frequency rank of each non-null value in each column."""
    counts = count_values(df, columns).filter("value IS NOT NULL")
    ranked = number_rows(
        counts, ["column_name"], [_MOST_FREQUENT_FIRST, SortKey("value")], "position"
    )
    column_totals = ranked.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    return ranked.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name", "value", "row_count", "row_count / total AS share", "position"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, placeholder and distinct counts, length range and value formats.

    Most cells are null, so nulls are left out of the grouping and computed as total minus non-null rows.
    """
    column_totals = df.agg(F.count("*").alias("all_rows")).withColumn(
        "column_name", F.explode(F.lit(df.columns))
    )
    counts = union_by_name(
        [count_values(df, df.columns).filter("value IS NOT NULL"), column_totals]
    )
    is_placeholder = F.col("value").isin(*PLACEHOLDERS)
    value = F.when(~is_placeholder, F.col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    return counts.groupBy("column_name").agg(
        (F.max("all_rows") - count_rows_where(F.isnotnull("value"))).alias(
            "null_count"
        ),
        count_rows_where(is_placeholder).alias("placeholder_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        count_rows_where(matches_fully("value", "[0-9]+")).alias("digit_count"),
        count_rows_where(F.isnotnull(real_date("value"))).alias("date_count"),
    )


def measure_drift(raw_anweb: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the total variation distance between each column's distributions in consecutive load years."""
    counts = checkpoint(
        count_values(with_load_year(raw_anweb, *columns), columns, by=["load_year"])
    )
    year_totals = counts.groupBy("load_year").agg(
        (F.sum("row_count") / len(columns)).alias("year_rows")
    )
    shares = counts.join(F.broadcast(year_totals), "load_year").withColumn(
        "share", F.expr("row_count / year_rows")
    )
    return (
        compare_with_previous_period(
            shares,
            build_calendar(counts, "load_year"),
            ["column_name", "value"],
            "load_year",
            "share",
        )
        .groupBy(
            "column_name", "load_year", F.col("previous_period").alias("previous_year")
        )
        .agg(
            F.expr("sum(abs(coalesce(new, 0) - coalesce(old, 0))) / 2 AS distance"),
            F.expr("count_if(old IS NULL) AS new_values"),
            F.expr("count_if(new IS NULL) AS gone_values"),
        )
    )


def term_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarterly sheet rows per termination date as a sanity check on a release."""
    return profile_sheet_dates(ANWEB_SHEET_ROWS.load(spark, data_dir), "term_dt")


def column_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = COUNTED_COLUMNS
) -> DataFrame:
    """Return value counts for the categorical and date columns of the raw quarterly table."""
    return rank_values(RAW_ANWEB_CODES.load(spark, data_dir), columns)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 47 columns of the raw quarterly table to help infer their data types."""
    return profile_columns(RAW_ANWEB_CODES.load(spark, data_dir))


def value_drift_by_year(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Measure year-over-year drift in each categorical column. A spike suggests a faulty release."""
    return measure_drift(RAW_ANWEB_CODES.load(spark, data_dir), columns)

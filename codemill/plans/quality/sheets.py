"""Validate landed sheets to catch silent errors caused by reading columns by position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import date_cell_value
from codemill.layouts import (
    ADDENDA,
    ADDENDUM_FIELDS,
    DATE_FIELDS,
    DATE_LABELS,
    QUARTERLY,
    QUARTERLY_FIELDS,
    SheetLayout,
)
from codemill.operators.reshape import count_values, union_with_label
from codemill.operators.sheets import (
    IS_HEADER,
    ROW_KEY,
    SHEET_COLUMNS,
    TAB_KEY,
    addendum_fields,
    by_layout,
    coded_drop_rows,
    count_distinct_rows,
    deduplicate_sheet_rows,
    quarterly_fields,
    read_addenda,
    read_quarterly,
)
from codemill.sources.tables import ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS


def find_headers(
    df: DataFrame, sheet_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the header's ``expected_row`` and ``found_row`` for each sheet.

    If the header is not in the expected row, ``found_row`` falls back to the first row with header labels.
    """
    found_row_expr = f"coalesce(min(IF({IS_HEADER}, row_no, NULL)), min(IF(labelled, row_no, NULL))) AS found_row"
    return df.groupBy(*sheet_key).agg(
        F.expr("min(header_row) AS expected_row"), F.expr(found_row_expr), *extra_aggs
    )


def check_headers(anweb_rows: DataFrame, asc_rows: DataFrame) -> DataFrame:
    """Return the header position and validation status of each sheet that a feed reads."""
    date_labels_match = F.array(*DATE_LABELS) == F.lit(list(DATE_LABELS.values()))
    is_renamed = F.bool_or(F.expr(IS_HEADER) & ~date_labels_match).alias("renamed")
    headers_by_feed = {
        "anweb": find_headers(
            quarterly_fields(anweb_rows, DATE_FIELDS), TAB_KEY, is_renamed
        ),
        "asc": find_headers(addendum_fields(asc_rows), SHEET_COLUMNS),
    }
    status_expr = """CASE
        WHEN found_row IS NULL THEN 'no_header'
        WHEN found_row <> expected_row THEN 'shifted'
        WHEN renamed THEN 'renamed'
        ELSE 'ok'
    END AS status"""
    return union_with_label("feed", headers_by_feed).selectExpr(
        "feed", *SHEET_COLUMNS, "expected_row", "found_row", status_expr
    )


def audit_date_cells(anweb_rows: DataFrame) -> DataFrame:
    """Count missing, valid and invalid cells per drop and date column, and report the range of valid dates."""
    cells = deduplicate_sheet_rows(
        coded_drop_rows(anweb_rows, DATE_FIELDS), "drop_month", *DATE_FIELDS
    )
    return (
        count_values(cells, DATE_FIELDS, by=["drop_month"])
        .withColumn("day", date_cell_value("value"))
        .groupBy("drop_month", "column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, row_count, 0)) AS missing_count"),
            F.expr("sum(IF(day IS NOT NULL, row_count, 0)) AS valid_count"),
            F.expr(
                "sum(IF(value IS NOT NULL AND day IS NULL, row_count, 0)) AS invalid_count"
            ),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )


def count_missing_tokens(
    anweb_rows: DataFrame, asc_rows: DataFrame, caps: DataFrame
) -> DataFrame:
    """Count non-empty data cells that are parsed as null, by feed, column and token."""

    def extract_missing_tokens(layout: SheetLayout, fields: Sequence[str]) -> Column:
        field_positions = ", ".join(
            f"'{field}', {layout.positions[field]}" for field in fields
        )
        cells = F.expr(
            f"transform_values(map({field_positions}), (field, position) -> get(cells, position))"
        )
        return F.map_filter(
            cells,
            lambda field, cell: cell.isin([token for token in layout.missing if token]),
        )

    feeds = {
        "anweb": (
            read_quarterly(anweb_rows, []),
            extract_missing_tokens(QUARTERLY, QUARTERLY_FIELDS),
        ),
        "asc": (
            read_addenda(asc_rows, caps),
            by_layout(
                ADDENDA, lambda layout: extract_missing_tokens(layout, ADDENDUM_FIELDS)
            ),
        ),
    }
    tokens_by_feed = {
        feed: sheets.data_rows.select(
            *ROW_KEY, F.explode(cells).alias("column_name", "token")
        )
        for feed, (sheets, cells) in feeds.items()
    }
    return count_distinct_rows(
        union_with_label("feed", tokens_by_feed), ["feed", "column_name", "token"]
    )


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sheet's header has the position and labels that the feeds expect."""
    return check_headers(
        ANWEB_SHEET_ROWS.load(spark, data_dir), ASC_SHEET_ROWS.load(spark, data_dir)
    )


def date_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five date columns of each quarterly drop, which the feed converts without validation."""
    return audit_date_cells(ANWEB_SHEET_ROWS.load(spark, data_dir))


def missing_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that the feeds treat as missing, to reveal lost data such as a real zero or the string 'NA'."""
    inputs = (
        table.load(spark, data_dir)
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS)
    )
    return count_missing_tokens(*inputs)

"""Audit and infer row caps, the per-sheet row limits that exclude footnotes from the addenda."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import looks_like_code
from codemill.operators.joins import lookup
from codemill.operators.sheets import (
    IS_HEADER,
    SHEET_COLUMNS,
    WITHIN_CAP,
    addendum_fields,
    count_distinct_rows,
    with_row_caps,
)
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import ASC_SHEET_ROWS, SHEET_CAPS


def count_rows_by_outcome(asc_rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Count each addendum sheet's rows by their outcome in the monthly feed.

    Rows are first classified as if every sheet had a header. If the header is missing, all rows below
    its expected position count as refused.
    """
    outcome_expr = f"""CASE
        WHEN {IS_HEADER} THEN 'header'
        WHEN row_no <= header_row THEN 'preamble'
        WHEN NOT {WITHIN_CAP} THEN 'over_cap'
        WHEN hcpcs_code IS NULL AND hcpcs_description IS NULL THEN 'blank'
        ELSE 'kept'
    END"""
    data_outcomes = ("over_cap", "blank", "kept")
    df = with_row_caps(addendum_fields(asc_rows), caps).withColumn(
        "fate", F.expr(outcome_expr)
    )
    sheet_counts = (
        count_distinct_rows(df, [*SHEET_COLUMNS, "addendum", "fate"])
        .groupBy(*SHEET_COLUMNS, "addendum")
        .agg(
            F.expr("bool_or(fate = 'header') AS headed"),
            F.expr("sum(row_count) AS total_rows"),
            F.expr(
                "sum(IF(fate IN ('header', 'preamble'), row_count, 0)) AS preamble_rows"
            ),
            *(
                F.expr(f"sum(IF(fate = '{name}', row_count, 0)) AS {name}")
                for name in data_outcomes
            ),
        )
    )
    return sheet_counts.selectExpr(
        *SHEET_COLUMNS,
        "addendum",
        "total_rows",
        "preamble_rows",
        "IF(headed, 0, total_rows - preamble_rows) AS refused_rows",
        *(f"IF(headed, {name}, 0) AS {name}_rows" for name in data_outcomes),
    )


def infer_row_caps(asc_rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Infer each readable addendum's row cap from the position of its last code.

    Also count the rows that the manual cap wrongly excludes or includes. Nearly all rows are code rows
    within the cap; only the last of these is needed, so they are aggregated before the shuffle.
    """
    df = with_row_caps(
        addendum_fields(asc_rows).filter(
            "row_no >= header_row AND hcpcs_code IS NOT NULL"
        ),
        caps,
    )
    row_offsets = (
        df.withColumn("is_code", looks_like_code("hcpcs_code"))
        .groupBy(
            *SHEET_COLUMNS,
            "row_cap",
            "labelled",
            "is_code",
            F.expr(f"IF(is_code AND {WITHIN_CAP}, NULL, row_no) AS odd"),
        )
        .agg(F.expr("max(row_no - header_row) AS depth"))
    )
    inferred_caps = row_offsets.groupBy(*SHEET_COLUMNS).agg(
        F.expr("bool_or(labelled AND depth = 0) AS headed"),
        F.expr("max(IF(is_code, depth, 0)) AS inferred_cap"),
    )
    return (
        lookup(
            row_offsets,
            inferred_caps.filter("headed"),
            SHEET_COLUMNS,
            "inner",
            nulls_match=True,
        )
        .groupBy(*SHEET_COLUMNS, "row_cap", "inferred_cap")
        .agg(
            F.expr("count_if(is_code AND depth > row_cap) AS lost_rows"),
            F.expr(
                "count_if(depth > inferred_cap AND (row_cap IS NULL OR depth <= row_cap)) AS leaked_rows"
            ),
        )
    )


def complete_row_caps(
    spark: SparkSession, sheet_rows: str, caps: str, output: str
) -> VersionedTable:
    """Backfill the caps table with an inferred cap for each uncapped addendum, preserving manual caps."""

    def append_inferred_caps(draft: Draft) -> None:
        uncapped = infer_row_caps(
            ASC_SHEET_ROWS.read(spark, sheet_rows), draft.read()
        ).filter("row_cap IS NULL")
        draft.append(
            ROWS,
            uncapped.groupBy("path", "sheet").agg(
                F.max("inferred_cap").alias("row_cap")
            ),
        )

    table = SHEET_CAPS.continued(spark, caps, f"{output}/{SHEET_CAPS.name}")
    return table.commit(
        Run.over(spark, "inference", [sheet_rows]), append_inferred_caps
    )


def asc_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each addendum's row count by outcome: preamble, refused, over the cap, blank or kept."""
    return count_rows_by_outcome(
        ASC_SHEET_ROWS.load(spark, data_dir), SHEET_CAPS.load(spark, data_dir)
    )


def row_cap_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each addendum's inferred row cap with its manually configured cap."""
    return infer_row_caps(
        ASC_SHEET_ROWS.load(spark, data_dir), SHEET_CAPS.load(spark, data_dir)
    )

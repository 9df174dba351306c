"""Validated feeds: enforce column types and five-character codes, and quarantine invalid rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import has_code_length, pad_code
from codemill.functions.dates import date_cell_value
from codemill.functions.stamps import run_day
from codemill.functions.text import trim_white_space
from codemill.layouts import DATE_FIELDS, QUARTERLY_FIELDS
from codemill.operators.reshape import (
    convert_columns,
    count_duplicates,
    union_by_name,
    union_with_label,
)
from codemill.operators.sheets import (
    drop_blank_rows,
    deduplicate_sheet_rows,
    quarterly_fields,
    read_addenda,
    read_quarterly,
)
from codemill.plans.feeds.output import QUARANTINE
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    RAW_ANWEB_CODES,
    SHEET_CAPS,
    YEAR_STAMP,
)


def split_typed_codes(
    sheet_rows: DataFrame, as_of: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split quarterly rows into distinct, typed valid rows and invalid rows with position, ``reason`` and cells."""
    code = trim_white_space("hcpcs_code")
    violations = {
        "code is not five characters": ~has_code_length(code).eqNullSafe(True),
        **{
            f"{field} is not a date": F.isnotnull(field)
            & F.isnull(date_cell_value(field))
            for field in DATE_FIELDS
        },
    }
    reason = F.concat_ws(
        "; ", *(F.when(condition, message) for message, condition in violations.items())
    )
    checked = read_quarterly(
        sheet_rows, ["hcpcs_code", *DATE_FIELDS]
    ).data_rows.withColumn("reason", reason)
    checked = drop_blank_rows(checked).select(*sheet_rows.columns, "reason")
    valid_rows = quarterly_fields(checked.filter("reason = ''"), QUARTERLY_FIELDS)
    typed_rows = convert_columns(valid_rows, DATE_FIELDS, date_cell_value).withColumns(
        {"hcpcs_code": code, YEAR_STAMP: F.year(run_day(as_of))}
    )
    invalid_rows = deduplicate_sheet_rows(
        checked.filter("reason <> ''"), "reason", "cells"
    )
    return typed_rows.select(*RAW_ANWEB_CODES.columns).distinct(), invalid_rows


def run_typed_anweb_feed(
    spark: SparkSession, sheet_rows: str, output: str, as_of: date | None = None
) -> VersionedTable:
    """Write the quarterly code table with typed dates and SQL nulls; invalid rows go to the ``quarantine`` part."""

    def write(draft: Draft) -> None:
        valid_rows, invalid_rows = split_typed_codes(
            ANWEB_SHEET_ROWS.read(spark, sheet_rows), as_of
        )
        draft.replace_all({ROWS: valid_rows, QUARANTINE: invalid_rows})

    run = Run.over(spark, "feed", [sheet_rows], as_of)
    return VersionedTable(spark, f"{output}/typed_anweb_codes").commit(run, write)


def extract_coded_rows(
    anweb_rows: DataFrame, asc_rows: DataFrame, caps: DataFrame
) -> DataFrame:
    """Return both feeds' deduplicated data rows with a non-null code, normalizing the code by its feed's rules."""
    feeds = {
        "anweb": (
            read_quarterly(anweb_rows, ["hcpcs_code"]).data_rows,
            F.col("hcpcs_code"),
        ),
        "asc": (read_addenda(asc_rows, caps).data_rows, pad_code("hcpcs_code")),
    }
    rows_by_feed = {
        feed: deduplicate_sheet_rows(
            rows.filter("hcpcs_code IS NOT NULL"),
            "sheet",
            "cells",
            "received_at",
            trim_white_space(code).alias("hcpcs_code"),
        )
        for feed, (rows, code) in feeds.items()
    }
    return union_with_label("feed", rows_by_feed)


def enforce_code_length(
    spark: SparkSession, anweb_rows: str, asc_rows: str, caps: str, output: str
) -> VersionedTable:
    """Write sheet rows with a five-character code; other code lengths go to the ``quarantine`` part."""

    def write(draft: Draft) -> None:
        rows = extract_coded_rows(
            ANWEB_SHEET_ROWS.read(spark, anweb_rows),
            ASC_SHEET_ROWS.read(spark, asc_rows),
            SHEET_CAPS.read(spark, caps),
        )
        is_valid = has_code_length("hcpcs_code")
        draft.replace_all(
            {ROWS: rows.filter(is_valid), QUARANTINE: rows.filter(~is_valid)}
        )

    run = Run.over(spark, "code length", [anweb_rows, asc_rows, caps])
    return VersionedTable(spark, f"{output}/five_character_rows").commit(run, write)


def typed_anweb_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly code table with typed dates, SQL nulls and only five-character codes."""
    sheet_rows = ANWEB_SHEET_ROWS.locate(spark, data_dir)
    return run_typed_anweb_feed(
        spark, sheet_rows, create_scratch_dir(spark, "typed-feed")
    ).read()


def five_character_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code length, a five-character validity flag and the sheet row count per feed and code."""
    inputs = (
        table.locate(spark, data_dir)
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS)
    )
    table = enforce_code_length(
        spark, *inputs, create_scratch_dir(spark, "code-length")
    )
    codes = union_by_name(
        table.read(part).select("feed", "hcpcs_code") for part in (ROWS, QUARANTINE)
    )
    return count_duplicates(codes, "row_count").select(
        "feed",
        "hcpcs_code",
        F.length("hcpcs_code").alias("code_length"),
        has_code_length("hcpcs_code").alias("is_valid"),
        "row_count",
    )

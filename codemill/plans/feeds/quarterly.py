"""Quarterly feed: build the 47-column code table from the first sheet of each workbook."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import fill_missing_text
from codemill.functions.dates import date_cell_text
from codemill.functions.drops import in_feed
from codemill.functions.stamps import run_day
from codemill.functions.text import trim_white_space
from codemill.layouts import DATE_FIELDS
from codemill.operators.reshape import convert_columns
from codemill.operators.sheets import drop_blank_rows, read_quarterly
from codemill.plans.feeds.output import QUARANTINE, SKIPPED, write_feed
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import Draft, Run, VersionedTable
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    RAW_ANWEB_CODES,
    WORKBOOK_FILES,
    YEAR_STAMP,
)
from codemill.sources.workbooks import decode_workbooks, read_workbook_files

OUTPUT_NAME = "anweb_codes"


def build_anweb_codes(
    data_rows: DataFrame, as_of: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Convert quarterly rows to the raw table's schema, deduplicating within the optional ``by`` sheet columns.

    Rows are not validated: codes of any length are kept, and dates are converted to strings unchecked.
    The load year comes from ``as_of``, which defaults to each workbook's arrival date.
    """
    rows = convert_columns(
        drop_blank_rows(data_rows), DATE_FIELDS, date_cell_text
    ).withColumns(
        {
            "hcpcs_code": fill_missing_text(trim_white_space("hcpcs_code")),
            YEAR_STAMP: F.year(run_day(as_of)).cast("string"),
        }
    )
    return rows.select(*by, *RAW_ANWEB_CODES.columns).distinct()


def run_anweb_feed(
    spark: SparkSession, sheet_rows: str, output: str, as_of: date | None = None
) -> VersionedTable:
    """Build the 47-column code table from all landed quarterly drops and write it as Parquet and CSV.

    The ``skipped`` part lists the workbooks that were skipped because of an invalid header.
    """

    def write(draft: Draft) -> None:
        sheets = read_quarterly(ANWEB_SHEET_ROWS.read(spark, sheet_rows))
        write_feed(
            draft, build_anweb_codes(sheets.data_rows, as_of), {SKIPPED: sheets.skipped}
        )

    run = Run.over(spark, "feed", [sheet_rows], as_of)
    return VersionedTable(spark, f"{output}/{OUTPUT_NAME}").commit(run, write)


def run_anweb_feed_from_files(
    spark: SparkSession,
    files: str,
    output: str,
    as_of: date | None = None,
    xlsx_folder: bool = False,
) -> VersionedTable:
    """Run the quarterly feed directly from workbooks, given as a table of files or a folder of xlsx files.

    Unreadable files go to the ``quarantine`` part, each with a reason, and do not fail the run.
    """

    def write(draft: Draft) -> None:
        workbooks = decode_workbooks(
            read_workbook_files(spark, files, xlsx_folder).filter(in_feed("anweb"))
        )
        sheets = read_quarterly(workbooks.rows)
        reports = {SKIPPED: sheets.skipped, QUARANTINE: workbooks.unreadable}
        write_feed(draft, build_anweb_codes(sheets.data_rows, as_of), reports)

    run = Run.over(spark, "feed", [files], as_of)
    return VersionedTable(spark, f"{output}/{OUTPUT_NAME}").commit(run, write)


def anweb_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 47-column code table built from all landed quarterly drops."""
    sheet_rows = ANWEB_SHEET_ROWS.locate(spark, data_dir)
    return run_anweb_feed(
        spark, sheet_rows, create_scratch_dir(spark, "anweb-feed")
    ).read()


def anweb_feed_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 47-column code table built from all downloaded quarterly workbooks."""
    files = WORKBOOK_FILES.locate(spark, data_dir)
    return run_anweb_feed_from_files(
        spark, files, create_scratch_dir(spark, "anweb-feed")
    ).read()

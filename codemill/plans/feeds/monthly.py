"""Monthly feed: build the ambulatory surgery center (ASC) code table from the three addenda of each workbook."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import fill_missing_text, pad_code
from codemill.functions.dates import year_bounds
from codemill.functions.drops import in_feed
from codemill.functions.stamps import run_day
from codemill.layouts import ADDENDUM_FIELDS, EXCLUSION_ADDENDUM
from codemill.operators.sheets import read_addenda
from codemill.plans.feeds.output import QUARANTINE, SKIPPED, write_feed
from codemill.plans.raw_views import EXCLUDED, PAYABLE
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import Draft, Run, VersionedTable
from codemill.sources.tables import ASC_SHEET_ROWS, SHEET_CAPS, WORKBOOK_FILES
from codemill.sources.workbooks import decode_workbooks, read_workbook_files

OUTPUT_NAME = "asc_codes"

# Values of the user_id audit column for payable and excluded rows.
PAYABLE_LABEL = "Raw asc data from CMS"
EXCLUDED_LABEL = "Raw asc data excluded for 2020 payment from CMS"


def build_asc_codes(
    data_rows: DataFrame, as_of: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Convert addendum rows to the raw table's schema, deduplicating within the optional ``by`` sheet columns.

    Audit dates use ``as_of``, which defaults to each workbook's arrival date. The audit columns are
    derived from four narrow columns, so they are added after the shuffle.
    """
    listings = data_rows.dropna("all", subset=ADDENDUM_FIELDS).select(
        *by,
        pad_code(fill_missing_text("hcpcs_code")).alias("hcpcs_code"),
        "hcpcs_description",
        (F.col("addendum") == EXCLUSION_ADDENDUM).alias("excluded"),
        run_day(as_of).alias("run_day"),
    )
    is_excluded = F.col("excluded")
    run_date = F.col("run_day")
    year_start, year_end = year_bounds(run_date)
    return listings.distinct().select(
        *by,
        *ADDENDUM_FIELDS,
        F.when(is_excluded, EXCLUDED).otherwise(PAYABLE).alias("hcpcs_asc_excluded"),
        F.when(is_excluded, run_date).alias("hcpcs_asc_excluded_dt"),
        F.lit("Y").alias("hcpcs_group"),
        year_start.alias("hcpcs_group_begin_dt"),
        year_end.alias("hcpcs_group_end_dt"),
        run_date.alias("added_to_file_date"),
        run_date.alias("last_edit_date"),
        F.when(is_excluded, EXCLUDED_LABEL).otherwise(PAYABLE_LABEL).alias("user_id"),
    )


def run_asc_feed(
    spark: SparkSession,
    sheet_rows: str,
    caps: str,
    output: str,
    as_of: date | None = None,
) -> VersionedTable:
    """Build the ASC code table from all landed monthly drops and write it as Parquet and CSV.

    The ``skipped`` part lists the addenda that were skipped because of an invalid header.
    """

    def write(draft: Draft) -> None:
        sheets = read_addenda(
            ASC_SHEET_ROWS.read(spark, sheet_rows), SHEET_CAPS.read(spark, caps)
        )
        write_feed(
            draft, build_asc_codes(sheets.data_rows, as_of), {SKIPPED: sheets.skipped}
        )

    run = Run.over(spark, "feed", [sheet_rows, caps], as_of)
    return VersionedTable(spark, f"{output}/{OUTPUT_NAME}").commit(run, write)


def run_asc_feed_from_files(
    spark: SparkSession,
    files: str,
    caps: str,
    output: str,
    as_of: date | None = None,
    xlsx_folder: bool = False,
) -> VersionedTable:
    """Run the monthly feed directly from workbooks, given as a table of files or a folder of xlsx files.

    Unreadable files go to the ``quarantine`` part, each with a reason, and do not fail the run.
    """

    def write(draft: Draft) -> None:
        workbooks = decode_workbooks(
            read_workbook_files(spark, files, xlsx_folder).filter(in_feed("asc"))
        )
        sheets = read_addenda(workbooks.rows, SHEET_CAPS.read(spark, caps))
        reports = {SKIPPED: sheets.skipped, QUARANTINE: workbooks.unreadable}
        write_feed(draft, build_asc_codes(sheets.data_rows, as_of), reports)

    run = Run.over(spark, "feed", [files, caps], as_of)
    return VersionedTable(spark, f"{output}/{OUTPUT_NAME}").commit(run, write)


def asc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASC code table built from all landed monthly drops."""
    sheet_rows = ASC_SHEET_ROWS.locate(spark, data_dir)
    caps = SHEET_CAPS.locate(spark, data_dir)
    return run_asc_feed(
        spark, sheet_rows, caps, create_scratch_dir(spark, "asc-feed")
    ).read()


def asc_feed_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASC code table built from all downloaded monthly workbooks."""
    files = WORKBOOK_FILES.locate(spark, data_dir)
    caps = SHEET_CAPS.locate(spark, data_dir)
    return run_asc_feed_from_files(
        spark, files, caps, create_scratch_dir(spark, "asc-feed")
    ).read()

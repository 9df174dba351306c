"""Landing layer: decode downloaded workbooks once into sheet rows with their positions, for all downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from codemill.functions.drops import (
    DROP_COLUMNS,
    drop_month,
    drop_year_and_month,
    in_feed,
)
from codemill.layouts import ADDENDA, QUARTERLY
from codemill.operators.joins import anti_join
from codemill.operators.sheets import ROW_KEY
from codemill.operators.workbooks import Workbooks
from codemill.plans.feeds.output import LEDGER, QUARANTINE
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, FileLayout, Run, VersionedTable
from codemill.sources.tables import WORKBOOK_FILES
from codemill.sources.workbooks import decode_workbooks, read_workbook_files

# Sort the top rows of every sheet to the start of each file so that header validation can skip nearly all pages.
_LAST_HEADER_ROW = max(layout.header_row for layout in (QUARTERLY, *ADDENDA))
_DROP_FILE_LAYOUT = FileLayout(
    DROP_COLUMNS, sort_by=(f"row_no > {_LAST_HEADER_ROW}", *ROW_KEY)
)


def with_drop_columns(sheet_rows: DataFrame) -> DataFrame:
    """Add the year and month of the file drop, parsed from each row's path."""
    return sheet_rows.withColumns(
        dict(zip(DROP_COLUMNS, drop_year_and_month(drop_month()), strict=True))
    )


def land_workbooks(
    spark: SparkSession,
    files: str,
    output: str,
    feed: str | None = None,
    xlsx_folder: bool = False,
) -> VersionedTable:
    """Incrementally append the rows of new workbooks, partitioned by drop.

    If ``feed`` ('anweb' or 'asc') is set, only that feed's workbooks are ingested, into the table its jobs read.
    The ``ledger`` part tracks the ingested files. Unreadable files stay in the ``quarantine`` part and are
    retried on the next run, so a new download with the same name is picked up.
    """

    def write(draft: Draft) -> None:
        pending = read_workbook_files(spark, files, xlsx_folder)
        if feed:
            pending = pending.filter(in_feed(feed))
        if LEDGER in draft.parts:
            pending = Workbooks(
                anti_join(pending.select("path"), draft.read(LEDGER), ["path"])
            ).rows_in(pending)
        workbooks = decode_workbooks(pending)
        unreadable = workbooks.unreadable
        if QUARANTINE in draft.parts:
            unreadable = unreadable.union(
                anti_join(draft.read(QUARANTINE), workbooks.outcomes, ["path"])
            )
        run_concurrently(
            spark,
            lambda: draft.append(
                ROWS, with_drop_columns(workbooks.rows), _DROP_FILE_LAYOUT
            ),
            lambda: draft.append(
                LEDGER, workbooks.outcomes.filter("reason IS NULL").drop("reason")
            ),
            lambda: draft.replace(QUARANTINE, unreadable),
        )

    table_name = f"{feed}_sheet_rows" if feed else "sheet_rows"
    return VersionedTable(spark, f"{output}/{table_name}").commit(
        Run.over(spark, "landing", [files]), write
    )


def workbook_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty sheet row from the readable workbooks, with its position and drop."""
    table = land_workbooks(
        spark,
        WORKBOOK_FILES.locate(spark, data_dir),
        create_scratch_dir(spark, "landing"),
    )
    return table.read().drop("received_at")

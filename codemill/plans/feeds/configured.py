"""Run both feeds with user-supplied sheet settings and deliver the output to fixed paths."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.layouts import ADDENDA, QUARTERLY, QUARTERLY_FIELDS, SheetLayout
from codemill.operators.reshape import union_with_label
from codemill.operators.sheets import (
    Sheets,
    is_active_layout,
    read_addenda,
    read_quarterly,
)
from codemill.plans.feeds import monthly, quarterly
from codemill.plans.feeds.output import SKIPPED
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sheet_settings import SheetSettings, apply_sheet_settings
from codemill.sinks.delivery import deliver
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import ANWEB_EDITION_ROWS, ASC_EDITION_ROWS, SHEET_CAPS

MISSING_TABS = "missing_tabs"

_ALL_ADDENDA = [layout.name for layout in ADDENDA]

# Sheet settings for the editions from autumn 2021 to spring 2022.
KNOWN_EDITIONS = (
    SheetSettings(["ANWEB"], "2021-10", header_row=8, letters="A,D:E,G:AS,AU:AX"),
    SheetSettings(
        ["ANWEB"],
        "2022-01",
        tab="ANWEB Jan 2022",
        header_row=12,
        letters="C,I,H,J:AV,D:G",
    ),
    SheetSettings(["ANWEB"], "2022-04", code_label="Procedure"),
    SheetSettings(["AA", "BB"], "2021-09", header_row=5, letters="A, D"),
    SheetSettings(["EE"], "2021-09", header_row=5, letters="A, C"),
    SheetSettings(_ALL_ADDENDA, "2021-10", header_row=1, letters="B,A"),
    SheetSettings(_ALL_ADDENDA, "2021-12", code_label="Procedure"),
    SheetSettings(_ALL_ADDENDA, "2022-01", code_label="Procedure", letters="D,C"),
)


def run_configured_feeds(
    spark: SparkSession,
    anweb_rows: str,
    asc_rows: str,
    output: str,
    settings: Sequence[SheetSettings] = (),
    caps: str | None = None,
    as_of: date | None = None,
) -> dict[str, str]:
    """Run both feeds with each drop's sheet settings and return the fixed paths of their Parquet and CSV output.

    All editions of a feed are read in one scan. In each feed's table, the ``skipped`` part lists the sheets
    with an invalid header, and ``missing_tabs`` lists the workbooks that are missing a configured tab.
    """

    def run_feed(
        name: str,
        inputs: list[str],
        base_layouts: Sequence[SheetLayout],
        read: Callable[..., Sheets],
        build: Callable,
    ) -> dict[str, str]:
        layouts = apply_sheet_settings(base_layouts, settings)

        def write(draft: Draft) -> None:
            rows = ANWEB_EDITION_ROWS.read(spark, inputs[0])
            sheets = read(rows, layouts)
            reports = {
                SKIPPED: sheets.skipped,
                MISSING_TABS: find_missing_tabs(rows, layouts),
            }
            draft.parts.clear()
            draft.replace_all({ROWS: build(sheets.data_rows, as_of), **reports})

        table = VersionedTable(spark, f"{output}/{name}").commit(
            Run.over(spark, "feed", inputs, as_of, layouts), write
        )
        return {
            f"{name} {file_format}": path
            for file_format, path in deliver(spark, table.location).items()
        }

    def read_codes(rows: DataFrame, layouts: Sequence[SheetLayout]) -> Sheets:
        return read_quarterly(rows, QUARTERLY_FIELDS, layouts)

    def read_listings(rows: DataFrame, layouts: Sequence[SheetLayout]) -> Sheets:
        return read_addenda(
            rows, SHEET_CAPS.read(spark, caps) if caps else None, layouts
        )

    monthly_inputs = [asc_rows, caps] if caps else [asc_rows]
    quarterly_paths, monthly_paths = run_concurrently(
        spark,
        lambda: run_feed(
            quarterly.OUTPUT_NAME,
            [anweb_rows],
            [QUARTERLY],
            read_codes,
            quarterly.build_anweb_codes,
        ),
        lambda: run_feed(
            monthly.OUTPUT_NAME,
            monthly_inputs,
            ADDENDA,
            read_listings,
            monthly.build_asc_codes,
        ),
    )
    return quarterly_paths | monthly_paths


def find_missing_tabs(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return a (``path``, ``tab``) row for each tab that is configured for a drop but missing from its workbook."""
    tab_names = (
        F.when(is_active_layout(layout, layouts), F.lit(layout.tab_name).cast("string"))
        for layout in layouts
    )
    expected = rows.select(
        "path", "sheet", F.explode(F.array_compact(F.array(*tab_names))).alias("tab")
    )
    return (
        expected.groupBy("path", "tab")
        .agg(F.expr("bool_or(sheet = tab) AS found"))
        .filter("NOT found")
        .drop("found")
    )


def configured_feed_run(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[SheetSettings] = KNOWN_EDITIONS,
) -> DataFrame:
    """Run both feeds on the later editions and read the output back from its fixed paths as plain Parquet."""
    inputs = (
        table.locate(spark, data_dir)
        for table in (ANWEB_EDITION_ROWS, ASC_EDITION_ROWS)
    )
    paths = run_configured_feeds(
        spark, *inputs, create_scratch_dir(spark, "configured-feeds"), settings
    )
    names = {"anweb": quarterly.OUTPUT_NAME, "asc": monthly.OUTPUT_NAME}
    return union_with_label(
        "feed",
        {
            feed: spark.read.parquet(paths[f"{name} parquet"])
            for feed, name in names.items()
        },
    )

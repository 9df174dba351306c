"""Handle schema drift between workbook editions by realigning their rows to the standard layout all jobs expect."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.layouts import (
    ADDENDA,
    ADDENDUM_FIELDS,
    QUARTERLY,
    QUARTERLY_FIELDS,
    SheetLayout,
)
from codemill.operators.realign import (
    BY_LABEL,
    layout_constant,
    map_columns,
    realign_rows,
)
from codemill.operators.reshape import union_by_name, union_with_label
from codemill.operators.sheets import (
    SHEET_COLUMNS,
    addendum_fields,
    drop_blank_rows,
    quarterly_fields,
)
from codemill.plans.feeds.output import QUARANTINE
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import (
    ANWEB_EDITION_ROWS,
    ANWEB_SHEET_ROWS,
    ASC_EDITION_ROWS,
    ASC_SHEET_ROWS,
)
from codemill.storage import StoragePath

COLUMN_MAP = "column_map"

_LAYOUTS = {"anweb": (QUARTERLY,), "asc": ADDENDA}
_TABLES = {
    "anweb": (ANWEB_SHEET_ROWS, ANWEB_EDITION_ROWS),
    "asc": (ASC_SHEET_ROWS, ASC_EDITION_ROWS),
}
_SOURCE_POSITION = (
    "path",
    "source_sheet_no AS sheet_no",
    "source_row_no AS row_no",
    "sheet",
)


def realign_editions(
    spark: SparkSession, anweb_rows: str, asc_rows: str, output: str
) -> dict[str, VersionedTable]:
    """Write the sheet rows for both feeds with all headers and columns moved to their standard positions.

    The ``column_map`` part records where and how each field was matched in each sheet. Rows from
    sheets without a header or a code column go to the ``quarantine`` part.
    """
    return _realign_feeds(spark, {"anweb": [anweb_rows], "asc": [asc_rows]}, output)


def describe_layout_changes(
    rows: DataFrame, layouts: Sequence[SheetLayout]
) -> DataFrame:
    """Return each sheet's header row offset and its moved, renamed and missing fields."""
    return (
        map_columns(rows, layouts)
        .withColumn(
            "usual_fields", layout_constant(layouts, lambda layout: layout.cell_fields)
        )
        .select(
            *SHEET_COLUMNS,
            (
                F.col("header_row")
                - layout_constant(layouts, lambda layout: layout.header_row)
            ).alias("header_shift"),
            F.expr(
                "filter(columns, found -> NOT get(usual_fields, found.position) <=> found.field).field AS moved"
            ),
            F.expr(
                f"filter(columns, found -> found.found_by <> '{BY_LABEL}').field AS renamed"
            ),
            F.array_except(
                layout_constant(layouts, lambda layout: list(layout.fields)),
                "columns.field",
            ).alias("missing"),
            F.array_min("columns.resemblance").alias("least_resemblance"),
        )
    )


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sheet differs from its expected layout, for review before its realigned rows are used."""

    def build_report(feed: str) -> DataFrame:
        return describe_layout_changes(
            _read_sheet_rows(spark, _get_landing_locations(spark, data_dir, feed)),
            _LAYOUTS[feed],
        )

    reports = run_concurrently(
        spark, *(partial(build_report, feed) for feed in _LAYOUTS)
    )
    return union_with_label("feed", dict(zip(_LAYOUTS, reports)))


def layout_change_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all editions with standard field names, including sheets the feeds would skip."""
    inputs = {feed: _get_landing_locations(spark, data_dir, feed) for feed in _LAYOUTS}
    tables = _realign_feeds(spark, inputs, create_scratch_dir(spark, "editions"))
    quarterly = quarterly_fields(tables["anweb"].read(), QUARTERLY_FIELDS).filter(
        "row_no > header_row"
    )
    monthly = addendum_fields(tables["asc"].read()).filter("row_no > header_row")
    data_rows = {
        "anweb": drop_blank_rows(quarterly).selectExpr(
            *_SOURCE_POSITION, *QUARTERLY_FIELDS
        ),
        "asc": monthly.dropna("all", subset=ADDENDUM_FIELDS).selectExpr(
            *_SOURCE_POSITION, *ADDENDUM_FIELDS
        ),
    }
    return union_with_label("feed", data_rows)


def _get_landing_locations(spark: SparkSession, data_dir: str, feed: str) -> list[str]:
    """Return the path of a feed's sheet rows, plus the path of its later editions if they are stored separately."""
    base_path, editions_path = (
        table.locate(spark, data_dir) for table in _TABLES[feed]
    )
    return (
        [base_path, editions_path]
        if StoragePath(spark, editions_path).exists()
        else [base_path]
    )


def _read_sheet_rows(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    return union_by_name(
        ANWEB_SHEET_ROWS.read(spark, location) for location in locations
    )


def _realign_feeds(
    spark: SparkSession, inputs: dict[str, list[str]], output: str
) -> dict[str, VersionedTable]:
    def realign(feed: str) -> VersionedTable:
        def write(draft: Draft) -> None:
            rows = _read_sheet_rows(spark, inputs[feed])
            draft.replace(COLUMN_MAP, map_columns(rows, _LAYOUTS[feed]))
            realigned, quarantined = realign_rows(
                rows, draft.read(COLUMN_MAP), _LAYOUTS[feed]
            )
            draft.replace_all({ROWS: realigned, QUARANTINE: quarantined})

        table = VersionedTable(spark, f"{output}/{_TABLES[feed][0].name}")
        return table.commit(Run.over(spark, "realignment", inputs[feed]), write)

    return dict(
        zip(
            inputs,
            run_concurrently(spark, *(partial(realign, feed) for feed in inputs)),
        )
    )

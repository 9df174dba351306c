"""Parse ingested sheet rows by position: select the sheet, skip the preamble, apply row caps and map cells to fields."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.functions.cells import any_cell_filled, cell_value, cell_values
from codemill.functions.drops import drop_month, in_drops
from codemill.functions.text import trim_white_space
from codemill.layouts import (
    ADDENDA,
    ADDENDUM_FIELDS,
    QUARTERLY,
    QUARTERLY_FIELDS,
    SheetLayout,
)
from codemill.operators.joins import lookup
from codemill.operators.reshape import union_by_name
from codemill.session import checkpoint

# Rows with the same key are duplicates of one sheet row, from a re-ingested workbook.
ROW_KEY = ("path", "sheet_no", "row_no")
TAB_KEY = ("path", "sheet_no")
SHEET_COLUMNS = (*TAB_KEY, "sheet")

IS_HEADER = "labelled AND row_no = header_row"
WITHIN_CAP = "(row_cap IS NULL OR bigint(row_no) - header_row <= row_cap)"

# Encode each sheet row as one bit in the bitmap of its 64-row block.
ROW_BLOCK = "shiftright(row_no, 6)"
ROW_BIT = "shiftleft(1L, row_no & 63)"

# Above this many fields, one expression per field makes the generated method too large for the JVM to compile.
_MAX_SINGLE_FIELDS = 12


@dataclass(frozen=True)
class Sheets:
    """Data rows from sheets with a header at the expected position, and the sheets that were skipped."""

    data_rows: DataFrame
    skipped: DataFrame


def read_quarterly(
    rows: DataFrame,
    fields: Sequence[str] = QUARTERLY_FIELDS,
    layouts: Sequence[SheetLayout] = (QUARTERLY,),
) -> Sheets:
    """Read the code sheet of every quarterly workbook."""
    return _extract_data_rows(quarterly_fields(rows, fields, layouts), TAB_KEY, layouts)


def read_addenda(
    rows: DataFrame,
    caps: DataFrame | None,
    layouts: Sequence[SheetLayout] = ADDENDA,
    fields: Sequence[str] = ADDENDUM_FIELDS,
) -> Sheets:
    """Read the addenda of every monthly workbook, each up to its row cap."""
    sheets = _extract_data_rows(
        addendum_fields(rows, layouts, fields), SHEET_COLUMNS, layouts
    )
    return (
        sheets
        if caps is None
        else Sheets(
            with_row_caps(sheets.data_rows, caps).filter(WITHIN_CAP), sheets.skipped
        )
    )


def coded_drop_rows(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return quarterly data rows that have a code and a drop, with ``fields``, the trimmed code and ``drop_month``."""
    data_rows = read_quarterly(rows, fields).data_rows.withColumns(
        {
            "hcpcs_code": trim_white_space(field_value(QUARTERLY, "hcpcs_code")),
            "drop_month": drop_month(),
        }
    )
    return data_rows.filter("hcpcs_code IS NOT NULL AND drop_month IS NOT NULL")


def quarterly_fields(
    rows: DataFrame,
    fields: Sequence[str],
    layouts: Sequence[SheetLayout] = (QUARTERLY,),
) -> DataFrame:
    """Extract ``fields`` into columns for all rows of the layouts' sheets, with null for missing cells.

    ``header_row`` is the expected header position, and ``labelled`` flags rows that look like a header.
    For every layout, ``cells`` is returned in the standard quarterly field order.
    """
    rows = _with_header_flags(rows, layouts)
    if any(layout.positions != QUARTERLY.positions for layout in layouts):
        source_positions = by_layout(
            layouts,
            lambda layout: F.lit(
                list(map(layout.positions.get, QUARTERLY.cell_fields))
            ),
        )
        rows = rows.withColumn(
            "cells",
            F.transform(source_positions, lambda position: F.get("cells", position)),
        )
    if len(fields) <= _MAX_SINGLE_FIELDS:
        return rows.withColumns(
            {field: field_value(QUARTERLY, field) for field in fields}
        )
    values = cell_values(
        (QUARTERLY.positions[field] for field in fields), QUARTERLY.missing
    )
    field_exprs = (
        f"get(_values, {index}) AS {field}" for index, field in enumerate(fields)
    )
    return rows.withColumn("_values", values).selectExpr(
        "* EXCEPT (_values)", *field_exprs
    )


def addendum_fields(
    rows: DataFrame,
    layouts: Sequence[SheetLayout] = ADDENDA,
    fields: Sequence[str] = ADDENDUM_FIELDS,
) -> DataFrame:
    """Like ``quarterly_fields`` for all addenda in one scan, with the layout's name in ``addendum``."""

    def extract_field(field: str) -> Column:
        return by_layout(layouts, lambda layout: field_value(layout, field))

    return _with_header_flags(rows, layouts).withColumns(
        {
            "addendum": by_layout(layouts, lambda layout: layout.name),
            **{field: extract_field(field) for field in fields},
        }
    )


def field_value(layout: SheetLayout, field: str) -> Column:
    return cell_value(layout.positions[field], layout.missing)


def is_sheet(layout: SheetLayout) -> Column:
    """Check whether a row belongs to the tab that the layout describes."""
    if layout.tab_name is not None:
        return F.col("sheet") == layout.tab_name
    return (
        F.expr("sheet_no = 0")
        if layout.tab_suffix is None
        else F.endswith("sheet", F.lit(layout.tab_suffix))
    )


def is_active_layout(layout: SheetLayout, layouts: Sequence[SheetLayout]) -> Column:
    """Check whether this layout, among those with the same name, applies to a row's drop."""
    if layout.drop:
        return in_drops([layout.drop])
    return ~in_drops(
        [other.drop for other in layouts if other.drop and other.name == layout.name]
    )


def by_layout(
    layouts: Sequence[SheetLayout], get_value: Callable[[SheetLayout], object]
) -> Column:
    """Return the value for the layout that matches a row's tab, or null if none matches."""
    return F.coalesce(
        *(
            F.when(
                is_sheet(layout) & is_active_layout(layout, layouts), get_value(layout)
            )
            for layout in layouts
        )
    )


def filter_by_layouts(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    return rows.filter(
        reduce(
            or_,
            (
                is_sheet(layout) & is_active_layout(layout, layouts)
                for layout in layouts
            ),
        )
    )


def with_row_caps(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Add ``row_cap``, the number of row positions below the header that hold data. Null means no limit."""
    return lookup(rows, caps, ["path", "sheet"])


def drop_blank_rows(rows: DataFrame, layout: SheetLayout = QUARTERLY) -> DataFrame:
    """Keep quarterly rows that have a value in at least one field of the code table."""
    return rows.filter(
        any_cell_filled(
            (layout.positions[field] for field in QUARTERLY_FIELDS), layout.missing
        )
    )


def deduplicate_sheet_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and the given columns, removing duplicates from re-ingested workbooks."""
    return rows.select(*ROW_KEY, *columns).distinct()


def count_distinct_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct sheet rows per key as ``row_count``, ignoring re-ingested duplicates.

    Rows are pre-aggregated into bitmaps, so one shuffled record represents up to 64 rows.
    """
    bitmaps = rows.groupBy(*dict.fromkeys([*keys, *TAB_KEY]), F.expr(ROW_BLOCK)).agg(
        F.expr(f"bit_or({ROW_BIT}) AS seen")
    )
    return bitmaps.groupBy(*keys).agg(F.expr("sum(bit_count(seen)) AS row_count"))


def _extract_data_rows(
    rows: DataFrame, sheet_key: Sequence[str], layouts: Sequence[SheetLayout]
) -> Sheets:
    """Extract the data rows, skipping sheets without a header at the expected position.

    Skipped sheets are checkpointed first so that Spark knows their size and can avoid shuffling the rows.
    Finding them only reads cells at the header row numbers, a filter that is pushed down to the scan.
    """
    header_rows = sorted({layout.header_row for layout in layouts})
    header_candidates = rows.filter(F.col("row_no").isin(header_rows)).filter(
        "row_no = header_row"
    )
    group_keys = (*sheet_key, "header_row")
    header_flags = union_by_name(
        [
            rows.select(*group_keys),
            header_candidates.selectExpr(*group_keys, "labelled"),
        ]
    )
    header_counts = header_flags.groupBy(*group_keys).agg(
        F.expr("count_if(labelled) AS headers")
    )
    skipped = checkpoint(header_counts.filter("headers = 0").drop("headers"))
    if any(layout.row_cap is not None for layout in layouts):
        cap = by_layout(layouts, lambda layout: layout.row_cap)
        rows = rows.withColumn("row_cap", cap).filter(WITHIN_CAP).drop("row_cap")
    flagged = lookup(
        rows.filter("row_no > header_row"),
        skipped.selectExpr(*sheet_key, "true AS skipped"),
        sheet_key,
    )
    return Sheets(flagged.filter("skipped IS NULL").drop("skipped"), skipped)


def _with_header_flags(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    header_row = by_layout(layouts, lambda layout: layout.header_row)
    header_columns = {
        "header_row": header_row,
        "labelled": by_layout(layouts, _has_code_label),
    }
    return filter_by_layouts(rows, layouts).withColumns(header_columns)


def _has_code_label(layout: SheetLayout) -> Column:
    return F.equal_null(
        F.get("cells", layout.positions["hcpcs_code"]),
        F.lit(layout.label("hcpcs_code")),
    )

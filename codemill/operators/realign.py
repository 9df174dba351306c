"""Realign sheets with moved, renamed or added columns to their expected layout.

A column maps to a field if its header matches the field's label, ignoring case and everything except
ASCII letters and digits. A field whose label is missing is matched to one of the remaining columns by

- *shape*: codes match the code format and have varied values, and descriptions are phrases;
- *position*: the recognised columns (or sheet edges) on either side are still the expected distance apart;
- *resemblance*: its cell patterns are similar to those of columns that have the label in other sheets.

The first two do not depend on other sheets, so a new release can be read on its own.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codemill.functions.cells import cell_pattern
from codemill.functions.codes import looks_like_code
from codemill.functions.text import is_phrase
from codemill.layouts import SheetLayout
from codemill.operators.joins import lookup
from codemill.operators.reshape import union_by_name
from codemill.operators.sheets import SHEET_COLUMNS, by_layout, filter_by_layouts
from codemill.session import checkpoint, checkpoint_with_metric

CODE_FIELD = "hcpcs_code"
BY_LABEL = "label"
MIN_SIMILARITY = 0.5

# Fields with a known value shape. A column matches if at least half of the sheet's rows pass, with enough distinct values.
SHAPE_CHECKS = {CODE_FIELD: looks_like_code, "hcpcs_description": is_phrase}
_MAX_ROWS_PER_VALUE = 8

# Match methods, highest priority first.
_MATCH_METHODS = (BY_LABEL, "shape and position", "shape", "position", "resemblance")

# Greedy assignment: visit a sheet's candidates best first, and accept each whose field and column are both unassigned.
_BEST_CANDIDATES_SQL = """aggregate(
    sort_array(collect_list(struct(rank, -strength, struct(position, field, found_by, resemblance) AS offer))).offer,
    CAST(array() AS array<struct<position: int, field: string, found_by: string, resemblance: double>>),
    (taken, offer) -> IF(
        array_contains(taken.field, offer.field) OR array_contains(taken.position, offer.position),
        taken,
        array_append(taken, offer)))"""


def map_columns(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return each sheet's ``header_row``, ``labels`` and ``columns`` (``field``, ``position`` and ``found_by``).

    Columns matched by similarity also have a ``resemblance`` score from 0 to 1. Because the first tab may be
    a cover sheet, a first-tab layout uses a later tab if it matches more fields, and at least half of them.
    The list collected per sheet is bounded by its number of columns times the number of fields.
    """
    on_first_tab = layouts[0].tab_suffix is None
    rows = rows if on_first_tab else filter_by_layouts(rows, layouts)
    headers = _read_headers(rows, layouts)
    fields = list(dict.fromkeys(field for layout in layouts for field in layout.fields))
    missing_field_aggs = (
        F.max(F.when(F.array_contains("lacking", field), field)) for field in fields
    )
    sheets, missing_fields = checkpoint_with_metric(
        headers, F.array_compact(F.array(*missing_field_aggs))
    )

    null_scores = dict.fromkeys(["strength", "resemblance"], F.lit(None).cast("double"))
    candidates = _candidates_by_header(sheets, layouts).withColumns(null_scores)
    if missing_fields:
        patterns = checkpoint(_count_patterns(rows, sheets, missing_fields, layouts[0]))
        candidates = union_by_name(
            [
                _add_candidates_by_shape(candidates, patterns),
                _candidates_by_similarity(patterns),
            ]
        )
    candidates = candidates.filter(
        F.array_contains(
            layout_constant(layouts, lambda layout: list(layout.fields)), F.col("field")
        )
    )
    ranked = candidates.withColumn(
        "rank", F.array_position(F.lit(list(_MATCH_METHODS)), F.col("found_by"))
    )
    columns = ranked.groupBy(*SHEET_COLUMNS).agg(
        F.expr(_BEST_CANDIDATES_SQL).alias("columns")
    )
    column_map = sheets.drop("fields", "lacking", "filled_rows").join(
        columns, list(SHEET_COLUMNS), "left"
    )
    column_map = column_map.withColumn("columns", F.expr("coalesce(columns, array())"))
    return _select_best_tabs(column_map, layouts[0]) if on_first_tab else column_map


def realign_rows(
    rows: DataFrame, column_map: DataFrame, layouts: Sequence[SheetLayout]
) -> tuple[DataFrame, DataFrame]:
    """Return the mapped sheets' rows aligned to their layout, and the rejected rows with a ``reason``.

    Rows are deduplicated, and aligned rows carry their ``source_sheet_no`` and ``source_row_no``. Offsets
    from the header are preserved, so row caps still apply.
    """

    def layout_array(get_value: Callable[[SheetLayout, str], str]) -> Column:
        return layout_constant(
            layouts,
            lambda layout: [
                field and get_value(layout, field) for field in layout.cell_fields
            ],
        )

    expected_header_row = layout_constant(layouts, lambda layout: layout.header_row)
    field_positions = F.map_from_arrays("columns.field", "columns.position")
    source_positions = F.transform(
        layout_array(lambda layout, field: field),
        lambda field: F.try_element_at(field_positions, field),
    )
    has_codes = F.array_contains("columns.field", CODE_FIELD)
    mappings = column_map.select(
        *SHEET_COLUMNS,
        "header_row",
        source_positions.alias("sources"),
        has_codes.alias("has_codes"),
    )
    new_row_no = (F.expr("bigint(row_no) - header_row") + expected_header_row).try_cast(
        "int"
    )
    reason = (
        F.when(F.isnull("header_row"), "no header found")
        .when(~F.col("has_codes"), "no code column found")
        .when(
            F.expr("row_no > header_row") & F.isnull(new_row_no),
            "beyond the last row number",
        )
    )
    flagged = lookup(rows, mappings, SHEET_COLUMNS, "inner").withColumn(
        "reason", reason
    )
    data_rows = flagged.filter("reason IS NULL AND row_no > header_row").withColumn(
        "cells", F.expr("transform(sources, position -> get(cells, position))")
    )
    expected_header = {
        "row_no": F.col("header_row"),
        "cells": layout_array(SheetLayout.label),
    }
    headers = column_map.filter(has_codes).withColumns(expected_header)
    position_columns = {
        "source_sheet_no": F.col("sheet_no"),
        "source_row_no": F.col("row_no"),
        "sheet_no": F.lit(0) if layouts[0].tab_suffix is None else F.col("sheet_no"),
        "row_no": new_row_no,
    }
    aligned = union_by_name(
        df.select(*rows.columns, "header_row") for df in (headers, data_rows)
    ).withColumns(position_columns)
    rejected = flagged.filter("reason IS NOT NULL").select(*rows.columns, "reason")
    return aligned.drop("header_row").distinct(), rejected.distinct()


def layout_constant(
    layouts: Sequence[SheetLayout], get_value: Callable[[SheetLayout], object]
) -> Column:
    """Return the literal value for each sheet's layout. A single layout applies to every tab."""
    return (
        F.lit(get_value(layouts[0]))
        if len(layouts) == 1
        else by_layout(layouts, lambda layout: F.lit(get_value(layout)))
    )


def _read_headers(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return each sheet's header, labelled ``fields``, missing fields (``lacking``) and ``filled_rows`` count.

    The header is the first row with the most known labels, given at least two, falling back to the last of
    the widest rows above the first code. A preamble may contain one label, so a row with only the code label
    is accepted only at the expected row number, or if no wider row follows it.
    """
    known_labels = layout_constant(
        layouts, lambda layout: list(_fields_by_label(layout))
    )
    label_to_field = F.map_from_arrays(
        known_labels,
        layout_constant(
            layouts, lambda layout: list(_fields_by_label(layout).values())
        ),
    )

    def match_field(cell: Column) -> Column:
        # Labels never start with a digit, so this cheap check skips most data cells.
        return F.when(
            ~cell.substr(1, 1).between("0", "9"),
            F.try_element_at(label_to_field, _normalize_label(cell)),
        )

    def annotate_rows(df: DataFrame) -> DataFrame:
        width = F.size(F.filter("cells", lambda cell: ~cell.isin(*layouts[0].missing)))
        annotated = df.withColumns(
            {"fields": F.transform("cells", match_field), "width": width}
        )
        return annotated.selectExpr(
            "*", "size(array_distinct(array_compact(fields))) AS known"
        )

    is_labelled = F.expr(f"known > 1 OR array_contains(fields, '{CODE_FIELD}')")
    is_certain = (F.col("known") > 1) | (
        F.col("row_no") == layout_constant(layouts, lambda layout: layout.header_row)
    )
    header = F.struct("width", "row_no", "cells", "fields").alias("header")
    sort_key = F.struct(
        (~is_certain).alias("doubtful"), -F.col("known"), "row_no", header
    )
    is_data_row = (F.col("width") > 1) & F.exists("cells", looks_like_code)
    summaries = checkpoint(
        annotate_rows(rows)
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.min(F.when(is_labelled, sort_key)).alias("labelled"),
            F.min(F.when(is_data_row, F.col("row_no"))).alias("first_code"),
            F.expr("greatest(count_if(width > 1) - 1, 1) AS filled_rows"),
            F.min("received_at").alias("received_at"),
        )
    )
    ambiguous_sheets = summaries.filter("labelled.doubtful IS NOT FALSE").select(
        *SHEET_COLUMNS, "first_code"
    )
    above_codes = annotate_rows(
        lookup(rows, ambiguous_sheets, SHEET_COLUMNS, "inner").filter(
            "row_no < first_code"
        )
    )
    widest_rows = (
        above_codes.groupBy(*SHEET_COLUMNS)
        .agg(F.max(header).alias("widest"))
        .filter("widest.width > 1")
    )
    use_widest = "labelled IS NULL OR widest.row_no > labelled.row_no AND widest.width > labelled.header.width"
    selected_header = F.expr(f"IF({use_widest}, widest, labelled.header)")
    sheets = (
        summaries.join(widest_rows, list(SHEET_COLUMNS), "left")
        .withColumn("header", selected_header)
        .selectExpr(
            *SHEET_COLUMNS,
            "header.row_no AS header_row",
            "coalesce(header.cells, array()) AS labels",
            "coalesce(header.fields, array()) AS fields",
            "filled_rows",
            "received_at",
        )
    )
    expected_fields = layout_constant(layouts, lambda layout: list(layout.fields))
    return sheets.withColumn(
        "lacking",
        F.when(F.isnotnull("header_row"), F.array_except(expected_fields, "fields")),
    )


def _candidates_by_header(
    sheets: DataFrame, layouts: Sequence[SheetLayout]
) -> DataFrame:
    """Match each field to its first labelled column, or by position if both neighbours shifted by the same offset."""
    expected_fields = layout_constant(layouts, lambda layout: layout.cell_fields)
    header_width = F.expr(
        "array_max(transform(labels, (label, position) -> IF(label <> '', position + 1, 0)))"
    )
    window = Window.partitionBy(*SHEET_COLUMNS).orderBy("usual")
    left_shift = F.last("shift", ignorenulls=True).over(window)
    right_shift = F.first("shift", ignorenulls=True).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sheets.filter("header_row IS NOT NULL")
        .withColumn("edge_shift", header_width - F.size(expected_fields))
        .select("*", F.posexplode(expected_fields).alias("usual", "field"))
        .filter("field IS NOT NULL")
        .withColumn(
            "shift", F.expr("int(nullif(array_position(fields, field), 0)) - 1 - usual")
        )
        .withColumns(
            {
                "left_shift": F.coalesce(left_shift, F.lit(0)),
                "right_shift": F.coalesce(right_shift, "edge_shift"),
            }
        )
        .withColumn("position", F.expr("usual + left_shift"))
        .filter("left_shift = right_shift")
        .filter(
            "shift IS NOT NULL OR get(fields, position) IS NULL AND get(labels, position) <> ''"
        )
        .selectExpr(
            *SHEET_COLUMNS,
            "position",
            "field",
            f"IF(shift IS NULL, 'position', '{BY_LABEL}') AS found_by",
        )
    )


def _count_patterns(
    rows: DataFrame,
    sheets: DataFrame,
    missing_fields: Sequence[str],
    layout: SheetLayout,
) -> DataFrame:
    """Count ``cells`` per ``pattern`` for each ``field`` missing from any sheet, and for those sheets' unknown columns.

    For unknown columns, also estimate the distinct ``values`` and count the cells that pass each shape check.
    """
    cells = (
        lookup(
            rows,
            sheets.select(
                *SHEET_COLUMNS, "header_row", "fields", "lacking", "filled_rows"
            ),
            SHEET_COLUMNS,
            "inner",
        )
        .filter("row_no > header_row")
        .select("*", F.posexplode("cells").alias("position", "cell"))
        .withColumn("field", F.get("fields", "position"))
        .filter(
            F.col("field").isin(*missing_fields)
            | F.expr("field IS NULL AND size(lacking) > 0")
        )
        .filter(~F.col("cell").isin(*layout.missing))
    )
    is_unknown = F.isnull("field")
    unknown_column = F.when(
        is_unknown, F.struct(*SHEET_COLUMNS, "position", "filled_rows")
    ).alias("unknown")
    return cells.groupBy(
        "field", unknown_column, cell_pattern("cell").alias("pattern")
    ).agg(
        F.count("*").alias("cells"),
        F.approx_count_distinct("cell", 0.2).alias("values"),
        *(
            F.count_if(is_unknown & has_shape("cell")).alias(field)
            for field, has_shape in SHAPE_CHECKS.items()
        ),
    )


def _add_candidates_by_shape(candidates: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add unknown columns that match a field's shape, using their approximate cardinality as ``strength``."""
    sums = (F.sum(column).alias(column) for column in ("values", *SHAPE_CHECKS))
    column_stats = patterns.filter("unknown IS NOT NULL").groupBy("unknown").agg(*sums)
    shape_matches = (
        column_stats.unpivot(
            ["unknown", "values"], list(SHAPE_CHECKS), "field", "fitting"
        )
        .filter(
            f"2 * fitting >= unknown.filled_rows AND {_MAX_ROWS_PER_VALUE} * values >= fitting"
        )
        .selectExpr(
            "unknown.*", "field", "'shape' AS found_by", "double(values) AS strength"
        )
    )
    match_method = F.when(F.count("*") > 1, "shape and position").otherwise(
        F.min("found_by")
    )
    grouped = union_by_name([candidates, shape_matches]).groupBy(
        *SHEET_COLUMNS, "position", "field"
    )
    return grouped.agg(
        match_method.alias("found_by"), F.max("strength").alias("strength")
    )


def _candidates_by_similarity(patterns: DataFrame) -> DataFrame:
    """Match unknown columns to fields by the Bhattacharyya coefficient of their pattern distributions.

    Fields with a shape check are excluded, because a sparse column of former codes would also match the code field.
    """

    def compute_frequencies(key: str) -> DataFrame:
        totals = patterns.groupBy(key).agg(F.sum("cells").alias("total"))
        with_totals = lookup(patterns, totals, [key], "inner")
        return with_totals.selectExpr(key, "pattern", f"cells / total AS {key}_share")

    return (
        lookup(
            compute_frequencies("unknown"),
            compute_frequencies("field").filter(~F.col("field").isin(*SHAPE_CHECKS)),
            ["pattern"],
            "inner",
        )
        .groupBy("unknown", "field")
        .agg(F.expr("round(sum(sqrt(unknown_share * field_share)), 4) AS resemblance"))
        .filter(F.col("resemblance") >= MIN_SIMILARITY)
        .selectExpr(
            "unknown.*",
            "field",
            "'resemblance' AS found_by",
            "resemblance",
            "resemblance AS strength",
        )
    )


def _select_best_tabs(column_map: DataFrame, layout: SheetLayout) -> DataFrame:
    eligible = column_map.filter(
        f"sheet_no = 0 OR 2 * size(columns) >= {len(layout.fields)}"
    )
    best_tab = F.max_by(
        F.struct(*column_map.columns), F.expr("struct(size(columns), -sheet_no)")
    )
    return eligible.groupBy("path").agg(best_tab.alias("tab")).select("tab.*")


def _fields_by_label(layout: SheetLayout) -> dict[str, str]:
    """Map each normalized label to its field. A field's own name also counts as a label."""
    names = (
        (name, field)
        for field in layout.fields
        for name in (field, layout.label(field))
    )
    return {re.sub("[^A-Za-z0-9]+", "", name).upper(): field for name, field in names}


def _normalize_label(cell: Column) -> Column:
    return F.upper(F.regexp_replace(cell, "[^A-Za-z0-9]+", ""))

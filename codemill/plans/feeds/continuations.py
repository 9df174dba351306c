"""Reassemble long descriptions that are split across continuation lines in the quarterly sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codemill.functions.text import trim_white_space
from codemill.operators.reshape import union_by_name
from codemill.operators.sheets import deduplicate_sheet_rows, read_quarterly
from codemill.sources.tables import ANWEB_SHEET_ROWS

# Record types for the first line and the continuation lines of a code or modifier record.
START_RECORD_TYPES = ("3", "7")
CONTINUATION_RECORD_TYPES = ("4", "8")

ROWS_PER_BLOCK = 1024


def assemble_records(
    anweb_rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return one row per start line, concatenating its long description with those of its continuation lines.

    Runs in two stages so that no task sorts a whole workbook. Lines are first merged within blocks of
    rows, then only the boundary fragments (at most two per block) are merged across the workbook.
    """
    rows = read_quarterly(
        anweb_rows, ["hcpcs_code", "record_type", "long_description"]
    ).data_rows
    is_start = F.col("record_type").isin(*START_RECORD_TYPES)
    lines = deduplicate_sheet_rows(
        rows.filter(
            F.col("record_type").isin(*START_RECORD_TYPES, *CONTINUATION_RECORD_TYPES)
        ),
        is_start.alias("starts"),
        F.when(is_start, trim_white_space("hcpcs_code")).alias("hcpcs_code"),
        "long_description",
    ).withColumns(
        {"line_count": F.lit(1), "block": F.floor(F.col("row_no") / rows_per_block)}
    )

    lines = _assign_record_ids(lines, ["path", "block"])
    is_boundary = F.col("record").isin(
        0, F.max("record").over(Window.partitionBy("path", "block"))
    )
    fragments = _concat_lines(
        lines.withColumn("at_edge", is_boundary), ["path", "block", "at_edge"]
    )
    boundary_fragments = _assign_record_ids(
        fragments.filter("at_edge"), ["path"]
    ).filter("record > 0")
    records = union_by_name(
        [fragments.filter("NOT at_edge"), _concat_lines(boundary_fragments, ["path"])]
    )
    return records.select(
        "path", "row_no", "hcpcs_code", "line_count", "long_description"
    )


def long_description_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the quarterly sheets with its full long description."""
    return assemble_records(ANWEB_SHEET_ROWS.load(spark, data_dir))


def _assign_record_ids(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Assign one ``record`` ID to each start line and its continuations. Lines before the first start get 0."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines.withColumn("record", F.count_if("starts").over(running_window))


def _concat_lines(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    descriptions = F.sort_array(
        F.collect_list(F.struct("row_no", "long_description"))
    ).getField("long_description")
    return lines.groupBy(*group_cols, "record").agg(
        F.min("row_no").alias("row_no"),
        F.bool_or("starts").alias("starts"),
        F.max("hcpcs_code").alias("hcpcs_code"),
        F.sum("line_count").cast("int").alias("line_count"),
        F.nullif(F.concat_ws(" ", descriptions), F.lit("")).alias("long_description"),
    )

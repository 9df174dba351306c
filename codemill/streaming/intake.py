"""Monitor ingestion with a registry of downloaded files and weekly counts of landed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.drops import drop_month, feed_name
from codemill.operators.reshape import union_by_name
from codemill.operators.sheets import ROW_BIT, ROW_BLOCK
from codemill.plans.feeds.output import QUARANTINE
from codemill.session import create_scratch_dir
from codemill.sinks.merging import partitions_of
from codemill.sinks.versioned import ROWS, Draft, VersionedTable
from codemill.sources.tables import ANWEB_SHEET_ROWS, WORKBOOK_FILES
from codemill.sources.workbooks import inspect_workbooks
from codemill.streaming.batches import (
    AVAILABLE_NOW,
    StreamSource,
    TriggerConfig,
    run_stream,
)

BLOCKS = "blocks"


def register_files(files: DataFrame) -> DataFrame:
    """Return each file's feed, arrival date, size, sheet and row counts, and failure ``reason`` if unreadable."""
    return inspect_workbooks(files).select(
        "path",
        feed_name().alias("feed"),
        F.col("received_at").cast("date").alias("received_day"),
        "size_bytes",
        F.isnull("reason").alias("readable"),
        "sheet_count",
        "row_count",
        "reason",
    )


def follow_workbook_files(
    spark: SparkSession, files: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> VersionedTable:
    """Append each incoming workbook to a registry. Unreadable files are also recorded in the ``quarantine`` part."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        appended_df = draft.append(ROWS, batch_df)
        draft.append(
            QUARANTINE,
            appended_df.filter("NOT readable").select(
                "path", "received_day", "size_bytes", "reason"
            ),
        )

    registry_table = VersionedTable(spark, f"{output}/workbook_register")
    return run_stream(
        [StreamSource(WORKBOOK_FILES, files, register_files)],
        registry_table,
        write_batch,
        pace,
    )


def mark_positions(sheet_rows: DataFrame) -> DataFrame:
    """Encode each landed row's position as one bit in ``seen``, the bitmap for its 64-row block of the sheet."""
    return sheet_rows.selectExpr(
        "trunc(date(received_at), 'week') AS week_start",
        "path",
        "sheet_no",
        f"{ROW_BLOCK} AS block",
        f"{ROW_BIT} AS seen",
        "1L AS landed_rows",
    )


def combine_blocks(blocks_df: DataFrame) -> DataFrame:
    """Merge the bitmaps for each week and block. Duplicate rows increase ``landed_rows`` but set no new bits."""
    return blocks_df.groupBy("week_start", "path", "sheet_no", "block").agg(
        F.bit_or("seen").alias("seen"), F.sum("landed_rows").alias("landed_rows")
    )


def count_rows_by_week(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("week_start", drop_month().alias("drop_month")).agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.sum(F.bit_count("seen")).alias("distinct_rows"),
        F.count_distinct("path").alias("workbook_count"),
    )


def follow_weekly_arrivals(
    spark: SparkSession,
    sheet_rows: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> VersionedTable:
    """Maintain exact counts of landed rows, distinct rows and workbooks by arrival week and drop month.

    The ``blocks`` part tracks landed rows in bitmaps, using one bit per row. Each batch reads and
    overwrites only the weekly partitions it affects.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_weeks = partitions_of(batch_df, "week_start")
        existing_blocks = (
            [draft.read(BLOCKS, affected_weeks)] if BLOCKS in draft.parts else []
        )
        draft.replace_partitions(
            BLOCKS,
            combine_blocks(union_by_name([batch_df, *existing_blocks])),
            "week_start",
            affected_weeks,
        )
        unaffected_counts = (
            [
                draft.read().filter(
                    ~F.col("week_start").cast("string").isin(*affected_weeks)
                )
            ]
            if existing_blocks
            else []
        )
        draft.replace(
            ROWS,
            union_by_name(
                [
                    count_rows_by_week(draft.read(BLOCKS, affected_weeks)),
                    *unaffected_counts,
                ]
            ),
        )

    counts_table = VersionedTable(spark, f"{output}/weekly_arrivals")
    return run_stream(
        [StreamSource(ANWEB_SHEET_ROWS, sheet_rows, mark_positions)],
        counts_table,
        write_batch,
        pace,
    )


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available files and return the registry of readable and unreadable downloads."""
    input_path = WORKBOOK_FILES.locate(spark, data_dir)
    return (
        follow_workbook_files(spark, input_path, create_scratch_dir(spark, "intake"))
        .read()
        .drop("reason")
    )


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and distinct counts of quarterly sheet rows by arrival week and drop month."""
    input_path = ANWEB_SHEET_ROWS.locate(spark, data_dir)
    return follow_weekly_arrivals(
        spark, input_path, create_scratch_dir(spark, "arrivals")
    ).read()

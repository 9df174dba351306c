"""Export and compact the raw tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.operators.reshape import count_duplicates
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import (
    CSV_FILES,
    ROWS,
    Draft,
    FileLayout,
    Run,
    VersionedTable,
)
from codemill.sources.tables import RAW_ANWEB_CODES, RAW_ASC_CODES, YEAR_STAMP

UNKNOWN_MONTH = "unknown"

_BY_MONTH = "asc_codes_by_month"


def export_csv(spark: SparkSession, raw_anweb: str, output: str) -> VersionedTable:
    """Write the 47-column code table as CSV files that parse to the same values in any standard reader."""

    def write(draft: Draft) -> None:
        draft.replace(ROWS, RAW_ANWEB_CODES.read(spark, raw_anweb), CSV_FILES)

    return VersionedTable(spark, f"{output}/anweb_codes_csv").commit(
        Run.over(spark, "export", [raw_anweb]), write
    )


def with_load_month(raw_asc: DataFrame) -> DataFrame:
    month = F.col("added_to_file_date").cast("string").substr(1, len("YYYY-MM"))
    return raw_asc.withColumn("load_month", F.coalesce(month, F.lit(UNKNOWN_MONTH)))


def in_load_month(month: str) -> Column:
    """Return a filter for rows loaded in ``month``, expressed as a date range to allow predicate pushdown."""
    load_date = F.col("added_to_file_date")
    month_start = F.try_to_date(F.lit(month))
    return (
        load_date.isNull()
        if month == UNKNOWN_MONTH
        else load_date.between(month_start, F.last_day(month_start))
    )


def export_by_month(spark: SparkSession, raw_asc: str, output: str) -> VersionedTable:
    """Write the addenda table as Parquet, partitioned by load month."""

    def write(draft: Draft) -> None:
        draft.replace(
            ROWS,
            with_load_month(RAW_ASC_CODES.read(spark, raw_asc)),
            FileLayout(["load_month"]),
        )

    return VersionedTable(spark, f"{output}/{_BY_MONTH}").commit(
        Run.over(spark, "export", [raw_asc]), write
    )


def reload_months(
    spark: SparkSession, raw_asc: str, output: str, months: Sequence[str]
) -> VersionedTable:
    """Overwrite the export's partitions for ``months`` (``YYYY-MM``) with deduplicated rows, leaving others intact."""

    def write(draft: Draft) -> None:
        rows = RAW_ASC_CODES.read(spark, raw_asc).filter(
            reduce(or_, map(in_load_month, months))
        )
        rows = with_load_month(rows.distinct()).filter(
            F.col("load_month").isin(*months)
        )
        draft.replace_partitions(ROWS, rows, "load_month", months)

    run = Run.over(spark, "export", [raw_asc], sorted(months))
    return VersionedTable(spark, f"{output}/{_BY_MONTH}").commit(run, write)


def compact_raw_table(
    spark: SparkSession, raw_anweb: str, output: str
) -> VersionedTable:
    """Write a deduplicated copy of the raw quarterly table, with each row's occurrence count in ``copies``.

    Files are sorted by year and code, so publish jobs, which read only a few years at most, skip most row groups.
    """

    def write(draft: Draft) -> None:
        compacted = count_duplicates(RAW_ANWEB_CODES.read(spark, raw_anweb))
        draft.replace(ROWS, compacted, FileLayout(sort_by=[YEAR_STAMP, "hcpcs_code"]))

    run = Run.over(spark, "compaction", [raw_anweb])
    return VersionedTable(spark, f"{output}/compact_anweb_codes").commit(run, write)


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw quarterly table to CSV and read it back. Empty strings become null; nothing else changes."""
    return export_csv(
        spark,
        RAW_ANWEB_CODES.locate(spark, data_dir),
        create_scratch_dir(spark, "csv-export"),
    ).read()


def parquet_drop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the addenda table partitioned by load month, reload the latest month and return the result."""
    raw_asc = RAW_ASC_CODES.locate(spark, data_dir)
    output = create_scratch_dir(spark, "month-export")
    table = export_by_month(spark, raw_asc, output)
    months = table.partitions() - {UNKNOWN_MONTH}
    return (
        reload_months(spark, raw_asc, output, [max(months)]) if months else table
    ).read()


def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quarterly table with exact duplicates removed."""
    raw_anweb = RAW_ANWEB_CODES.locate(spark, data_dir)
    return compact_raw_table(
        spark, raw_anweb, create_scratch_dir(spark, "compaction")
    ).read()

"""Table maintenance: create tables, list and restore versions, compact files and find unreferenced folders."""

from pyspark.sql import SparkSession

from codemill.sinks.versioned import (
    CONSOLIDATION,
    ROWS,
    Draft,
    Part,
    Run,
    VersionedTable,
)
from codemill.sources.tables import TABLES
from codemill.storage import StoragePath


def create_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Create an empty table for each one missing from ``data_dir``, to bootstrap the first release."""
    missing_tables = [
        table
        for table in TABLES
        if not StoragePath(spark, table.locate(spark, data_dir)).exists()
    ]
    empty_tables = (
        VersionedTable(
            spark, f"{data_dir}/{table.name}", {ROWS: Part(table.schema.jsonValue())}
        )
        for table in missing_tables
    )
    return [table.restore(0).location for table in empty_tables]


def list_versions(spark: SparkSession, table: str) -> dict[int, dict[str, int]]:
    """Return the row counts recorded for each version of the table at the given location."""
    versioned_table = VersionedTable(spark, table)
    return {
        number: versioned_table.version(number).counts
        for number in versioned_table.version_numbers()
    }


def restore_version(spark: SparkSession, table: str, version: int) -> VersionedTable:
    """Restore a table to an earlier version without moving any data."""
    return VersionedTable(spark, table).restore(version)


def consolidate(spark: SparkSession, table: str, part: str = ROWS) -> VersionedTable:
    """Compact the small files created by appends to a part, without changing its rows."""
    versioned_table = VersionedTable(spark, table)

    def write_compacted(draft: Draft) -> None:
        df = draft.read(part)
        layout = draft.parts[part].layout
        draft.replace(part, df if layout.partition_by else df.hint("rebalance"), layout)

    return versioned_table.commit(
        Run(CONSOLIDATION, str(versioned_table.version().number)), write_compacted
    )


def list_unused_folders(
    spark: SparkSession, table: str, keep_versions: int = 2
) -> list[str]:
    """List folders not referenced by the table's latest ``keep_versions`` versions. Nothing is deleted.

    They are safe to delete while no job is writing to the table, unless another table was initialized from one.
    """
    versioned_table = VersionedTable(spark, table)
    retained_versions = [
        versioned_table.version(number)
        for number in versioned_table.version_numbers()[-keep_versions:]
    ]
    referenced_folders = {
        f"{name}/{folder.partition('/')[0]}"
        for version in retained_versions
        for name, part in version.parts.items()
        for folder in part.folders
    }
    root = StoragePath(spark, table)
    existing_folders = (
        f"{name}/{child}" for name in root.names() for child in (root / name).names()
    )
    return [
        f"{root}/{folder}"
        for folder in existing_folders
        if "/write=" in folder and folder not in referenced_folders
    ]

"""Extract the descriptor list from a relational database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.database import CONNECTIONS, Database, read_database_table
from codemill.sources.tables import RAW_DESCRIPTORS


def read_descriptors(
    spark: SparkSession,
    source: str,
    database: Database | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Read all codes and descriptors. ``source`` is a table name if ``database`` is set, otherwise a snapshot path."""
    if database is None:
        return RAW_DESCRIPTORS.read(spark, source)
    return read_database_table(spark, database, source, RAW_DESCRIPTORS, connections)


def extract_descriptors(
    spark: SparkSession,
    database: Database,
    table: str,
    output: str,
    as_of: date,
    connections: int = CONNECTIONS,
) -> VersionedTable:
    """Write a daily snapshot of the descriptor list so that downstream jobs need no database connection."""

    def write(draft: Draft) -> None:
        draft.replace(ROWS, read_descriptors(spark, table, database, connections))

    return VersionedTable(spark, f"{output}/{RAW_DESCRIPTORS.name}").commit(
        Run("extract", f"{table} {as_of}"), write
    )


def raw_descriptor_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full descriptor list from its stored snapshot."""
    return read_descriptors(spark, RAW_DESCRIPTORS.locate(spark, data_dir))

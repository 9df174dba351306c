"""Helpers for writing small test tables and comparing results."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from codemill.sources.tables import TABLES, Table


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(path: Path, table: Table, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in collect_records(rows))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "2GB"}) as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def fingerprints(directory: str) -> dict[Path, bytes]:
    """Return the SHA-256 digest of every file under ``directory``, keyed by path."""
    files = (path for path in local_path(directory).rglob("*") if path.is_file())
    return {path: hashlib.sha256(path.read_bytes()).digest() for path in files}


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value

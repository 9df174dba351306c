"""Use a SQL query as a source, running it against the raw database or stored snapshots of its tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from codemill.sources.database import as_subquery
from codemill.sources.tables import TABLES
from codemill.storage import StoragePath

# Selects each year's last addenda load, plus rows with a null load date. The broadcast side has one row per year.
YEAR_END_LOADS_SQL = """
SELECT /*+ BROADCAST(closing) */
    CAST(EXTRACT(YEAR FROM added_to_file_date) AS INTEGER) AS load_year,
    added_to_file_date, hcpcs_code, hcpcs_description, hcpcs_asc_excluded
FROM raw_asc_codes
LEFT JOIN (
    SELECT MAX(added_to_file_date) AS closing_day FROM raw_asc_codes GROUP BY EXTRACT(YEAR FROM added_to_file_date)
) closing ON added_to_file_date = closing_day
WHERE closing_day IS NOT NULL OR added_to_file_date IS NULL
"""


def query_stored_tables(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a Spark SQL query that references tables in ``data_dir`` by name. Leaves no temp views in the session."""
    referenced = (
        table
        for table in TABLES
        if re.search(rf"\b{table.name}\b", query, re.IGNORECASE)
    )
    existing = (
        table
        for table in referenced
        if StoragePath(spark, table.locate(spark, data_dir)).exists()
    )
    tables = {table.name: table.load(spark, data_dir) for table in existing}
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = as_subquery(query).replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM {subquery}", **tables)


def database_query_extract(
    spark: SparkSession, data_dir: str, query: str = YEAR_END_LOADS_SQL
) -> DataFrame:
    """Return the full result of a SQL query on the stored raw tables. Defaults to each year's last addenda load."""
    return query_stored_tables(spark, query, data_dir)

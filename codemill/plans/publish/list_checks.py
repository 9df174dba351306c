"""Reconcile the published code lists with each other and with the raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.stamps import in_effective_year
from codemill.operators.joins import lookup, anti_join
from codemill.operators.reshape import union_with_label
from codemill.plans import defaults
from codemill.plans.publish.list_source import (
    HAS_FULL_KEY,
    LIST_KEY,
    LIST_VALUES,
    effective_entries,
)
from codemill.sources.tables import (
    ONLINE_CODE_LIST,
    RAW_ANWEB_CODES,
    WAREHOUSE_CODE_LIST,
    YEAR_STAMP,
)


def compare_code_lists(warehouse: DataFrame, online: DataFrame) -> DataFrame:
    """Return keys that are missing from one list, have mismatched values, or differ only in row count."""
    value_counts = (
        union_with_label("list", {"warehouse": warehouse, "online": online})
        .groupBy(*LIST_KEY, *LIST_VALUES)
        .agg(
            F.expr("count_if(list = 'warehouse') AS warehouse"),
            F.expr("count_if(list = 'online') AS online"),
        )
    )
    drift = """CASE
        WHEN sum(online) = 0 THEN 'only_warehouse'
        WHEN sum(warehouse) = 0 THEN 'only_online'
        WHEN bool_or(warehouse = 0 OR online = 0) THEN 'values'
        WHEN sum(warehouse) <> sum(online) THEN 'copies'
    END"""
    compared = value_counts.groupBy(*LIST_KEY).agg(
        F.expr(drift).alias("drift"),
        F.sum("warehouse").alias("warehouse_rows"),
        F.sum("online").alias("online_rows"),
    )
    return compared.filter("drift IS NOT NULL")


def find_stale_rows(
    code_list: DataFrame, raw_anweb: DataFrame, as_of: date
) -> DataFrame:
    """Return the code list rows that a publish on ``as_of`` would not update, each with a ``reason``."""
    stale_rows = anti_join(code_list, effective_entries(raw_anweb, as_of), LIST_KEY)
    counts = raw_anweb.groupBy("hcpcs_code").agg(
        F.count_if(in_effective_year(YEAR_STAMP, as_of)).alias("current_rows")
    )
    reason = f"""CASE
        WHEN NOT ({HAS_FULL_KEY}) THEN 'null_key'
        WHEN current_rows > 0 THEN 'superseded'
        WHEN current_rows = 0 THEN 'withdrawn'
        ELSE 'unknown_code'
    END"""
    return lookup(stale_rows, counts, ["hcpcs_code"]).select(
        *code_list.columns, F.expr(reason).alias("reason")
    )


def code_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key that differs between the two published code lists, which should be identical."""
    return compare_code_lists(
        WAREHOUSE_CODE_LIST.load(spark, data_dir),
        ONLINE_CODE_LIST.load(spark, data_dir),
    )


def stale_published_rows(
    spark: SparkSession, data_dir: str, as_of: date = defaults.PUBLISH_DATE
) -> DataFrame:
    """Return warehouse rows that the next publish will not refresh. They remain because upserts never delete."""
    return find_stale_rows(
        WAREHOUSE_CODE_LIST.load(spark, data_dir),
        RAW_ANWEB_CODES.load(spark, data_dir),
        as_of,
    )

"""Reconcile the monthly addenda with the quarterly table and check them for internal conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import APPROVED_FLAG, normalize_code
from codemill.operators.joins import flag_matches, anti_join
from codemill.operators.reshape import count_duplicates, union_with_label
from codemill.plans.raw_views import (
    EXCLUDED,
    PAYABLE,
    get_daily_status,
    decode_status,
    with_load_year,
)
from codemill.sources.tables import RAW_ANWEB_CODES, RAW_ASC_CODES


def find_unmatched_codes(raw_asc: DataFrame, raw_anweb: DataFrame) -> DataFrame:
    """Return addenda codes missing from the quarterly table, flagging those that match after normalization."""
    code_counts = count_duplicates(raw_asc.select("hcpcs_code").dropna(), "row_count")
    unmatched = anti_join(code_counts, raw_anweb, ["hcpcs_code"]).withColumn(
        "repaired_code", normalize_code("hcpcs_code")
    )
    quarterly_codes = raw_anweb.selectExpr("hcpcs_code AS repaired_code")
    return flag_matches(
        unmatched, quarterly_codes, ["repaired_code"], "recovered"
    ).select("hcpcs_code", "repaired_code", "recovered", "row_count")


def find_listing_conflicts(raw_asc: DataFrame) -> DataFrame:
    """Return codes listed as both payable and excluded in the same load, with the number of such loads."""
    conflict_day = F.when(decode_status("status") == "both", F.col("load_day"))
    conflict_stats = (
        get_daily_status(raw_asc)
        .groupBy("hcpcs_code")
        .agg(
            F.count(conflict_day).alias("conflict_loads"),
            F.count("*").alias("listed_loads"),
            F.min(conflict_day).alias("first_conflict"),
            F.max(conflict_day).alias("last_conflict"),
        )
    )
    return conflict_stats.filter("conflict_loads > 0")


def reconcile_flags(raw_anweb: DataFrame, raw_asc: DataFrame) -> DataFrame:
    """Return codes that are flagged but not payable, or vice versa, for the years present in both tables."""
    quarterly = with_load_year(raw_anweb, "hcpcs_code", "asc_grp")
    monthly = raw_asc.select(
        F.year("added_to_file_date").alias("load_year"),
        "hcpcs_code",
        "hcpcs_asc_excluded",
    )
    combined = union_with_label("feed", {"anweb": quarterly, "asc": monthly}).dropna(
        subset=["load_year", "hcpcs_code"]
    )
    code_flags = combined.groupBy("load_year", "hcpcs_code").agg(
        F.expr("bool_or(feed = 'anweb') AS in_quarterly"),
        F.expr(f"bool_or(asc_grp <=> '{APPROVED_FLAG}') AS flagged"),
        F.expr(f"bool_or(hcpcs_asc_excluded <=> '{PAYABLE}') AS payable"),
        F.expr(f"bool_or(hcpcs_asc_excluded <=> '{EXCLUDED}') AS excluded"),
    )
    year_coverage = combined.groupBy("load_year").agg(
        F.expr("bool_or(feed = 'anweb') AND bool_or(feed = 'asc') AS shared")
    )
    finding_expr = """CASE
        WHEN flagged THEN IF(excluded, 'flagged_but_excluded', 'flagged_not_listed')
        ELSE IF(in_quarterly, 'payable_not_flagged', 'payable_unknown')
    END AS finding"""
    return (
        code_flags.filter("flagged <> payable")
        .join(F.broadcast(year_coverage.filter("shared")), "load_year")
        .selectExpr("load_year", "hcpcs_code", finding_expr)
    )


def asc_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addenda codes missing from the quarterly table, flagging mismatches caused only by formatting."""
    return find_unmatched_codes(
        RAW_ASC_CODES.load(spark, data_dir), RAW_ANWEB_CODES.load(spark, data_dir)
    )


def asc_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes listed as both payable and excluded in the same monthly load."""
    return find_listing_conflicts(RAW_ASC_CODES.load(spark, data_dir))


def asc_flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the quarterly surgery-center flag and the addenda's payable lists, by year."""
    return reconcile_flags(
        RAW_ANWEB_CODES.load(spark, data_dir), RAW_ASC_CODES.load(spark, data_dir)
    )

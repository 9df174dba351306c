"""Ambulatory surgery center (ASC) payment status history, from the monthly loads and the published table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import real_date
from codemill.operators.periods import (
    as_of_join,
    compare_with_previous_period,
    build_calendar,
    merge_spans,
    find_consecutive_runs,
)
from codemill.operators.reshape import max_row_per_key
from codemill.plans.raw_views import (
    PAYABLE,
    get_daily_status,
    get_dated_revisions,
    get_listings,
    decode_status,
)
from codemill.sources.tables import FINAL_ASC_CODES, RAW_ANWEB_CODES, RAW_ASC_CODES


def find_status_changes(raw_asc: DataFrame) -> DataFrame:
    """Return each code's status changes between consecutive load days, including changes to or from 'absent'."""
    calendar = build_calendar(get_listings(raw_asc), "load_day")
    return (
        compare_with_previous_period(
            get_daily_status(raw_asc), calendar, ["hcpcs_code"], "load_day", "status"
        )
        .filter("NOT old <=> new")
        .select(
            "hcpcs_code",
            "load_day",
            F.col("previous_period").alias("previous_day"),
            decode_status("old", otherwise="absent").alias("old_status"),
            decode_status("new", otherwise="absent").alias("new_status"),
        )
    )


def build_status_intervals(raw_asc: DataFrame) -> DataFrame:
    """Collapse each code's consecutive same-status loads into intervals. A load without the code ends an interval."""
    calendar = build_calendar(get_listings(raw_asc), "load_day")
    return find_consecutive_runs(
        get_daily_status(raw_asc), calendar, ["hcpcs_code", "status"], "load_day"
    ).select(
        "hcpcs_code",
        decode_status("status").alias("status"),
        F.col("first_period").alias("valid_from"),
        F.date_sub("following_period", 1).alias("valid_to"),
        F.col("period_count").alias("load_count"),
    )


def match_listings_to_revisions(raw_asc: DataFrame, raw_anweb: DataFrame) -> DataFrame:
    """As-of join each payable listing to the revision in effect on its load day, flagging terminated codes."""
    payable = (
        get_listings(raw_asc)
        .filter(F.col("hcpcs_asc_excluded") == PAYABLE)
        .select("hcpcs_code", "load_day")
    )
    revisions = get_dated_revisions(
        raw_anweb, real_date("term_dt").alias("term_dt"), "short_description"
    )
    versions = max_row_per_key(
        revisions,
        ["hcpcs_code", "act_eff_dt"],
        ["load_year", "term_dt", "short_description"],
    )
    state = "CASE WHEN act_eff_dt IS NULL THEN 'unknown' WHEN term_dt < load_day THEN 'ended' ELSE 'active' END"
    return as_of_join(
        payable.distinct(),
        versions.drop("load_year"),
        "hcpcs_code",
        "load_day",
        "act_eff_dt",
    ).select(
        "hcpcs_code",
        "load_day",
        F.expr(state).alias("state"),
        "act_eff_dt",
        "term_dt",
        "short_description",
    )


def merge_approval_periods(final_asc: DataFrame) -> DataFrame:
    """Merge each code's overlapping or adjacent approval periods.

    The end date is part of the merge key, so a termination is inserted alongside the open-ended row it should
    replace. Rows with the same begin date are therefore treated as one interval with their earliest end date.
    """
    intervals = (
        final_asc.filter("hcpc_cd IS NOT NULL AND hcpc_grp1_ind = 'Y'")
        .groupBy("hcpc_cd", real_date("hcpc_grp1_eff_dt").alias("period_begin"))
        .agg(F.min(real_date("hcpc_grp1_end_dt")).alias("period_end"))
        .filter("period_begin <= coalesce(period_end, period_begin)")
    )
    return merge_spans(intervals, "hcpc_cd", "period_begin", "period_end")


def asc_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that became payable, became excluded, or were added or removed in each addenda load."""
    return find_status_changes(RAW_ASC_CODES.load(spark, data_dir))


def asc_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's contiguous payable and excluded periods across the monthly loads."""
    return build_status_intervals(RAW_ASC_CODES.load(spark, data_dir))


def asc_listings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payable listing with the revision then in effect, to identify codes payable after termination."""
    return match_listings_to_revisions(
        RAW_ASC_CODES.load(spark, data_dir), RAW_ANWEB_CODES.load(spark, data_dir)
    )


def asc_coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's merged approval periods from the published ASC table."""
    return merge_approval_periods(FINAL_ASC_CODES.load(spark, data_dir))

"""Typed views of the raw tables, shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.functions.dates import is_year, real_date, year_number
from codemill.sources.tables import YEAR_STAMP

PAYABLE, EXCLUDED = "N", "Y"

# Status is a bitmask (1 = payable, 2 = excluded), so any number of listings can be aggregated with a bitwise OR.
_STATUS_BIT = f"IF(hcpcs_asc_excluded = '{PAYABLE}', 1, 2)"


def with_load_year(raw_anweb: DataFrame, *columns: Column | str) -> DataFrame:
    """Select an integer ``load_year`` and the given columns from quarterly rows with a valid year stamp."""
    return raw_anweb.filter(is_year(YEAR_STAMP)).select(
        F.col(YEAR_STAMP).try_cast("int").alias("load_year"), *columns
    )


def revisions(raw_anweb: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the code, parsed ``load_year`` and ``act_eff_dt`` (null if malformed), and the given columns."""
    return raw_anweb.filter("hcpcs_code IS NOT NULL").select(
        "hcpcs_code",
        year_number(YEAR_STAMP).alias("load_year"),
        real_date("act_eff_dt").alias("act_eff_dt"),
        *columns,
    )


def get_dated_revisions(raw_anweb: DataFrame, *columns: Column | str) -> DataFrame:
    """Return revisions with a valid load year and effective date, which excludes continuation lines."""
    return revisions(raw_anweb, *columns).filter(
        "load_year IS NOT NULL AND act_eff_dt IS NOT NULL"
    )


def get_listings(raw_asc: DataFrame) -> DataFrame:
    """Return addenda rows that list a code as payable or excluded and have a non-null ``load_day``."""
    flagged = raw_asc.filter(F.col("hcpcs_asc_excluded").isin(PAYABLE, EXCLUDED))
    return flagged.filter(
        "hcpcs_code IS NOT NULL AND added_to_file_date IS NOT NULL"
    ).selectExpr(
        "hcpcs_code",
        "added_to_file_date AS load_day",
        "hcpcs_asc_excluded",
        "hcpcs_description",
    )


def get_daily_status(raw_asc: DataFrame) -> DataFrame:
    """Aggregate addenda listings into one ``status`` bitmask per code and ``load_day``."""
    return (
        get_listings(raw_asc)
        .groupBy("hcpcs_code", "load_day")
        .agg(F.expr(f"bit_or({_STATUS_BIT}) AS status"))
    )


def decode_status(status_column: str, otherwise: str | None = None) -> Column:
    """Decode a status bitmask to 'payable', 'excluded' or 'both', returning ``otherwise`` for null."""
    bits = F.col(status_column)
    return (
        F.when(bits == 1, "payable")
        .when(bits == 2, "excluded")
        .when(bits == 3, "both")
        .otherwise(otherwise)
    )

"""Audit the year filters used for publishing and report malformed year stamps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import is_year, year_number
from codemill.functions.stamps import ROLLOVER_MONTH, in_effective_year, in_recent_years
from codemill.operators.reshape import count_duplicates
from codemill.plans import defaults
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES, YEAR_STAMP

PUBLISHED_FIELDS = (
    "hcpcs_code",
    YEAR_STAMP,
    "short_description",
    "asc_grp",
    "asc_dt",
    "term_dt",
    "add_dt",
    "act_eff_dt",
)


def find_malformed_year_rows(raw_anweb: DataFrame) -> DataFrame:
    """Return the published columns of rows with a null or malformed year, with duplicate counts in ``copies``."""
    return count_duplicates(
        raw_anweb.filter(~is_year(YEAR_STAMP).eqNullSafe(True)).select(
            *PUBLISHED_FIELDS
        )
    )


def report_malformed_years(
    spark: SparkSession, raw_anweb: str, output: str
) -> VersionedTable:
    """Write the rows excluded from publishing because their year stamp is not four digits."""

    def write(draft: Draft) -> None:
        draft.replace(
            ROWS, find_malformed_year_rows(RAW_ANWEB_CODES.read(spark, raw_anweb))
        )

    return VersionedTable(spark, f"{output}/malformed_years").commit(
        Run.over(spark, "report", [raw_anweb]), write
    )


def audit_year_filters(raw_anweb: DataFrame, year: int) -> DataFrame:
    """Count rows and codes per year stamp, and flag the filters it passes just before and after the year's rollover."""
    rollover = date(year, ROLLOVER_MONTH, 1)
    filters = {
        "in_recent_years": in_recent_years(YEAR_STAMP, rollover),
        "effective_in_july": in_effective_year(
            YEAR_STAMP, rollover - timedelta(days=1)
        ),
        "effective_in_august": in_effective_year(YEAR_STAMP, rollover),
    }
    counts = raw_anweb.groupBy(YEAR_STAMP).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("hcpcs_code").alias("code_count"),
    )
    return counts.select(
        YEAR_STAMP,
        year_number(YEAR_STAMP).alias("year_number"),
        "row_count",
        "code_count",
        *(
            predicate.eqNullSafe(True).alias(name)
            for name, predicate in filters.items()
        ),
    )


def year_filter_audit(
    spark: SparkSession, data_dir: str, year: int = defaults.PUBLISH_DATE.year
) -> DataFrame:
    """Report which year stamps each publish accepts before and after the August rollover."""
    return audit_year_filters(RAW_ANWEB_CODES.load(spark, data_dir), year)

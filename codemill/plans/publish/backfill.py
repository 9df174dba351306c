"""Backfill a code list from scratch, as if every year's publish had run in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.stamps import in_years
from codemill.operators.reshape import count_duplicates
from codemill.plans import defaults
from codemill.plans.publish.list_source import (
    HAS_FULL_KEY,
    LIST_KEY,
    PRECEDENCE,
    list_entries,
)
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES, YEAR_STAMP

NULL_KEYS = "null_keys"


def replay_publishes(entries: DataFrame) -> DataFrame:
    """Return each key's latest published values, first and last publish year, and publish count.

    Each publish overwrites all values, so the result is the highest-precedence entry in the key's latest
    year. A single aggregation finds it, regardless of the number of years.
    """
    year = F.col(YEAR_STAMP).try_cast("int")
    published = entries.groupBy(*LIST_KEY).agg(
        F.max(F.struct(year.alias("year"), *PRECEDENCE)).alias("last"),
        F.collect_set(year).alias("years"),
    )
    return published.selectExpr(
        "hcpcs_code",
        "hcpcs_description",
        "last.hcpcs_group",
        "hcpcs_group_begin_dt",
        "last.hcpcs_group_end_dt",
        "added_to_file_date",
        "array_min(years) AS first_year",
        "last.year AS last_year",
        "bigint(size(years)) AS publish_count",
    )


def backfill_code_list(
    spark: SparkSession, raw_anweb: str, output: str, first_year: int, last_year: int
) -> VersionedTable:
    """Rebuild the code list for the given years; entries with a null key column go to the ``null_keys`` part."""

    def write(draft: Draft) -> None:
        entries = list_entries(RAW_ANWEB_CODES.read(spark, raw_anweb))
        entries = entries.filter(in_years(YEAR_STAMP, first_year, last_year))
        valid_entries = entries.filter(HAS_FULL_KEY)
        null_key_entries = entries.filter(f"NOT ({HAS_FULL_KEY})")
        draft.replace_all(
            {
                ROWS: replay_publishes(valid_entries),
                NULL_KEYS: count_duplicates(null_key_entries),
            }
        )

    run = Run.over(spark, "backfill", [raw_anweb], first_year, last_year)
    return VersionedTable(spark, f"{output}/rebuilt_code_list").commit(run, write)


def publish_backfill(
    spark: SparkSession,
    data_dir: str,
    first_year: int = defaults.FIRST_YEAR,
    last_year: int = defaults.LAST_YEAR,
) -> DataFrame:
    """Run the backfill for a range of years and return the rebuilt code list."""
    raw_anweb = RAW_ANWEB_CODES.locate(spark, data_dir)
    return backfill_code_list(
        spark, raw_anweb, create_scratch_dir(spark, "backfill"), first_year, last_year
    ).read()

"""Lookup tables derived from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import is_procedure_code
from codemill.functions.text import ascii_upper, trim_white_space
from codemill.layouts import QUARTERLY_FIELDS
from codemill.operators.joins import lookup
from codemill.operators.reshape import union_by_name
from codemill.plans import defaults
from codemill.plans.publish.list_source import effective_entries
from codemill.plans.raw_views import (
    EXCLUDED,
    PAYABLE,
    get_listings,
    revisions,
    with_load_year,
)
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, FileLayout, Run, VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES, RAW_ASC_CODES, RAW_DESCRIPTORS

# Numbered columns such as price1 to price4: an attribute name followed by a one-digit slot number.
SLOT_COLUMNS = tuple(field for field in QUARTERLY_FIELDS if field[-1].isdigit())


def combine_code_tables(
    raw_anweb: DataFrame, raw_asc: DataFrame, descriptors: DataFrame
) -> DataFrame:
    """Return one row per five-character code, with its description and a presence flag for each source.

    The description is the latest non-empty one from the highest-priority source. The tables are
    unioned and aggregated once to avoid joins.
    """
    sources_by_priority = {
        "anweb": revisions(raw_anweb, F.col("short_description").alias("text")),
        "asc": raw_asc.selectExpr(
            "hcpcs_code",
            "added_to_file_date AS act_eff_dt",
            "hcpcs_description AS text",
        ),
        "descriptors": descriptors.selectExpr(
            "hcpc AS hcpcs_code", "descriptor AS text"
        ),
    }
    source_names = list(sources_by_priority)
    combined = union_by_name(
        df.withColumn("trust", F.lit(-rank))
        for rank, df in enumerate(sources_by_priority.values())
    )
    source_flags = {
        f"in_{name}": F.bool_or(F.col("trust") == -rank)
        for rank, name in enumerate(source_names)
    }
    return (
        combined.groupBy(
            ascii_upper(trim_white_space("hcpcs_code")).alias("hcpcs_code")
        )
        .agg(
            F.expr(
                "max(IF(text <> '', struct(trust, load_year, act_eff_dt, text), NULL)) AS best"
            ),
            *(flag.alias(name) for name, flag in source_flags.items()),
        )
        .filter(is_procedure_code("hcpcs_code"))
        .select(
            "hcpcs_code",
            F.col("best.text").alias("description"),
            F.get(F.lit(source_names), -F.col("best.trust")).alias(
                "description_source"
            ),
            *source_flags,
        )
    )


def write_code_master(
    spark: SparkSession, raw_anweb: str, raw_asc: str, descriptors: str, output: str
) -> VersionedTable:
    """Write the lookup table of all five-character codes as Parquet, each file sorted by code."""

    def write(draft: Draft) -> None:
        master = combine_code_tables(
            RAW_ANWEB_CODES.read(spark, raw_anweb),
            RAW_ASC_CODES.read(spark, raw_asc),
            RAW_DESCRIPTORS.read(spark, descriptors),
        )
        draft.replace(ROWS, master, FileLayout(sort_by=["hcpcs_code"]))

    run = Run.over(spark, "master", [raw_anweb, raw_asc, descriptors])
    return VersionedTable(spark, f"{output}/code_master").commit(run, write)


def unpivot_attributes(raw_anweb: DataFrame) -> DataFrame:
    """Unpivot to one row per code, attribute and value, with its lowest slot and its load year range and count."""
    slots = with_load_year(
        raw_anweb.filter("hcpcs_code IS NOT NULL"),
        "hcpcs_code",
        F.posexplode(F.array(*SLOT_COLUMNS)).alias("place", "value"),
    )
    col_name = F.get(F.lit(list(SLOT_COLUMNS)), F.col("place"))
    attribute = F.left(col_name, F.length(col_name) - 1)
    slot = F.right(col_name, F.lit(1)).cast("int")
    return (
        slots.filter("value <> ''")
        .groupBy("hcpcs_code", attribute.alias("attribute"), "value")
        .agg(
            F.min(slot).alias("first_slot"),
            F.min("load_year").alias("first_year"),
            F.max("load_year").alias("last_year"),
            F.count_distinct("load_year").alias("year_count"),
        )
    )


def add_asc_status(raw_anweb: DataFrame, raw_asc: DataFrame, as_of: date) -> DataFrame:
    """Return the effective year's codes and descriptions, with the ASC status from each code's latest load."""
    entries = (
        effective_entries(raw_anweb, as_of)
        .filter("hcpcs_code IS NOT NULL AND hcpcs_description IS NOT NULL")
        .groupBy("hcpcs_code", "hcpcs_description")
        .agg(F.expr("IF(count(hcpcs_group) > 0, 'Y', NULL) AS hcpcs_group"))
    )
    latest_load_dates = (
        get_listings(raw_asc)
        .groupBy("hcpcs_code")
        .agg(
            F.max("load_day").alias("last_listed"),
            F.expr(
                f"max(load_day) FILTER (WHERE hcpcs_asc_excluded = '{PAYABLE}') AS last_payable"
            ),
            F.expr(
                f"max(load_day) FILTER (WHERE hcpcs_asc_excluded = '{EXCLUDED}') AS last_excluded"
            ),
        )
    )
    status_expr = """CASE
        WHEN last_payable = last_excluded THEN 'both'
        WHEN last_payable = last_listed THEN 'payable'
        WHEN last_excluded = last_listed THEN 'excluded'
        ELSE 'unlisted'
    END"""
    return lookup(entries, latest_load_dates, ["hcpcs_code"]).select(
        *entries.columns, F.expr(status_expr).alias("asc_status"), "last_listed"
    )


def code_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every five-character code in the three raw tables, with its preferred description."""
    inputs = (
        table.locate(spark, data_dir)
        for table in (RAW_ANWEB_CODES, RAW_ASC_CODES, RAW_DESCRIPTORS)
    )
    return write_code_master(spark, *inputs, create_scratch_dir(spark, "master")).read()


def code_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the quarterly table's numbered column groups into searchable rows."""
    return unpivot_attributes(RAW_ANWEB_CODES.load(spark, data_dir))


def code_list_with_asc_status(
    spark: SparkSession, data_dir: str, as_of: date = defaults.PUBLISH_DATE
) -> DataFrame:
    """Return the effective year's code list with the latest addenda status of each code."""
    return add_asc_status(
        RAW_ANWEB_CODES.load(spark, data_dir),
        RAW_ASC_CODES.load(spark, data_dir),
        as_of,
    )

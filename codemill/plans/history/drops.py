"""Union and diff the quarterly data drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.cells import cell_values
from codemill.functions.codes import has_code_length
from codemill.functions.dates import date_cell_value, strip_point_zero
from codemill.functions.text import fingerprint
from codemill.layouts import DATE_FIELDS, QUARTERLY, QUARTERLY_FIELDS
from codemill.operators.periods import compare_with_previous_period, build_calendar
from codemill.operators.reshape import convert_columns
from codemill.operators.sheets import coded_drop_rows
from codemill.session import checkpoint
from codemill.sources.tables import ANWEB_SHEET_ROWS

VERSION_KEY = ("hcpcs_code", "short_description", "act_eff_dt")
TEXT_FIELDS = tuple(
    field for field in QUARTERLY_FIELDS if field not in ("hcpcs_code", *DATE_FIELDS)
)


def union_drops(anweb_rows: DataFrame) -> DataFrame:
    """Return one row per code version, with its first and last drop and its drop and workbook counts."""
    rows = coded_drop_rows(anweb_rows, ["short_description", "act_eff_dt"]).filter(
        "short_description IS NOT NULL"
    )
    occurrences = (
        convert_columns(rows, ["act_eff_dt"], date_cell_value)
        .select(*VERSION_KEY, "drop_month", "path")
        .distinct()
    )
    versions = occurrences.groupBy(*VERSION_KEY).agg(
        F.collect_set("drop_month").alias("drops"), F.count("*").alias("workbook_count")
    )
    return versions.select(
        *VERSION_KEY,
        F.array_min("drops").alias("first_drop"),
        F.array_max("drops").alias("last_drop"),
        F.size("drops").cast("bigint").alias("drop_count"),
        "workbook_count",
    )


def diff_drops(anweb_rows: DataFrame) -> DataFrame:
    """Return the codes in each drop whose set of rows differs from the previous drop.

    Each row's 45 cells are hashed into a fingerprint before any checkpoint or shuffle.
    """
    text_values = cell_values(
        (QUARTERLY.positions[field] for field in TEXT_FIELDS), QUARTERLY.missing
    )
    hashed = checkpoint(
        coded_drop_rows(anweb_rows, DATE_FIELDS)
        .filter(has_code_length("hcpcs_code"))
        .withColumn(
            "content",
            F.concat(text_values, F.array(*map(strip_point_zero, DATE_FIELDS))),
        )
        .select(
            "drop_month",
            "hcpcs_code",
            fingerprint("content").alias("line"),
            F.lit(True).alias("present"),
        )
    )
    change_type = "CASE WHEN count(old) = 0 THEN 'added' WHEN count(new) = 0 THEN 'removed' ELSE 'changed' END"
    return (
        compare_with_previous_period(
            hashed,
            build_calendar(hashed, "drop_month"),
            ["hcpcs_code", "line"],
            "drop_month",
            "present",
        )
        .groupBy(
            "drop_month", F.col("previous_period").alias("previous_month"), "hcpcs_code"
        )
        .agg(
            F.expr(change_type).alias("change"),
            F.expr("count_if(old IS NULL) AS tuples_added"),
            F.expr("count_if(new IS NULL) AS tuples_removed"),
        )
        .filter("tuples_added + tuples_removed > 0")
    )


def quarter_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct code versions across all quarterly drops, each with its first and last drop."""
    return union_drops(ANWEB_SHEET_ROWS.load(spark, data_dir))


def quarterly_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes added, removed or changed in each quarterly drop."""
    return diff_drops(ANWEB_SHEET_ROWS.load(spark, data_dir))

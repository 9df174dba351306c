"""Data quality rules for validating raw quarterly rows before they are published."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import APPROVED_FLAG, is_code_or_modifier
from codemill.functions.dates import MISSING_DATE_TEXT, is_year, real_date
from codemill.layouts import DATE_FIELDS
from codemill.operators.reshape import count_duplicates
from codemill.plans.feeds.output import QUARANTINE
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES, YEAR_STAMP


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result does not count as a violation."""
    dates = {field: real_date(field) for field in DATE_FIELDS}
    return {
        "bad_code": F.isnull("hcpcs_code") | ~is_code_or_modifier("hcpcs_code"),
        "bad_year": F.isnull(YEAR_STAMP) | ~is_year(YEAR_STAMP),
        "bad_date": reduce(
            or_,
            (
                (F.col(field) != MISSING_DATE_TEXT) & dates[field].isNull()
                for field in DATE_FIELDS
            ),
        ),
        "ends_before_added": dates["term_dt"] < dates["add_dt"],
        "flag_without_date": (F.col("asc_grp") == APPROVED_FLAG)
        & dates["asc_dt"].isNull(),
    }


def split_by_rules(raw_anweb: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Invalid rows list their violations in ``broken_rules``."""
    violations = build_violation_conditions()
    is_invalid = reduce(or_, violations.values()).eqNullSafe(True)
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return raw_anweb.filter(~is_invalid), raw_anweb.filter(is_invalid).withColumn(
        "broken_rules", violated_rules
    )


def screen_raw_table(
    spark: SparkSession, raw_anweb: str, output: str
) -> VersionedTable:
    """Write the valid raw quarterly rows and route invalid rows to ``quarantine`` with the rules they violate."""

    def write_validated_rows(draft: Draft) -> None:
        valid_rows, invalid_rows = split_by_rules(
            RAW_ANWEB_CODES.read(spark, raw_anweb)
        )
        draft.replace_all({ROWS: valid_rows, QUARANTINE: invalid_rows})

    run = Run.over(spark, "screening", [raw_anweb])
    return VersionedTable(spark, f"{output}/screened_anweb_codes").commit(
        run, write_validated_rows
    )


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by code and violated rule."""
    table = screen_raw_table(
        spark,
        RAW_ANWEB_CODES.locate(spark, data_dir),
        create_scratch_dir(spark, "screening"),
    )
    violations = table.read(QUARANTINE).select(
        "hcpcs_code", F.explode("broken_rules").alias("rule")
    )
    return count_duplicates(violations, "row_count")

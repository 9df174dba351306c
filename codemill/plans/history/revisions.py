"""Revision history of each code across all quarterly loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codemill.functions.dates import real_date
from codemill.operators.reshape import count_duplicates, max_row_per_key, union_by_name
from codemill.plans import defaults
from codemill.plans.raw_views import get_dated_revisions
from codemill.sources.tables import RAW_ANWEB_CODES

NO_SERVICE_CLASS = "none"


def build_description_history(raw_anweb: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each code's short description. Later loads override earlier ones.

    The window input is one row per code and effective date, regardless of how many raw rows the code has.
    """
    revisions = get_dated_revisions(raw_anweb, "short_description").filter(
        "short_description IS NOT NULL"
    )
    latest_per_day = max_row_per_key(
        revisions, ["hcpcs_code", "act_eff_dt"], ["load_year", "short_description"]
    )
    code_window = Window.partitionBy("hcpcs_code").orderBy("act_eff_dt")
    return (
        latest_per_day.withColumn(
            "before", F.lag("short_description").over(code_window)
        )
        .filter("NOT before <=> short_description")
        .select(
            "hcpcs_code",
            F.row_number().over(code_window).alias("version_no"),
            "short_description",
            F.col("act_eff_dt").alias("valid_from"),
            F.date_sub(F.lead("act_eff_dt").over(code_window), 1).alias("valid_to"),
        )
    )


def codes_in_force(raw_anweb: DataFrame, day: date) -> DataFrame:
    """Return each code's latest revision as of ``day``, unless its termination date is before ``day``."""
    # Valid ISO dates sort lexicographically, and a string predicate can be pushed down to the scan.
    effective_rows = raw_anweb.filter(F.col("act_eff_dt") <= day.isoformat())
    detail_columns = ["short_description", "cov", "asc_grp"]
    revisions = get_dated_revisions(
        effective_rows, real_date("term_dt").alias("term_dt"), *detail_columns
    )
    return (
        max_row_per_key(
            revisions,
            ["hcpcs_code"],
            ["act_eff_dt", "load_year", "term_dt", *detail_columns],
        )
        .filter(F.isnull("term_dt") | (F.col("term_dt") >= day))
        .select("hcpcs_code", *detail_columns, "act_eff_dt", "term_dt")
    )


def find_backdated_revisions(raw_anweb: DataFrame) -> DataFrame:
    """Return late-arriving revisions, first loaded after both their effective year and their code's first load year."""
    first_loads = (
        get_dated_revisions(raw_anweb)
        .groupBy("hcpcs_code", "act_eff_dt")
        .agg(F.min("load_year").alias("first_year"))
    )
    code_first_year = F.min("first_year").over(Window.partitionBy("hcpcs_code"))
    return (
        first_loads.withColumn(
            "due_year", F.greatest(F.year("act_eff_dt"), code_first_year)
        )
        .filter("first_year > due_year")
        .selectExpr(
            "hcpcs_code",
            "act_eff_dt",
            "due_year",
            "first_year",
            "first_year - due_year AS years_late",
        )
    )


def count_turnover(raw_anweb: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count codes added, terminated and active at year end per year and service class; a null class is the total."""
    codes = (
        raw_anweb.filter("hcpcs_code IS NOT NULL")
        .groupBy("hcpcs_code")
        .agg(
            F.min(real_date("add_dt")).alias("added"),
            F.max(real_date("term_dt")).alias("ended"),
            F.coalesce(F.max("betos"), F.lit(NO_SERVICE_CLASS)).alias("service_class"),
        )
    )
    # Termination dates are inclusive, so a code terminated on 31 December only lapses the following year.
    lifespans = codes.filter("added IS NOT NULL").selectExpr(
        "service_class",
        "year(added) AS added",
        "year(ended) AS ended",
        "year(date_add(ended, 1)) AS lapsed",
    )
    conditions = {
        "codes_added": "added = calendar_year",
        "codes_ended": "ended = calendar_year",
        "codes_in_force": "added <= calendar_year AND (lapsed IS NULL OR lapsed > calendar_year)",
    }
    zero_total = raw_anweb.sparkSession.range(1).selectExpr("0L AS codes")
    return (
        union_by_name([count_duplicates(lifespans, "codes"), zero_total])
        .withColumn("service_class", F.expr("explode(array(service_class, NULL))"))
        .withColumn(
            "calendar_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .groupBy("calendar_year", "service_class")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, codes, 0))").alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's effective-dated short description history, including backdated revisions."""
    return build_description_history(RAW_ANWEB_CODES.load(spark, data_dir))


def code_snapshot(
    spark: SparkSession, data_dir: str, day: date = defaults.SNAPSHOT_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the codes in effect on ``day``, based on all data loaded so far."""
    return codes_in_force(RAW_ANWEB_CODES.load(spark, data_dir), day)


def backdated_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that arrived a year or more late, invalidating the lists published in the meantime."""
    return find_backdated_revisions(RAW_ANWEB_CODES.load(spark, data_dir))


def code_turnover(
    spark: SparkSession,
    data_dir: str,
    first_year: int = defaults.FIRST_YEAR,
    last_year: int = defaults.LAST_YEAR,
) -> DataFrame:
    """Return counts of added, terminated and active codes per year and service class, with yearly totals."""
    return count_turnover(RAW_ANWEB_CODES.load(spark, data_dir), first_year, last_year)

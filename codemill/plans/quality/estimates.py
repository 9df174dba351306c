"""Approximate statistics computed with sketches, whose size is bounded regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.dates import real_date
from codemill.operators.joins import all_not_null
from codemill.operators.reshape import union_by_name
from codemill.plans.raw_views import with_load_year
from codemill.session import create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_COLUMNS = {
    "codes": ("hcpcs_code",),
    "descriptions": ("hcpcs_code", "short_description"),
}

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
OPEN_END_DATE = "9999-12-31"

FREQUENT_VALUE_COLUMNS = (
    "hcpcs_code",
    "short_description",
    "add_dt",
    "act_eff_dt",
    "term_dt",
)


def summarise_years(spark: SparkSession, raw_anweb: str, output: str) -> VersionedTable:
    """Write the row count and HLL sketches of distinct codes and descriptions for each load year."""

    def write_summaries(draft: Draft) -> None:
        df = with_load_year(
            RAW_ANWEB_CODES.read(spark, raw_anweb), "hcpcs_code", "short_description"
        )
        # Hash the values first because the sketch ignores empty strings.
        sketches = (
            F.hll_sketch_agg(
                F.when(F.expr(all_not_null(columns)), F.xxhash64(*columns)), SKETCH_BITS
            ).alias(name)
            for name, columns in SKETCH_COLUMNS.items()
        )
        draft.replace(
            ROWS,
            df.groupBy("load_year").agg(F.count("*").alias("row_count"), *sketches),
        )

    return VersionedTable(spark, f"{output}/year_summaries").commit(
        Run.over(spark, "summary", [raw_anweb]), write_summaries
    )


def estimate_distinct(summaries: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Merge yearly summaries into total row counts and approximate distinct counts across years."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCH_COLUMNS
    )
    return summaries.groupBy(*group_by).agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"), *estimates
    )


def estimate_lifetimes(raw_anweb: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from a code's addition to its termination, per service class."""
    terminated = raw_anweb.filter(
        f"hcpcs_code IS NOT NULL AND term_dt < '{OPEN_END_DATE}' AND add_dt <= term_dt"
    )
    lifetimes = (
        terminated.select(
            "hcpcs_code",
            "betos",
            real_date("add_dt").alias("added"),
            real_date("term_dt").alias("ended"),
        )
        .dropna(subset=["added", "ended"])
        .distinct()
    )
    class_stats = lifetimes.groupBy("betos").agg(
        F.count("*").alias("lifetime_count"),
        F.percentile_approx(
            F.datediff("ended", "added"), list(QUANTILES.values())
        ).alias("days"),
    )
    quantiles = (
        F.get("days", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return class_stats.select("betos", "lifetime_count", *quantiles)


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each column with their approximate counts.

    Values found in at least the fraction ``support`` of a column's non-null rows are always included,
    and those below half of that are always excluded. A frequent-items sketch with m counters has an
    error of at most 3.5 / m of the row count, here less than ``support / 20``. The cutoff is the
    midpoint of the two thresholds.
    """
    top_k = int(2 / support)
    num_counters = int(100 / support)
    sketches = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(value, {top_k}, {num_counters}) AS top"),
        )
    )
    return (
        sketches.select("column_name", "total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * 0.75 * support)
        .selectExpr("column_name", "item AS value", "count AS approx_count")
    )


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct code and description counts per load year, plus an overall row with a null year."""
    raw_anweb_path = RAW_ANWEB_CODES.locate(spark, data_dir)
    summaries = summarise_years(
        spark, raw_anweb_path, create_scratch_dir(spark, "summaries")
    ).read()
    return union_by_name(
        [estimate_distinct(summaries, ["load_year"]), estimate_distinct(summaries)]
    )


def approx_code_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lifetimes of terminated codes per service class."""
    return estimate_lifetimes(RAW_ANWEB_CODES.load(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FREQUENT_VALUE_COLUMNS
) -> DataFrame:
    """Estimate the most frequent codes, descriptions and dates in the raw quarterly table."""
    return estimate_frequent_values(RAW_ANWEB_CODES.load(spark, data_dir), columns)

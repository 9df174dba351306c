"""Tests that sketch estimates stay within their stated error bounds on inputs that exceed the sketch capacity."""

from collections import Counter
from datetime import date, timedelta

import pytest

from codemill.plans.quality.estimates import (
    QUANTILES,
    FREQUENT_VALUE_COLUMNS,
    approx_code_lifetimes,
    approx_distinct_by_year,
    approx_frequent_values,
    estimate_distinct,
    summarise_years,
)
from tests.support.tables import run_sql, write_tables

DISTINCT_COUNTS_SQL = """
    SELECT
        clndr_hcpcs_yr_num::INTEGER AS load_year, count(*) AS row_count, count(DISTINCT hcpcs_code) AS codes,
        count(DISTINCT (hcpcs_code, short_description))
            FILTER (hcpcs_code || short_description IS NOT NULL) AS descriptions
    FROM raw_anweb_codes
    WHERE clndr_hcpcs_yr_num SIMILAR TO '{years}'
    GROUP BY ROLLUP (load_year)"""


@pytest.fixture(scope="module")
def raw_rows(odd_rows):
    """Combine the edge-case rows with many regular rows, some with description frequencies near 1% or 0.5%."""
    descriptions = [
        *["just frequent"] * 620,
        *["just rare"] * 290,
        *[""] * 5000,
        *(f"text {n}" for n in range(54_090)),
    ]
    regular_rows = [
        {
            "hcpcs_code": f"{n % 45_000:05d}",
            "clndr_hcpcs_yr_num": str(2014 + n // 20_000),
            "short_description": descriptions[n * 7 % len(descriptions)],
            "betos": [None, "B2Q"][n % 2],
            "add_dt": "2000-01-01",
            "term_dt": str(date(2000, 1, 1) + timedelta(n * n // 40_000)),
        }
        for n in range(len(descriptions))
    ]
    return regular_rows + odd_rows["raw_anweb_codes"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, raw_rows):
    return write_tables(tmp_path_factory.mktemp("many"), {"raw_anweb_codes": raw_rows})


def assert_close(estimate, exact: dict) -> None:
    assert estimate.row_count == exact["row_count"]
    assert estimate.approx_codes == pytest.approx(exact["codes"], rel=0.05, abs=2)
    assert estimate.approx_descriptions == pytest.approx(
        exact["descriptions"], rel=0.05, abs=2
    )


def test_distinct_counts_per_year_and_overall(spark, data_dir):
    exact = {
        row["load_year"]: row
        for row in run_sql(
            DISTINCT_COUNTS_SQL.format(years="[0-9]{4}"), data_dir
        ).to_pylist()
    }
    estimates = approx_distinct_by_year(spark, data_dir).collect()
    assert Counter(row.load_year for row in estimates) == Counter(list(exact))
    for estimate in estimates:
        assert_close(estimate, exact[estimate.load_year])


def test_stored_sketches_merge_across_year_range(spark, data_dir, output):
    summaries_df = summarise_years(
        spark, f"{data_dir}/raw_anweb_codes.parquet", output
    ).read()
    exact = {
        row["load_year"]: row
        for row in run_sql(
            DISTINCT_COUNTS_SQL.format(years="201[456]"), data_dir
        ).to_pylist()
    }
    assert_close(
        estimate_distinct(
            summaries_df.filter("load_year BETWEEN 2014 AND 2016")
        ).first(),
        exact[None],
    )


def test_lifetime_quantiles_are_within_rank_error_bound(spark, data_dir):
    lifetimes_sql = r"""
        SELECT betos, list_sort(list(ended - added)) AS days
        FROM (
            SELECT DISTINCT hcpcs_code, betos, try_cast(add_dt AS DATE) AS added, try_cast(term_dt AS DATE) AS ended
            FROM raw_anweb_codes
            WHERE hcpcs_code IS NOT NULL AND add_dt || '/' || term_dt SIMILAR TO '\d{4}-\d\d-\d\d/\d{4}-\d\d-\d\d'
        )
        WHERE added BETWEEN '0001-01-01' AND ended AND ended < '9999-12-31'
        GROUP BY betos"""
    exact = {
        row["betos"]: row["days"]
        for row in run_sql(lifetimes_sql, data_dir).to_pylist()
    }
    estimates = approx_code_lifetimes(spark, data_dir).collect()
    assert {row.betos: row.lifetime_count for row in estimates} == {
        betos: len(days) for betos, days in exact.items()
    }
    for estimate in estimates:
        days = exact[estimate.betos]
        rank_tolerance = len(days) / 100 + 1
        for name, quantile in QUANTILES.items():
            acceptable_values = [
                value
                for rank, value in enumerate(days, 1)
                if abs(rank - quantile * len(days)) <= rank_tolerance
            ]
            assert estimate[name] in acceptable_values


def test_frequent_values_are_found_and_rare_values_are_excluded(
    spark, data_dir, raw_rows
):
    estimates = approx_frequent_values(spark, data_dir).collect()
    for column in FREQUENT_VALUE_COLUMNS:
        exact_counts = Counter(
            row[column] for row in raw_rows if row.get(column) is not None
        )
        approx_counts = {
            row.value: row.approx_count
            for row in estimates
            if row.column_name == column
        }
        total = exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= total / 100
        } <= approx_counts.keys()
        for value, estimate in approx_counts.items():
            assert (
                exact_counts[value]
                >= total / 200
                >= abs(estimate - exact_counts[value])
            )

"""Tests for physical plan properties that only matter at scale, where small test results would hide a regression."""

import re

import pytest
from codemill.operators.reshape import union_by_name
from codemill.operators.sheets import read_quarterly
from codemill.operators.workbooks import Workbooks
from codemill.plans.defaults import PUBLISH_DATE
from codemill.plans.feeds.landing import land_workbooks
from codemill.plans.feeds.quarterly import build_anweb_codes
from codemill.plans.feeds.validated import split_typed_codes
from codemill.plans.quality.profiles import column_value_counts, term_date_profile
from codemill.plans.quality.rules import split_by_rules
from codemill.sources.tables import ANWEB_SHEET_ROWS, RAW_ANWEB_CODES, WORKBOOK_FILES
from codemill.sources.workbooks import inspect_workbooks
from tests.support.sessions import get_explain_output, settings

# The JVM does not JIT-compile methods larger than this many bytes, so they are interpreted for every row.
JIT_METHOD_SIZE_LIMIT = 8000


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_scanned_columns(plan: str) -> int:
    return sum(
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    )


def test_quarterly_feed_shuffles_once_when_input_exceeds_broadcast_threshold(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_explain_output(
            build_anweb_codes(
                read_quarterly(ANWEB_SHEET_ROWS.load(spark, sample_dir)).data_rows
            )
        )
    assert count_shuffles(plan) == 1 and "Python" not in plan


@pytest.mark.parametrize("query", [term_date_profile, column_value_counts])
def test_ranking_windows_are_partitioned_by_range(spark, sample_dir, query):
    windows = re.findall(
        r"(\w+)\((\w*)[^()]*\) windowspecdefinition\((\w+)",
        get_explain_output(query(spark, sample_dir)),
    )
    partition_keys = {
        partition_key
        for *function, partition_key in windows
        if function != ["sum", "_size"]
    }
    assert partition_keys == {"_range"}


def test_selecting_new_workbooks_prunes_partitions_without_shuffle(
    spark, sample_dir, output
):
    landed_table = land_workbooks(
        spark, WORKBOOK_FILES.locate(spark, sample_dir), output
    )
    sheet_rows_df = ANWEB_SHEET_ROWS.read(spark, landed_table.location, partitions=True)
    latest_workbook = Workbooks(sheet_rows_df.selectExpr("max(path) AS path"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plans = [
            get_explain_output(latest_workbook.rows_in(df))
            for df in (sheet_rows_df, WORKBOOK_FILES.load(spark, sample_dir))
        ]
    assert all(
        count_shuffles(plan) == 0 and "StringStartsWith(path,data/2021/07/)" in plan
        for plan in plans
    )
    assert re.search("PartitionFilters: .*drop_year", plans[0])


def test_workbooks_are_repartitioned_regardless_of_input_file_count(
    spark, sample_dir, output
):
    files_df = WORKBOOK_FILES.load(spark, sample_dir)
    union_by_name([files_df] * 4).write.option("maxRecordsPerFile", 1).parquet(output)
    assert [
        count_shuffles(get_explain_output(inspect_workbooks(df)))
        for df in (files_df, spark.read.parquet(output))
    ] == [1, 1]


def test_wide_plan_codegen_stays_within_jit_method_size_limit(spark, sample_dir):
    sheet_rows_df = ANWEB_SHEET_ROWS.load(spark, sample_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        wide_dfs = [
            build_anweb_codes(read_quarterly(sheet_rows_df).data_rows),
            *split_typed_codes(sheet_rows_df),
            *split_by_rules(RAW_ANWEB_CODES.load(spark, sample_dir)),
        ]
        for df in wide_dfs:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT

"""Tests for the publish jobs and the end-to-end release: rejections, restarts, rollback and idempotency."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from codemill.operators import sheets
from codemill.operators.reshape import union_with_label
from codemill.plain_sql import plain_sql
from codemill.plans.defaults import PUBLISH_DATE, RELEASE_DATE, USER
from codemill.plans.feeds.exports import compact_raw_table
from codemill.plans.publish.backfill import NULL_KEYS, backfill_code_list
from codemill.plans.publish.code_lists import (
    code_list_publish,
    publish_code_lists,
    publish_typed_code_list,
)
from codemill.plans.release import run_release
from codemill.sinks.versioned import VersionedTable
from codemill.sources.tables import (
    ONLINE_CODE_LIST,
    RAW_ANWEB_CODES,
)
from codemill.upkeep import consolidate, restore_version
from tests.support.sessions import settings, stopped_at_commit
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    fingerprints,
    run_sql,
    write_tables,
)


def publish_lists(
    spark, data_dir, output, raw_anweb_path=None, as_of=PUBLISH_DATE, **options
):
    target_paths = {
        name: f"{data_dir}/{name}_code_list.parquet" for name in ("warehouse", "online")
    }
    raw_anweb_path = raw_anweb_path or RAW_ANWEB_CODES.locate(spark, data_dir)
    return publish_code_lists(
        spark, raw_anweb_path, target_paths, output, as_of, USER, **options
    )


def both(code_lists):
    return union_with_label(
        "target", {name: table.read() for name, table in code_lists.items()}
    )


def count(from_clause: str, data_dir: str) -> int:
    return run_sql(f"SELECT count(*) AS n {from_clause}", data_dir)["n"][0].as_py()


def test_publish_interrupted_between_targets_merges_each_once(spark, odd_dir, output):
    input_fingerprints = fingerprints(odd_dir)
    with stopped_at_commit("online"):
        publish_lists(spark, odd_dir, output)
    assert VersionedTable(spark, f"{output}/warehouse").version().number == 1
    assert_matches_sql(
        both(publish_lists(spark, odd_dir, output)),
        plain_sql(code_list_publish),
        odd_dir,
    )
    assert fingerprints(odd_dir) == input_fingerprints


def test_feed_is_built_once_and_row_counts_are_reported_per_release(
    spark, tmp_path, odd_rows, output, monkeypatch
):
    def run_and_collect_counts(release_date: date) -> dict[str, tuple]:
        return {
            name: tuple(counts)
            for name, *counts in run_release(
                spark, data_dir, output, release_date, USER
            ).collect()
        }

    data_dir = write_tables(tmp_path / "tables", odd_rows)
    monkeypatch.setattr(sheets, "quarterly_fields", Mock(wraps=sheets.quarterly_fields))
    first_counts = run_and_collect_counts(date(2021, 7, 30))
    second_counts = run_and_collect_counts(RELEASE_DATE)
    assert sheets.quarterly_fields.call_count == 1
    assert all(second_counts[name][0] == first_counts[name][2] for name in first_counts)
    assert second_counts["raw_anweb_codes"] == (
        first_counts["raw_anweb_codes"][2],
        0,
        first_counts["raw_anweb_codes"][2],
    )
    Path(data_dir, "anweb_sheet_rows.parquet").touch()
    assert run_and_collect_counts(RELEASE_DATE) == {
        name: (after, matched, after)
        for name, (_, matched, after) in second_counts.items()
    }


def test_typed_code_list_merge_is_idempotent(
    spark, tmp_path, odd_rows, odd_dir, output
):
    copy_dir = write_tables(tmp_path / "copy", odd_rows)
    for data_dir in (odd_dir, copy_dir):
        input_paths = (
            table.locate(spark, data_dir)
            for table in (RAW_ANWEB_CODES, ONLINE_CODE_LIST)
        )
        table = publish_typed_code_list(spark, *input_paths, output, PUBLISH_DATE, USER)
    assert to_multiset(table.read(version=2)) == to_multiset(table.read(version=1))


def test_publish_from_compacted_table_produces_same_code_lists(spark, odd_dir, output):
    compacted_table = compact_raw_table(
        spark, RAW_ANWEB_CODES.locate(spark, odd_dir), output
    )
    code_lists = publish_lists(spark, odd_dir, output, compacted_table.location)
    assert_matches_sql(both(code_lists), plain_sql(code_list_publish), odd_dir)


def test_backfill_quarantines_all_rows_with_null_key_columns(spark, odd_dir, output):
    table = backfill_code_list(
        spark, RAW_ANWEB_CODES.locate(spark, odd_dir), output, 2019, 2020
    )
    null_keys_sql = """FROM raw_anweb_codes
        WHERE clndr_hcpcs_yr_num IN ('2019', '2020') AND hcpcs_code || short_description || asc_dt || add_dt IS NULL"""
    assert (
        sum(row.copies for row in table.read(NULL_KEYS).collect())
        == count(null_keys_sql, odd_dir)
        > 0
    )

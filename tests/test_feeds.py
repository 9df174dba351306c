"""Tests for the output of the feeds, the raw load and the exports."""

from datetime import date
from pathlib import Path

import pytest

from codemill.plain_sql import plain_sql
from codemill.plans.feeds.continuations import (
    assemble_records,
    long_description_assembly,
)
from codemill.plans.feeds.exports import export_by_month, reload_months
from codemill.plans.feeds.monthly import run_asc_feed
from codemill.plans.feeds.output import CSV, LEDGER, QUARANTINE, SKIPPED
from codemill.plans.feeds.quarterly import anweb_feed, run_anweb_feed
from codemill.plans.feeds.raw_load import LOAD_INPUTS, load_raw_tables, raw_table_load
from codemill.plans.feeds.validated import enforce_code_length, run_typed_anweb_feed
from codemill.plans.quality.rules import screen_raw_table
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    SHEET_CAPS,
)
from codemill.upkeep import consolidate
from tests.support.sessions import stopped_at_commit
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    fingerprints,
    run_sql,
    write_table,
    write_tables,
)
from tests.support.workbooks import (
    QUARTERLY_HEADER,
    make_landed_rows,
    make_quarterly_cells,
)


def test_monthly_feed_on_one_workbook(spark, tmp_path, output):
    rows = [
        *make_landed_rows(
            "a", "ASC AA", {3: ["HCPCS Code"], 4: ["123", "*", "Brace"], 5: []}
        ),
        *make_landed_rows("a", "ASC AA", {6: [None, None, "Cast"], 7: ["Note"]}),
        *make_landed_rows(
            "a", "ASC BB", {2: ["HCPCS Code"], 3: ["00123", None, "Brace"]}, 1
        ),
        *make_landed_rows("a", "ASC EE", {3: ["HCPCS Code"], 4: ["123", "Brace"]}, 2),
        *make_landed_rows("b", "ASC EE", {4: ["HCPCS Code"], 5: ["99999", "Lost"]}),
    ]
    sheet_rows_path = write_table(tmp_path / "rows.parquet", ASC_SHEET_ROWS, rows)
    caps_path = write_table(
        tmp_path / "caps.parquet",
        SHEET_CAPS,
        [{"path": "a", "sheet": "ASC AA", "row_cap": 3}],
    )
    run_date = date(2022, 5, 6)
    table = run_asc_feed(spark, sheet_rows_path, caps_path, output, as_of=run_date)

    metadata_values = ("Y", date(2022, 1, 1), date(2022, 12, 31), run_date, run_date)
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(CSV))
        == to_multiset(
            [
                (
                    "00123",
                    "Brace",
                    "N",
                    None,
                    *metadata_values,
                    "Raw asc data from CMS",
                ),
                ("00nan", "Cast", "N", None, *metadata_values, "Raw asc data from CMS"),
                (
                    "00123",
                    "Brace",
                    "Y",
                    run_date,
                    *metadata_values,
                    "Raw asc data excluded for 2020 payment from CMS",
                ),
            ]
        )
    )
    assert to_multiset(table.read(SKIPPED)) == to_multiset([("b", 0, "ASC EE", 3)])


def test_restarted_feed_commits_one_complete_version(spark, odd_dir, output):
    sheet_rows_path = ANWEB_SHEET_ROWS.locate(spark, odd_dir)
    with stopped_at_commit("anweb_codes"):
        run_anweb_feed(spark, sheet_rows_path, output)
    run_anweb_feed(spark, sheet_rows_path, output)
    output_fingerprints = fingerprints(output)
    table = run_anweb_feed(spark, sheet_rows_path, output)
    assert (table.version_numbers(), fingerprints(output)) == ([1], output_fingerprints)
    assert_matches_sql(table.read(), plain_sql(anweb_feed), odd_dir)
    assert_matches_sql(
        table.read(CSV),
        f"SELECT nullif(COLUMNS(*), '') FROM ({plain_sql(anweb_feed)})",
        odd_dir,
    )


def test_invalid_sheet_rows_are_quarantined_with_source_position(
    spark, tmp_path, output
):
    lines = {
        10: QUARTERLY_HEADER,
        11: make_quarterly_cells(hcpcs_code=" A0001", add_dt="20200101.0"),
        12: make_quarterly_cells(hcpcs_code="25", term_dt="TBD"),
        13: make_quarterly_cells(short_description="Brace"),
        14: ["NA", "0010"],
    }
    data_dir = write_tables(
        tmp_path / "tables",
        {"anweb_sheet_rows": make_landed_rows("a", "Codes", lines) * 2},
    )
    input_paths = [
        table.locate(spark, data_dir)
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS)
    ]

    typed_table = run_typed_anweb_feed(spark, input_paths[0], output)
    assert to_multiset(
        typed_table.read().select("hcpcs_code", "add_dt")
    ) == to_multiset([("A0001", date(2020, 1, 1))])
    assert to_multiset(
        typed_table.read(QUARANTINE).select("path", "row_no", "reason")
    ) == to_multiset(
        [
            ("a", 12, "code is not five characters; term_dt is not a date"),
            ("a", 13, "code is not five characters"),
        ]
    )
    length_checked_table = enforce_code_length(spark, *input_paths, output)
    assert to_multiset(
        length_checked_table.read().select("row_no", "cells")
    ) == to_multiset([(11, lines[11])])
    assert to_multiset(
        length_checked_table.read(QUARANTINE).select(
            "feed", "path", "sheet_no", "row_no"
        )
    ) == to_multiset([("anweb", "a", 0, 12)])


def test_screening_either_accepts_or_quarantines_each_raw_row(spark, odd_dir, output):
    table = screen_raw_table(spark, RAW_ANWEB_CODES.locate(spark, odd_dir), output)
    valid_rows = to_multiset(table.read())
    quarantined_rows = to_multiset(table.read(QUARANTINE).drop("broken_rules"))
    assert valid_rows and not valid_rows & quarantined_rows
    assert valid_rows + quarantined_rows == to_multiset(
        RAW_ANWEB_CODES.load(spark, odd_dir)
    )


def test_each_workbook_is_loaded_once_across_restarts_and_late_arrivals(
    spark, tmp_path, odd_rows, output
):
    def run_load():
        return load_raw_tables(
            spark, *(table.locate(spark, data_dir) for table in LOAD_INPUTS), output
        )

    first_batch = {
        table.name: [row for row in odd_rows[table.name] if "/04/" in row["path"]]
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS)
    }
    data_dir = write_tables(tmp_path / "tables", odd_rows | first_batch)
    with stopped_at_commit("raw_asc_codes"):
        run_load()
    write_tables(Path(data_dir), odd_rows)
    input_fingerprints = fingerprints(data_dir)
    run_load()
    tables = run_load()

    ledger = run_sql(plain_sql(raw_table_load), data_dir).to_pylist()
    for raw_table in (RAW_ANWEB_CODES, RAW_ASC_CODES):
        expected = [
            (entry["path"], entry["rows_loaded"])
            for entry in ledger
            if entry["target_table"] == raw_table.name
        ]
        before = to_multiset(raw_table.load(spark, data_dir))
        after = to_multiset(raw_table.load(spark, output))
        assert to_multiset(
            tables[raw_table.name].read(LEDGER).select("path", "rows_loaded")
        ) == to_multiset(expected)
        assert before <= after and after.total() == before.total() + sum(
            row_count for _, row_count in expected
        )
    assert fingerprints(data_dir) == input_fingerprints

    landed_paths = (
        table.locate(spark, data_dir)
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS)
    )
    reloaded_tables = load_raw_tables(
        spark,
        *landed_paths,
        *(table.location for table in tables.values()),
        f"{output}-next",
    )
    assert [table.read().count() for table in reloaded_tables.values()] == [
        table.read().count() for table in tables.values()
    ]


def test_truncated_workbook_is_completed_by_later_load(
    spark, tmp_path, odd_rows, odd_dir, output
):
    def run_load(landed_dir: str, output_dir: str) -> list:
        input_paths = [
            table.locate(spark, odd_dir if table.name.startswith("raw") else landed_dir)
            for table in LOAD_INPUTS
        ]
        return list(load_raw_tables(spark, *input_paths, output_dir).values())

    truncated_rows = {
        table.name: [
            row
            for row in odd_rows[table.name]
            if row["row_no"] < (2 if "/04/" in row["path"] else 14)
        ]
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS)
    }
    for table in run_load(
        write_tables(tmp_path / "short", odd_rows | truncated_rows), output
    ):
        consolidate(spark, table.location)
    for actual, expected in zip(
        run_load(odd_dir, output), run_load(odd_dir, f"{output}-whole"), strict=True
    ):
        assert (to_multiset(actual.read()), to_multiset(actual.read(LEDGER))) == (
            to_multiset(expected.read()),
            to_multiset(expected.read(LEDGER)),
        )


def test_workbook_that_yielded_no_rows_is_loaded_after_repair(
    spark, tmp_path, empty_dir, output
):
    ledger_entries = []
    for label in ("Code", "HCPCS Code"):
        rows = make_landed_rows("a", "ASC EE", {3: [label], 4: ["123"]})
        input_paths = [table.locate(spark, empty_dir) for table in LOAD_INPUTS]
        input_paths[1] = write_table(
            tmp_path / f"{len(label)}.parquet", ASC_SHEET_ROWS, rows
        )
        ledger_entries += (
            load_raw_tables(spark, *input_paths, output)[RAW_ASC_CODES.name]
            .read(LEDGER)
            .collect()
        )
    assert ledger_entries == [("a", 0, 2), ("a", 1, 2)]


def test_reload_leaves_other_month_partitions_unchanged(spark, odd_dir, output):
    raw_asc_path = RAW_ASC_CODES.locate(spark, odd_dir)
    table = export_by_month(spark, raw_asc_path, output)
    before = {folder: fingerprints(folder) for folder in table.folders()}
    for _ in range(2):
        reload_months(spark, raw_asc_path, output, ["2018-07"])
    after = {folder: fingerprints(folder) for folder in table.folders()}
    changed_partitions = [
        folder for folder in after if after[folder] != before.get(folder)
    ]
    assert [folder.rpartition("/")[2] for folder in changed_partitions] == [
        "load_month=2018-07"
    ]
    assert (len(after), table.version_numbers()) == (len(before), [1, 2])


@pytest.mark.parametrize("rows_per_block", [1, 5])
def test_long_descriptions_are_concatenated_across_blocks(
    spark, odd_dir, rows_per_block
):
    records_df = assemble_records(ANWEB_SHEET_ROWS.load(spark, odd_dir), rows_per_block)
    assert_matches_sql(records_df, plain_sql(long_description_assembly), odd_dir)

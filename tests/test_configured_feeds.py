"""Tests for feeds that are parsed with user-supplied sheet settings and written to fixed output paths."""

import json
from datetime import date

import pyarrow.dataset as ds
import pytest

from codemill import cli
from codemill.layouts import ADDENDA, QUARTERLY, SheetLayout, column_indexes
from codemill.plain_sql import plain_sql
from codemill.plans.feeds.configured import (
    KNOWN_EDITIONS,
    MISSING_TABS,
    configured_feed_run,
    run_configured_feeds,
)
from codemill.plans.feeds.editions import realign_editions
from codemill.plans.feeds.monthly import asc_feed
from codemill.plans.feeds.output import SKIPPED
from codemill.plans.feeds.quarterly import anweb_feed
from codemill.sheet_settings import FEED_FIELDS, SheetSettings
from codemill.sinks.versioned import VersionedTable
from codemill.sources.tables import RAW_ANWEB_CODES, RAW_ASC_CODES
from codemill.storage import StoragePath
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    fingerprints,
    local_path,
    write_tables,
)
from tests.support.workbooks import make_landed_rows, make_quarterly_cells


def inputs(data_dir: str, kind: str = "sheet") -> list[str]:
    return [f"{data_dir}/{feed}_{kind}_rows.parquet" for feed in ("anweb", "asc")]


def read_delivered_rows(paths: dict[str, str], name: str, *columns: str) -> list[tuple]:
    """Read an output path with PyArrow, as a non-Spark consumer would, and return the sorted rows."""
    table = ds.dataset(local_path(paths[name]), format=name.split()[1]).to_table(
        list(columns)
    )
    return sorted(tuple(row.values()) for row in table.to_pylist())


def test_output_matches_standard_feeds_without_settings(spark, odd_dir, output):
    paths = run_configured_feeds(
        spark, *inputs(odd_dir), output, caps=f"{odd_dir}/sheet_caps.parquet"
    )
    assert_matches_sql(
        spark.read.parquet(paths["anweb_codes parquet"]), plain_sql(anweb_feed), odd_dir
    )
    assert_matches_sql(
        spark.read.parquet(paths["asc_codes parquet"]), plain_sql(asc_feed), odd_dir
    )


def test_applies_settings_per_drop(spark, tmp_path, output):
    old_path = "data/2021/01/a"
    new_path = "data/2021/04/b"
    missing_tab_path = "data/2021/04/c"
    tables = {
        "anweb_sheet_rows": [
            *make_landed_rows(
                old_path,
                "Any",
                {
                    10: ["HCPC"],
                    11: make_quarterly_cells(
                        hcpcs_code="A0001", short_description="Old"
                    ),
                },
            ),
            *make_landed_rows(new_path, "Cover", {10: ["HCPC"], 11: ["X0000"]}),
            *make_landed_rows(
                new_path,
                "Codes",
                {2: [None, "Procedure"], 3: ["New", "B0002", "Long"], 4: ["0"]},
                sheet_no=1,
            ),
            *make_landed_rows(missing_tab_path, "Other", {10: ["HCPC"], 11: ["X0000"]}),
        ],
        "asc_sheet_rows": [
            *make_landed_rows(
                old_path,
                "ASC EE",
                {0: ["HCPCS Code"], 1: ["A0001", "Old"], 2: ["A0002", "Uncapped"]},
            ),
            *make_landed_rows(
                new_path,
                "ASC EE",
                {0: [None, "HCPCS Code"], 1: ["New", "B0002"], 2: ["A footnote"]},
            ),
            *make_landed_rows(
                new_path, "ASC AA", {0: ["HCPCS Code"], 4: ["X0000"]}, sheet_no=1
            ),
        ],
    }
    settings = [
        SheetSettings(
            ["ANWEB"],
            "2021-04",
            tab="Codes",
            header_row=2,
            code_label="Procedure",
            letters="B:C, A, D:AT",
        ),
        SheetSettings(["EE"], "2021-04", letters="B,A", row_cap=1),
        SheetSettings(["EE"], header_row=0),
    ]
    paths = run_configured_feeds(
        spark, *inputs(write_tables(tmp_path / "tables", tables)), output, settings
    )
    for file_format in ("parquet", "csv"):
        expected_anweb = [("A0001", "Old"), ("B0002", "New")]
        assert (
            read_delivered_rows(
                paths, f"anweb_codes {file_format}", "hcpcs_code", "short_description"
            )
            == expected_anweb
        )
        expected_asc = sorted([*expected_anweb, ("A0002", "Uncapped")])
        assert (
            read_delivered_rows(
                paths, f"asc_codes {file_format}", "hcpcs_code", "hcpcs_description"
            )
            == expected_asc
        )
    assert to_multiset(
        VersionedTable(spark, f"{output}/anweb_codes").read(MISSING_TABS)
    ) == to_multiset([(missing_tab_path, "Codes")])
    assert to_multiset(
        VersionedTable(spark, f"{output}/asc_codes").read(SKIPPED)
    ) == to_multiset([(new_path, 1, "ASC AA", 3)])


def test_output_paths_contain_only_last_successful_run(
    spark, tmp_path, output, monkeypatch
):
    def run_feeds(day: int) -> dict[str, str]:
        return run_configured_feeds(
            spark, *inputs(data_dir), output, as_of=date(2022, 1, day)
        )

    def interrupt(*_: object) -> None:
        raise InterruptedError

    rows = make_landed_rows("a", "ASC EE", {3: ["HCPCS Code"], 4: ["A0001"]})
    data_dir = write_tables(tmp_path / "tables", {"asc_sheet_rows": rows})
    paths = run_feeds(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", interrupt)
        run_feeds(2)
    assert read_delivered_rows(paths, "asc_codes csv", "last_edit_date") == [
        (date(2022, 1, 1),)
    ]
    assert run_feeds(2) == paths and read_delivered_rows(
        paths, "asc_codes csv", "last_edit_date"
    ) == [(date(2022, 1, 2),)]
    output_fingerprints = fingerprints(output)
    assert run_feeds(2) == paths and fingerprints(output) == output_fingerprints


def test_known_editions_match_standard_feeds_on_normalized_rows(
    spark, tmp_path, sample_dir
):
    def normalize_row(row: dict, layout: SheetLayout) -> dict:
        drop_month = row["path"][5:12].replace("/", "-")
        matching_editions = (
            settings
            for settings in KNOWN_EDITIONS
            if settings.drop == drop_month and layout.name in settings.sheets
        )
        edition, cells = next(matching_editions, SheetSettings([layout.name])), dict(
            enumerate(row["cells"])
        )
        if edition.letters:
            field_indexes = zip(
                FEED_FIELDS[layout.name], column_indexes(edition.letters)
            )
            cells = {
                layout.positions[field]: cells.get(index)
                for field, index in field_indexes
            }
        row_no = (
            row["row_no"]
            - (edition.header_row or layout.header_row)
            + layout.header_row
        )
        if edition.code_label and row_no == layout.header_row:
            cells[0] = (
                layout.label("hcpcs_code")
                if cells.get(0) == edition.code_label
                else None
            )
        sheet_no = int(row["sheet"] != edition.tab) if edition.tab else row["sheet_no"]
        return {
            **row,
            "sheet_no": sheet_no,
            "row_no": row_no,
            "cells": list(map(cells.get, range(48))),
        }

    quarterly_rows, monthly_rows = (
        ds.dataset(path).to_table().to_pylist()
        for path in inputs(sample_dir, "edition")
    )
    addenda = (
        (row, layout)
        for row in monthly_rows
        for layout in ADDENDA
        if row["sheet"].endswith(layout.tab_suffix)
    )
    tables = {
        "anweb_sheet_rows": [normalize_row(row, QUARTERLY) for row in quarterly_rows],
        "asc_sheet_rows": [
            normalize_row(*row_and_layout) for row_and_layout in addenda
        ],
    }
    normalized_dir = write_tables(tmp_path, tables)
    configured_df = configured_feed_run(spark, sample_dir)
    for feed, raw_table, query in [
        ("anweb", RAW_ANWEB_CODES, anweb_feed),
        ("asc", RAW_ASC_CODES, asc_feed),
    ]:
        assert_matches_sql(
            configured_df.filter(configured_df.feed == feed).select(*raw_table.columns),
            plain_sql(query),
            normalized_dir,
        )


def test_known_editions_agree_with_automatic_realignment(spark, sample_dir, output):
    tables = realign_editions(spark, *inputs(sample_dir, "edition"), output)
    realigned_paths = run_configured_feeds(
        spark, tables["anweb"].location, tables["asc"].location, output
    )
    configured_df = configured_feed_run(spark, sample_dir)
    for feed, raw_table in {"anweb": RAW_ANWEB_CODES, "asc": RAW_ASC_CODES}.items():
        configured_rows = to_multiset(
            configured_df.filter(configured_df.feed == feed).select(*raw_table.columns)
        )
        realigned_rows = to_multiset(
            spark.read.parquet(realigned_paths[f"{feed}_codes parquet"])
        )
        # Allow some mismatches: the settings misread the few sheets that were rearranged by hand.
        assert (
            (configured_rows & realigned_rows).total()
            > 0.95 * configured_rows.total()
            > realigned_rows.total() / 2
        )


def test_cli_prints_output_paths_and_rejects_invalid_settings(
    spark, tmp_path, empty_dir, capsys, monkeypatch
):
    def run_cli(**settings: object) -> int:
        (tmp_path / "settings.json").write_text(
            json.dumps([{"sheets": ["AA"], **settings}])
        )
        locations = [
            *inputs(empty_dir),
            f"{tmp_path}/output",
            f"{tmp_path}/settings.json",
        ]
        options = ["--anweb-rows", "--asc-rows", "--output", "--settings"]
        return cli.main(
            [
                "feeds",
                *(
                    f"{option}={location}"
                    for option, location in zip(options, locations)
                ),
            ]
        )

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        run_cli(letters="B, A") == 0
        and f"{tmp_path}/output/asc_codes/current/csv" in capsys.readouterr().out
    )
    invalid_settings = {
        "gives 3 columns": {"letters": "A:C"},
        "YYYY-MM": {"drop": "2021"},
        "list of": {"sheets": "AA"},
    }
    for expected_error, settings in invalid_settings.items():
        with pytest.raises(SystemExit, match="2"):
            run_cli(**settings)
        assert expected_error in capsys.readouterr().err

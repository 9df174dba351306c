"""Test decoding xlsx files into sheet rows and running the feeds on them. The corrupt files are synthetic."""

import os
from collections import defaultdict
from datetime import UTC

import pytest

from codemill.plain_sql import plain_sql
from codemill.plans.feeds.landing import land_workbooks, workbook_landing
from codemill.plans.feeds.monthly import (
    asc_feed,
    asc_feed_from_files,
    run_asc_feed,
    run_asc_feed_from_files,
)
from codemill.plans.feeds.output import LEDGER, QUARANTINE
from codemill.plans.feeds.quarterly import anweb_feed, anweb_feed_from_files
from codemill.plans.quality.row_caps import complete_row_caps
from codemill.plans.release import run_release
from codemill.sources.tables import WORKBOOK_FILES
from codemill.sources.workbooks import decode_workbooks
from codemill.streaming.intake import stream_workbook_intake
from codemill.upkeep import create_tables
from tests.support.sessions import stopped_at_commit
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    make_dataframe,
    write_tables,
)
from tests.support.workbooks import (
    ARRIVAL_TIME,
    normalize_cells,
    make_quarterly_cells,
    xlsx,
    xlsx_from_markup,
    make_zip,
)

ADDENDUM = xlsx([("CY 2020 ASC EE", {3: ["HCPCS Code"], 4: ["123", "Brace"]})])

INVALID_WORKBOOKS = {
    "null": (None, "empty file"),
    "empty": (b"", "empty file"),
    "page": (b"<html>Not found</html>", "not an xlsx archive"),
    "cut": (ADDENDUM[:-40], "archive cut off or damaged"),
    "other": (
        make_zip({"notes.txt": "no workbook"}),
        "workbook parts missing or malformed",
    ),
    "markup": (
        xlsx_from_markup(
            [("Sound", "<row><c><v>1</v></c></row>"), ("Unclosed", "<row>")]
        ),
        "workbook parts missing or malformed",
    ),
}


@pytest.fixture(scope="module")
def decoded_rows(odd_rows):
    """Return the edge-case sheet rows that xlsx can represent, normalized to match the decoder's output."""
    return {
        name: [
            {
                **row,
                "cells": normalize_cells(
                    cell and cell.replace("\x1f", "") for cell in row["cells"]
                ),
            }
            for row in odd_rows[name]
            if any(row["cells"])
        ]
        for name in ("anweb_sheet_rows", "asc_sheet_rows")
    }


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory, odd_rows, decoded_rows):
    """Write test tables whose workbook files contain exactly the landed rows, plus some corrupt files."""
    workbooks = defaultdict(lambda: defaultdict(dict))
    for row in [*decoded_rows["anweb_sheet_rows"], *decoded_rows["asc_sheet_rows"]]:
        workbooks[row["path"], row["received_at"]][row["sheet_no"], row["sheet"]][
            row["row_no"]
        ] = [*row["cells"], ""]
    empty_row = {7777: [""]}
    files = [
        {
            "path": path,
            "received_at": received_at,
            "content": xlsx(
                [(key[1], empty_row | sheets[key]) for key in sorted(sheets)]
            ),
        }
        for (path, received_at), sheets in workbooks.items()
    ]
    files += [
        {
            "path": f"data/2020/07/{feed_dir}/{name}.xlsx",
            "received_at": ARRIVAL_TIME,
            "content": content,
        }
        for feed_dir in ("asc", "hcpc")
        for name, (content, _) in INVALID_WORKBOOKS.items()
    ]
    tables = {
        **decoded_rows,
        "sheet_caps": odd_rows["sheet_caps"],
        "workbook_files": files,
    }
    return write_tables(tmp_path_factory.mktemp("files"), tables)


def write_downloaded_file(
    download_dir, filename: str, content: bytes, feed_dir: str = "asc"
) -> None:
    path = download_dir / "data/2020/07" / feed_dir / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (ARRIVAL_TIME.replace(tzinfo=UTC).timestamp(),) * 2)


def test_landing_round_trips_workbook_rows(spark, files_dir, decoded_rows):
    columns = ["path", "sheet", "sheet_no", "row_no", "cells"]
    expected = to_multiset(
        [row[column] for column in columns]
        for rows in decoded_rows.values()
        for row in rows
    )
    landed_df = workbook_landing(spark, files_dir)
    assert to_multiset(landed_df.select(*columns)) == to_multiset(set(expected))
    partitions = {
        (row.path.rsplit("/", 2)[0], row.drop_year, row.drop_month)
        for row in landed_df.collect()
    }
    assert {
        ("data/2020/04", 2020, 4),
        ("data/2020/13", None, None),
        ("x/data/2020/04", None, None),
    } < partitions


@pytest.mark.parametrize(
    ("from_files", "from_rows"),
    [(asc_feed_from_files, asc_feed), (anweb_feed_from_files, anweb_feed)],
)
def test_feeds_from_files_match_feeds_from_landed_rows(
    spark, files_dir, from_files, from_rows
):
    assert_matches_sql(from_files(spark, files_dir), plain_sql(from_rows), files_dir)


def test_workbook_register_counts_sheets_and_rows_per_file(spark, files_dir):
    expected_sql = """
        SELECT
            path, if(path LIKE '%/asc/%', 'asc', 'anweb') AS feed, files.received_at::DATE AS received_day,
            coalesce(octet_length(content), 0) AS size_bytes, count(row_no) > 0 AS readable,
            count(DISTINCT sheet_no)::INTEGER AS sheet_count, count(row_no) AS row_count
        FROM workbook_files AS files LEFT JOIN (FROM anweb_sheet_rows UNION FROM asc_sheet_rows) USING (path)
        GROUP BY ALL"""
    assert_matches_sql(
        stream_workbook_intake(spark, files_dir), expected_sql, files_dir
    )


def test_invalid_workbooks_report_failure_reason_and_produce_no_rows(spark):
    files = [
        {"path": name, "content": content}
        for name, (content, _) in INVALID_WORKBOOKS.items()
    ]
    workbooks = decode_workbooks(make_dataframe(spark, WORKBOOK_FILES, files))
    reasons = {
        row.path: row.reason.partition(":")[0] for row in workbooks.unreadable.collect()
    }
    assert (reasons, workbooks.rows.count()) == (
        {name: reason for name, (_, reason) in INVALID_WORKBOOKS.items()},
        0,
    )


def test_decodes_uncommon_xlsx_markup(spark):
    rows_xml = (
        '<row><c><v>215.85</v></c><c/><c t="str"><f>A1</f><v>sum</v></c></row>'
        '<row r="5"><c r="AB5" t="s"><v>0</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c></row>'
    )
    content = xlsx_from_markup(
        [("Blank", ""), ("Codes", rows_xml)], ["<t>text</t><rPh><t>spoken</t></rPh>"]
    )
    decoded_df = decode_workbooks(
        make_dataframe(spark, WORKBOOK_FILES, [{"path": "a", "content": content}])
    ).rows
    assert to_multiset(decoded_df.select("sheet_no", "row_no", "cells")) == to_multiset(
        [
            (1, 0, ["215.85", None, "sum"]),
            (1, 4, [*[None] * 27, "text", "#N/A"]),
            (1, 5, ["a\rb_x0041_"]),
        ]
    )


def test_decodes_large_sheet_without_truncation(spark):
    sheet = {row_no: [f"J{row_no}", "Brace"] for row_no in range(25_000)}
    decoded_df = decode_workbooks(
        make_dataframe(
            spark, WORKBOOK_FILES, [{"path": "a", "content": xlsx([("Long", sheet)])}]
        )
    ).rows
    assert to_multiset(decoded_df.select("row_no", "cells")) == to_multiset(
        sheet.items()
    )


def test_landing_from_directory_ingests_each_workbook_once_and_retries_failures(
    spark, tmp_path, output
):
    download_dir = tmp_path / "down loads"
    write_downloaded_file(download_dir, "first one+50%.xlsx", ADDENDUM)
    write_downloaded_file(download_dir, "second.xlsx", b"")
    with stopped_at_commit("sheet_rows"):
        land_workbooks(spark, str(download_dir), output, xlsx_folder=True)
    table = land_workbooks(spark, str(download_dir), output, xlsx_folder=True)
    assert to_multiset(table.read(QUARANTINE).select("path", "reason")) == to_multiset(
        [("data/2020/07/asc/second.xlsx", "empty file")]
    )

    write_downloaded_file(download_dir, "second.xlsx", ADDENDUM)
    land_workbooks(spark, str(download_dir), output, xlsx_folder=True)
    paths = ["data/2020/07/asc/first one+50%.xlsx", "data/2020/07/asc/second.xlsx"]
    expected = [
        (path, row_no, ARRIVAL_TIME, 2020, 7) for path in paths for row_no in (3, 4)
    ]
    assert to_multiset(
        table.read().select("path", "row_no", "received_at", "drop_year", "drop_month")
    ) == to_multiset(expected)
    assert (table.read(LEDGER).count(), table.read(QUARANTINE).count()) == (2, 0)
    assert all(
        partition_dir.endswith("/drop_year=2020/drop_month=7")
        for partition_dir in table.folders()
    )


def test_releases_bootstrap_from_downloads_and_run_incrementally_in_place(
    spark, tmp_path, output
):
    def ingest_and_release(code: str) -> dict[str, tuple]:
        cells = make_quarterly_cells(
            hcpcs_code=code, short_description="Brace", asc_grp="YY"
        )
        write_downloaded_file(
            tmp_path,
            f"{code}.xlsx",
            xlsx([("Codes", {10: ["HCPC"], 11: cells})]),
            "hcpc",
        )
        write_downloaded_file(
            tmp_path,
            f"{code}.xlsx",
            xlsx([("ASC EE", {3: ["HCPCS Code"], 4: [code], 6: ["* A footnote"]})]),
        )
        for feed in ("anweb", "asc"):
            land_workbooks(
                spark, str(tmp_path / "data"), output, feed, xlsx_folder=True
            )
        complete_row_caps(
            spark, f"{output}/asc_sheet_rows", f"{output}/sheet_caps", output
        )
        return {
            name: tuple(counts)
            for name, *counts in run_release(
                spark, output, output, ARRIVAL_TIME.date()
            ).collect()
        }

    assert create_tables(spark, output) and not create_tables(spark, output)
    assert set(ingest_and_release("A0001").values()) == {(0, 0, 1)}
    second_counts = ingest_and_release("B0002")
    assert second_counts == {
        name: (1, 0 if name.startswith("raw") else 1, 2) for name in second_counts
    }


def test_feed_output_is_identical_with_or_without_landing(
    spark, tmp_path, empty_dir, output
):
    download_dir = tmp_path / "downloads"
    caps_path = f"{empty_dir}/sheet_caps.parquet"
    write_downloaded_file(download_dir, "sound.xlsx", ADDENDUM)
    write_downloaded_file(download_dir, "cut.xlsx", ADDENDUM[:100])
    direct_table = run_asc_feed_from_files(
        spark, str(download_dir), caps_path, f"{output}/direct", xlsx_folder=True
    )
    landing_table = land_workbooks(
        spark, str(download_dir), output, "asc", xlsx_folder=True
    )
    assert to_multiset(direct_table.read()) == to_multiset(
        run_asc_feed(spark, landing_table.location, caps_path, output).read()
    )
    assert [row.hcpcs_code for row in direct_table.read().collect()] == ["00123"]
    assert [row.path for row in direct_table.read(QUARANTINE).collect()] == [
        "data/2020/07/asc/cut.xlsx"
    ]

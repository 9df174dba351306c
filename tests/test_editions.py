"""Tests that workbooks with a changed layout produce the same output as those with the standard layout."""

import random

import pytest

from codemill.layouts import QUARTERLY, QUARTERLY_FIELDS
from codemill.plain_sql import plain_sql
from codemill.plans.feeds.editions import (
    layout_change_mapping,
    layout_changes,
    realign_editions,
)
from codemill.plans.feeds.monthly import asc_feed, run_asc_feed
from codemill.plans.feeds.output import QUARANTINE
from codemill.plans.feeds.quarterly import anweb_feed
from tests.support.tables import assert_matches_sql, to_multiset, write_tables
from tests.support.workbooks import (
    QUARTERLY_HEADER,
    make_landed_rows,
    make_quarterly_cells,
)

HEADER = ["HCPCS Code", None, "Description", "Indicator", "Rate"]
NEW_LABELS = {
    "HCPC": "Procedure",
    "ADD DT": "Since",
    "COV": "Coverage",
    "SHORT_DESCRIPTION": " Short description:",
}


def make_quarterly_lines(seed: int) -> list[list[str | None]]:
    rng = random.Random(seed)
    return [
        make_quarterly_cells(
            hcpcs_code=f"J{seed}{i:03d}",
            record_type="3",
            long_description="Brace of the knee with a hinge, " * rng.randint(2, 3),
            short_description=f"Brace knee hinge {i}",
            cov=rng.choice("CDI"),
            add_dt=f"{rng.randint(2001, 2004)}0101",
            act_eff_dt=f"{rng.randint(2017, 2020)}0701",
        )
        for i in range(30)
    ]


def make_addendum_lines(seed: int) -> list[list[str | None]]:
    return [
        [f"{seed}{i:03d}", None, f"Repair of joint {i}", "B1", f"{i}.50"]
        for i in range(20)
    ]


def rearrange_cells(cells: list[str | None], extra_cell: str) -> list[str | None]:
    """Reverse the cells and prepend an extra column."""
    return [extra_cell, *reversed(cells)]


def sheet(path: str, name: str, first_row: int, lines: list) -> list[dict]:
    return make_landed_rows(
        path, name, {0: ["A title"], **dict(enumerate(lines, first_row))}
    )


@pytest.fixture(scope="module")
def usual_dir(tmp_path_factory):
    tables = {
        "anweb_sheet_rows": [
            row
            for n in (1, 2)
            for row in sheet(
                f"q{n}", "Codes", 10, [QUARTERLY_HEADER, *make_quarterly_lines(n)]
            )
        ],
        "asc_sheet_rows": [
            row
            for n in (1, 2)
            for row in sheet(f"m{n}", "ASC AA", 3, [HEADER, *make_addendum_lines(n)])
        ],
        "sheet_caps": [{"path": "m2", "sheet": "ASC AA", "row_cap": 15}],
    }
    return write_tables(tmp_path_factory.mktemp("usual"), tables)


@pytest.fixture(scope="module")
def changed_dir(tmp_path_factory):
    """Write the same data as `usual_dir`, with columns reordered, renamed and added in each feed's second workbook."""
    header = rearrange_cells(
        [NEW_LABELS.get(label, label) for label in QUARTERLY_HEADER], "Fee"
    )
    quarterly_lines = [
        header,
        *(rearrange_cells(cells, "$12.50") for cells in make_quarterly_lines(2)),
    ]
    monthly_lines = [
        rearrange_cells(cells, "N")
        for cells in [
            ["Code", None, "Wording", "Status", "Fee"],
            *make_addendum_lines(2),
        ]
    ]
    tables = {
        "anweb_sheet_rows": [
            *sheet("q1", "Codes", 10, [QUARTERLY_HEADER, *make_quarterly_lines(1)]),
            *sheet("q2", "Codes", 4, quarterly_lines) * 2,
            *sheet("q3", "Withdrawn", 1, [["This file has moved."]]),
        ],
        "asc_sheet_rows": [
            *sheet("m1", "ASC AA", 3, [HEADER, *make_addendum_lines(1)]),
            *sheet("m2", "ASC AA", 7, monthly_lines),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("changed"), tables)


def test_realigned_rows_produce_same_feeds_as_standard_layout(
    spark, usual_dir, changed_dir, output
):
    input_paths = (
        f"{changed_dir}/{feed}_sheet_rows.parquet" for feed in ("anweb", "asc")
    )
    tables = realign_editions(spark, *input_paths, output)
    asc_table = run_asc_feed(
        spark, tables["asc"].location, f"{usual_dir}/sheet_caps.parquet", output
    )
    assert_matches_sql(asc_table.read(), plain_sql(asc_feed), usual_dir)
    assert_matches_sql(anweb_feed(spark, output), plain_sql(anweb_feed), usual_dir)


def test_every_data_row_is_mapped_once(spark, changed_dir):
    mapped_df = layout_change_mapping(spark, changed_dir)
    lines = [*make_quarterly_lines(1), *make_quarterly_lines(2)]
    expected_anweb = (
        [cells[QUARTERLY.positions[field]] for field in QUARTERLY_FIELDS]
        for cells in lines
    )
    assert to_multiset(
        mapped_df.filter("feed = 'anweb'").select(*QUARTERLY_FIELDS)
    ) == to_multiset(expected_anweb)
    expected_asc = (
        (code, description)
        for code, _, description, *_ in [
            *make_addendum_lines(1),
            *make_addendum_lines(2),
        ]
    )
    assert to_multiset(
        mapped_df.filter("feed = 'asc'").select("hcpcs_code", "hcpcs_description")
    ) == to_multiset(expected_asc)


def test_reports_layout_changes_per_sheet(spark, changed_dir):
    changes = {
        row.path: (
            row.header_shift,
            len(row.moved),
            sorted(row.renamed),
            len(row.missing),
        )
        for row in layout_changes(spark, changed_dir).collect()
    }
    assert changes == {
        "q1": (0, 0, [], 0),
        "q2": (-6, 47, ["add_dt", "cov", "hcpcs_code"], 0),
        "q3": (None, 0, [], 48),
        "m1": (0, 0, [], 0),
        "m2": (
            4,
            4,
            ["hcpcs_code", "hcpcs_description", "payment_indicator", "rate"],
            0,
        ),
    }


def test_maps_each_edition_independently_despite_renamed_headers(spark, tmp_path):
    lines = make_addendum_lines(1)
    renamed_header = [f"Column no. {i}" for i in range(48)]
    reordered_lines = [
        ["Z9999", description, None, code] for code, _, description, *_ in lines
    ]
    quarterly_lines = [
        ["HCPC:", "the code"],
        [],
        renamed_header,
        *make_quarterly_lines(1),
    ]
    tables = {
        "anweb_sheet_rows": [
            *sheet("q", "Cover", 1, []),
            *make_landed_rows(
                "q", "Codes", dict(enumerate(quarterly_lines, 3)), sheet_no=1
            ),
        ],
        "asc_sheet_rows": [
            *sheet(
                "one",
                "ASC AA",
                3,
                [["HCPCS Code", None, "Short Descriptor", "Indicator", "Rate"], *lines],
            ),
            *sheet(
                "all",
                "ASC BB",
                2,
                [["Procedure", None, "Short Descriptor", "Status", "Amount"], *lines],
            ),
            *sheet(
                "moved",
                "ASC EE",
                1,
                [
                    ["Related", "Short Descriptor", "Remark", "Procedure"],
                    *reordered_lines,
                ],
            ),
            *sheet(
                "wide",
                "ASC AA",
                3,
                [
                    [label and f"{label.lower()} *".center(5000) for label in HEADER],
                    *lines,
                ],
            ),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    mapped_df = layout_change_mapping(spark, data_dir)
    first_data_rows = {"one": 4, "all": 3, "moved": 2, "wide": 4}
    expected_asc = (
        (path, row_no, line[0], line[2])
        for path, start in first_data_rows.items()
        for row_no, line in enumerate(lines, start)
    )
    assert to_multiset(
        mapped_df.filter("feed = 'asc'").select(
            "path", "row_no", "hcpcs_code", "hcpcs_description"
        )
    ) == to_multiset(expected_asc)
    expected_anweb = (
        (1, row_no, line[0], *line[3:])
        for row_no, line in enumerate(make_quarterly_lines(1), 6)
    )
    assert to_multiset(
        mapped_df.filter("feed = 'anweb'").select(
            "sheet_no", "row_no", *QUARTERLY_FIELDS
        )
    ) == to_multiset(expected_anweb)
    changes = {
        row.path: (len(row.renamed), row.missing)
        for row in layout_changes(spark, data_dir).collect()
    }
    assert changes == {
        "q": (48, []),
        "one": (1, []),
        "all": (4, []),
        "moved": (2, []),
        "wide": (0, []),
    }


def test_quarantines_rows_that_cannot_be_realigned(spark, tmp_path, output):
    rows = [
        *make_landed_rows(
            "no codes", "ASC AA", {3: HEADER[1:], 4: make_addendum_lines(1)[0][1:]}
        ),
        *make_landed_rows("no header", "ASC EE", {0: ["Withdrawn"]}),
        *make_landed_rows(
            "far",
            "ASC EE",
            {
                0: ["HCPCS Code"],
                1: ["A0001"],
                2**31 - 2: ["B0002"],
                2**31 - 1: ["B0002"],
            },
        ),
    ]
    data_dir = write_tables(tmp_path / "tables", {"asc_sheet_rows": rows * 2})
    input_paths = (f"{data_dir}/{feed}_sheet_rows.parquet" for feed in ("anweb", "asc"))
    table = realign_editions(spark, *input_paths, output)["asc"]
    assert to_multiset(
        table.read().select("path", "row_no", "source_row_no")
    ) == to_multiset([("far", 3, 0), ("far", 4, 1)])
    assert to_multiset(table.read(QUARANTINE).select("path", "reason")) == {
        ("no codes", "no code column found"): 2,
        ("no header", "no header found"): 1,
        ("far", "beyond the last row number"): 2,
    }

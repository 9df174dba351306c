"""Test queries against hand-computed results on small inputs covering ties, nulls and boundary dates."""

from datetime import date, datetime

import pytest

from codemill.queries import all_queries
from tests.support.tables import to_multiset, write_tables
from tests.support.workbooks import (
    QUARTERLY_HEADER,
    make_landed_rows,
    make_quarterly_cells,
)

JAN, FEB, MAR, APR = (date(2019, month, 1) for month in (1, 2, 3, 4))
REVISION_COLUMNS = "hcpcs_code clndr_hcpcs_yr_num act_eff_dt short_description term_dt"
LISTING_COLUMNS = "hcpcs_code added_to_file_date hcpcs_asc_excluded hcpcs_description"
CODE_LIST_COLUMNS = "hcpcs_code hcpcs_description hcpcs_group_begin_dt added_to_file_date hcpcs_group user_id"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def workbook(
    path: str, columns: str, *values: tuple, at: datetime = datetime(2020, 1, 5)
) -> list[dict]:
    cells = [
        QUARTERLY_HEADER,
        *(make_quarterly_cells(**row) for row in rows(columns, *values)),
    ]
    return make_landed_rows(path, "Codes", dict(enumerate(cells, 10)), at=at)


REVISIONS = rows(
    REVISION_COLUMNS,
    ("A", "2020", None, "undated"),
    ("A", "2020", "nan--", "missing"),
    ("A", "2020", "2020-01-01", "tie", "x"),
    ("A", "2020", "2020-01-01", "tie", "y"),
    ("A", "2020", "2020-01-01", "tie", "y"),
    ("A", "2019", "2021-01-01", "older year"),
    ("A", "CY21", "2021-01-01", "no year"),
    (None, "2019", "2019-01-01", None),
    (None, "2018", "2019-01-01", None),
)
LOADS = rows(
    LISTING_COLUMNS,
    *[
        ("A", JAN, "N"),
        ("A", JAN, "N"),
        ("A", FEB, "N"),
        ("A", MAR, "N"),
        ("A", MAR, "Y"),
        ("A", APR, "Y"),
    ],
    *[
        ("B", JAN, "Y"),
        ("B", FEB, "y"),
        ("B", APR, "Y"),
        ("B", None, "N"),
        (None, date(2019, 5, 1), "N"),
    ],
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, columns: str = "*", **tables: list[dict]):
        return to_multiset(
            all_queries()[name](spark, write_tables(tmp_path, tables)).select(
                *columns.split()
            )
        )

    return run_query


def test_ranks_put_null_and_missing_dates_first_and_leave_gaps_after_ties(answer):
    assert answer(
        "revision_ranks", "hcpcs_code hcpcs_description rnk", raw_anweb_codes=REVISIONS
    ) == to_multiset(
        [
            ("A", "undated", 1),
            ("A", "missing", 2),
            ("A", "tie", 3),
            ("A", "tie", 3),
            ("A", "older year", 5),
        ]
        + [(None, None, 1), (None, None, 2)]
    )


def test_reranking_removes_gaps_from_duplicate_descriptions(answer):
    assert answer("description_reranks", raw_anweb_codes=REVISIONS) == to_multiset(
        [
            ("A", "undated", 1, 1),
            ("A", "missing", 2, 2),
            ("A", "tie", 3, 3),
            ("A", "older year", 5, 4),
        ]
        + [(None, None, 1, 1), (None, None, 2, 2)]
    )


def test_latest_revisions_require_valid_date_and_keep_ties(answer):
    latest = answer(
        "latest_code_revisions", "hcpcs_code term_dt", raw_anweb_codes=REVISIONS
    )
    assert latest == to_multiset([("A", "x"), ("A", "y")])


def test_year_filter_boundaries(answer):
    code_years = [
        ("A", "2012"),
        ("A", "2013"),
        ("A", "2019"),
        ("A", "2020"),
        ("A", "2020"),
        (None, "2020"),
        ("A", "2020 "),
    ]
    assert answer(
        "year_filter_audit",
        raw_anweb_codes=rows(REVISION_COLUMNS, *code_years, (None, None)),
    ) == to_multiset(
        [
            ("2012", 2012, 1, 1, False, False, False),
            ("2013", 2013, 1, 1, True, False, False),
            ("2019", 2019, 1, 1, True, True, False),
            ("2020", 2020, 3, 1, True, False, True),
            ("2020 ", None, 1, 1, False, False, False),
            (None, None, 1, 0, False, False, False),
        ]
    )


def test_monthly_changes_report_code_removal_and_reappearance_once_each(answer):
    assert answer("asc_monthly_changes", raw_asc_codes=LOADS) == to_multiset(
        [("A", MAR, FEB, "payable", "both"), ("A", APR, MAR, "both", "excluded")]
        + [("B", FEB, JAN, "excluded", "absent"), ("B", APR, MAR, "absent", "excluded")]
    )


def test_status_period_ends_day_before_next_load(answer):
    assert answer("asc_status_periods", raw_asc_codes=LOADS) == to_multiset(
        [
            ("A", "payable", JAN, date(2019, 2, 28), 2),
            ("A", "both", MAR, date(2019, 3, 31), 1),
            ("A", "excluded", APR, None, 1),
            ("B", "excluded", JAN, date(2019, 1, 31), 1),
            ("B", "excluded", APR, None, 1),
        ]
    )


def test_listing_conflict_requires_both_flags_on_same_date(answer):
    assert answer("asc_listing_conflicts", raw_asc_codes=LOADS) == to_multiset(
        [("A", 1, 4, MAR, MAR)]
    )


def test_revision_effective_date_range_is_inclusive(answer):
    revisions = [
        ("A", "2019", "2019-02-01", "newer", "2019-02-01"),
        ("A", "2018", "2019-02-01", "older", "nan--"),
    ]
    assert answer(
        "asc_listings_as_of",
        raw_asc_codes=LOADS,
        raw_anweb_codes=rows(REVISION_COLUMNS, *revisions),
    ) == to_multiset(
        [
            ("A", JAN, "unknown", None, None, None),
            ("A", FEB, "active", FEB, FEB, "newer"),
            ("A", MAR, "ended", FEB, FEB, "newer"),
        ]
    )


def test_coverage_periods_merge_only_when_overlapping_or_adjacent(answer):
    periods = rows(
        "hcpc_cd hcpc_grp1_ind hcpc_grp1_eff_dt hcpc_grp1_end_dt",
        ("A", "Y", "2019-01-01", "nan--"),
        ("A", "Y", "2019-01-01", "2019-01-31"),
        ("A", "Y", "2019-02-01", "2019-02-27"),
        ("A", "Y", "2019-03-01", None),
        ("A", "Y", "2019-04-01", "9999-12-31"),
        ("B", "Y", "2019-02-01", "2019-01-31"),
        ("C", "y", "2019-02-01", "nan--"),
    )
    expected = [("A", JAN, date(2019, 2, 27), 2), ("A", MAR, None, 2)]
    assert answer("asc_coverage_periods", final_asc_codes=periods) == to_multiset(
        expected
    )


def test_tracks_versions_and_changes_across_quarterly_drops(answer):
    columns = "hcpcs_code short_description act_eff_dt"
    sheet_rows = [
        *workbook(
            "data/2020/01/a",
            columns,
            ("A0001", "Cast", "20190101"),
            ("B0002", "Gone"),
            ("C0003", "Old"),
        )
        * 2,
        *workbook(
            "data/2020/07/b",
            columns,
            (" A0001", "Cast", "20190101.0"),
            ("C0003", "New", "20190229"),
        ),
        *workbook(
            "data/2020/07/c",
            columns,
            ("A0001", "Cast", "20190101"),
            ("D0004", "0"),
            ("25", "Modifier"),
        ),
        *workbook("elsewhere", columns, ("E0005", "No drop")),
    ]
    assert answer("quarter_stack", anweb_sheet_rows=sheet_rows) == to_multiset(
        [
            ("A0001", "Cast", JAN, "2020-01", "2020-07", 2, 3),
            ("B0002", "Gone", None, "2020-01", "2020-01", 1, 1),
            ("C0003", "Old", None, "2020-01", "2020-01", 1, 1),
            ("C0003", "New", None, "2020-07", "2020-07", 1, 1),
            ("25", "Modifier", None, "2020-07", "2020-07", 1, 1),
        ]
    )
    changes = [
        ("B0002", "removed", 0, 1),
        ("C0003", "changed", 1, 1),
        ("D0004", "added", 1, 0),
    ]
    expected = (("2020-07", "2020-01", *change) for change in changes)
    assert answer("quarterly_release_diff", anweb_sheet_rows=sheet_rows) == to_multiset(
        expected
    )


def test_code_master_coalesces_descriptions_by_source_priority(answer):
    revisions = [
        ("a0001 ", "2019", "nan--", "Newest year"),
        ("A0001", "2018", "2020-01-01", "Older"),
    ]
    assert answer(
        "code_master",
        raw_anweb_codes=rows(
            REVISION_COLUMNS,
            *revisions,
            ("B0002", "2020", None, ""),
            ("25", "2020", None, "Short"),
        ),
        raw_asc_codes=rows(
            LISTING_COLUMNS,
            ("B0002", JAN, "N", "Dated"),
            ("B0002", None, "N", "Undated"),
            ("D0004",),
        ),
        raw_descriptors=rows(
            "hcpc descriptor",
            ("B0002", "Unused"),
            ("C0003", "Zebra"),
            ("C0003", "apple"),
        ),
    ) == to_multiset(
        [
            ("A0001", "Newest year", "anweb", True, False, False),
            ("B0002", "Dated", "asc", True, True, True),
            ("C0003", "apple", "descriptors", False, False, True),
            ("D0004", None, None, False, True, False),
        ]
    )


def test_unpivoted_attributes_are_deduplicated_across_columns(answer):
    raw_rows = rows(
        "hcpcs_code clndr_hcpcs_yr_num price1 price3 tos2",
        *[
            ("A", "2017", "", "00", "00"),
            ("A", "2020", "00", "00"),
            ("A", "2020", None, "0"),
            ("A", "CY19", "9"),
        ],
        (None, "2020", "9"),
    )
    values = [
        ("price", "00", 1, 2017, 2020, 2),
        ("price", "0", 3, 2020, 2020, 1),
        ("tos", "00", 2, 2017, 2017, 1),
    ]
    assert answer("code_attribute_rows", raw_anweb_codes=raw_rows) == to_multiset(
        ("A", *value) for value in values
    )


def test_code_list_uses_status_from_latest_listing(answer):
    raw_rows = rows(
        "hcpcs_code clndr_hcpcs_yr_num short_description asc_grp",
        *[
            ("A", "2020", "Cast", "YY"),
            ("A", "2020", "Cast"),
            ("A", "2020", None),
            ("B", "2019", "Old"),
        ],
        ("C", "2020", "Brace", "yy"),
    )
    assert answer(
        "code_list_with_asc_status", raw_anweb_codes=raw_rows, raw_asc_codes=LOADS
    ) == to_multiset(
        [("A", "Cast", "Y", "excluded", APR), ("C", "Brace", None, "unlisted", None)]
    )


def test_drift_uses_null_safe_keys_and_ignores_audit_columns(answer):
    warehouse = [
        ("same", "d", "b", "a", "Y", "me"),
        ("left",),
        ("value", "d", "b", "a", "Y"),
        (None,),
        (None,),
    ]
    online = [
        ("same", "d", "b", "a", "Y", "you"),
        ("right",),
        ("value", "d", "b", "a", None),
        (None,),
    ]
    tables = {
        "warehouse_code_list": rows(CODE_LIST_COLUMNS, *warehouse),
        "online_code_list": rows(CODE_LIST_COLUMNS, *online),
    }
    assert answer(
        "code_list_drift", "hcpcs_code drift warehouse_rows online_rows", **tables
    ) == to_multiset(
        [("left", "only_warehouse", 1, 0), ("right", "only_online", 0, 1)]
        + [("value", "values", 1, 1), (None, "copies", 2, 1)]
    )


def test_stale_rows_report_first_matching_reason(answer):
    raw_rows = rows(
        "hcpcs_code clndr_hcpcs_yr_num short_description asc_dt add_dt",
        ("A", "2020", "d", "b", "a"),
        ("B",),
    )
    keys = [("A", "d"), ("A", None), ("A", "d "), ("B", "d"), ("C", "d"), ("C", "d")]
    published_rows = rows(CODE_LIST_COLUMNS, *((*key, "b", "a") for key in keys))
    assert answer(
        "stale_published_rows",
        "hcpcs_code reason",
        raw_anweb_codes=raw_rows,
        warehouse_code_list=published_rows,
    ) == to_multiset(
        [
            ("A", "null_key"),
            ("A", "superseded"),
            ("B", "withdrawn"),
            ("C", "unknown_code"),
            ("C", "unknown_code"),
        ]
    )


def test_flags_are_reconciled_only_for_years_in_both_tables(answer):
    flags = [
        ("agreed", "2019", "YY"),
        ("out", "2019", "YY"),
        ("absent", "2019", "YY"),
        ("plain", "2019", "yy"),
    ]
    listings = [
        ("agreed", JAN, "N"),
        ("agreed", FEB, "Y"),
        ("out", JAN, "Y"),
        ("plain", date(2019, 12, 31), "N"),
    ]
    assert answer(
        "asc_flag_reconciliation",
        raw_anweb_codes=rows(
            "hcpcs_code clndr_hcpcs_yr_num asc_grp", *flags, ("new", "2018", "YY")
        ),
        raw_asc_codes=rows(
            LISTING_COLUMNS,
            *listings,
            ("new", JAN, "N"),
            ("late", date(2020, 1, 1), "N"),
        ),
    ) == to_multiset(
        [(2019, "out", "flagged_but_excluded"), (2019, "absent", "flagged_not_listed")]
        + [(2019, "plain", "payable_not_flagged"), (2019, "new", "payable_unknown")]
    )


def test_unmatched_codes_apply_normalization_steps_in_order(answer):
    asc_rows = rows(
        LISTING_COLUMNS,
        *zip(["A0001", "\xa0a0001**", "123", "123", "12", "123 *", None]),
    )
    anweb_rows = rows(REVISION_COLUMNS, *zip(["A0001", "00123", None]))
    assert answer(
        "asc_unmatched_codes", raw_asc_codes=asc_rows, raw_anweb_codes=anweb_rows
    ) == to_multiset(
        [("\xa0a0001**", "A0001", True, 1), ("123", "00123", True, 2)]
        + [("12", "12", False, 1), ("123 *", "0123 ", False, 1)]
    )


def test_workbook_is_late_from_next_month_and_year_stamp_rolls_over_in_august(answer):
    end_of_july = datetime(2020, 7, 31, 23, 59)
    next_day = datetime(2020, 8, 1)
    next_year = datetime(2021, 1, 1)
    arrivals = {
        "data/2020/07/a": end_of_july,
        "data/2020/07/b": next_day,
        "data/2020/01/c": next_year,
    }
    tables = {
        "anweb_sheet_rows": [
            row
            for path, received_at in arrivals.items()
            for row in workbook(path, "cov", ("C",), at=received_at)
        ],
        "asc_sheet_rows": make_landed_rows(
            "data/2020/12/d", "Notes", {0: []}, at=next_day
        ),
    }
    assert answer("drop_calendar", **tables) == to_multiset(
        [
            ("anweb", "2020-01", 1, 1, next_year.date(), next_year.date()),
            ("anweb", "2020-04", 0, 0, None, None),
            ("anweb", "2020-07", 2, 1, end_of_july.date(), next_day.date()),
            ("asc", "2020-12", 1, 0, next_day.date(), next_day.date()),
        ]
    )
    assert answer("year_stamp_audit", **tables) == to_multiset(
        [
            ("2020-07", 2020, 2020, 1, False, False),
            ("2020-07", 2020, 2021, 1, False, True),
            ("2020-01", 2021, 2021, 1, True, False),
        ]
    )


def test_date_cells_are_classified_as_missing_valid_or_invalid(answer):
    cells = [None, "0.0", "20190101.0", "99991231", "20190229", " 20190101", "2019011"]
    sheet_rows = workbook(
        "data/2020/01/a",
        "hcpcs_code add_dt",
        *(("A", cell) for cell in cells),
        ("NA", "20000101"),
    )
    empty_column_stats = [
        ("2020-01", column, 7, 0, 0, None, None)
        for column in ("asc_dt", "opps_dt", "act_eff_dt", "term_dt")
    ]
    expected = [
        ("2020-01", "add_dt", 2, 2, 3, JAN, date(9999, 12, 31)),
        *empty_column_stats,
    ]
    assert answer("date_cell_audit", anweb_sheet_rows=sheet_rows * 2) == to_multiset(
        expected
    )


def test_headers_are_classified_as_ok_shifted_renamed_or_missing(answer):
    headers = {
        "ok": {2: ["HCPC"], 10: QUARTERLY_HEADER},
        "renamed": {10: ["HCPC"]},
        "no_header": {10: ["HCPC "]},
    }
    asc_rows = make_landed_rows(
        "m", "ASC BB", {3: ["HCPCS Code"], 7: ["HCPCS Code"]}, 1
    ) + make_landed_rows("m", "Notes", {0: []}, 2)
    anweb_rows = [
        row
        for path, cells in headers.items()
        for row in make_landed_rows(path, "Codes", cells)
    ]
    assert answer(
        "sheet_header_check", anweb_sheet_rows=anweb_rows, asc_sheet_rows=asc_rows * 2
    ) == to_multiset(
        [
            ("anweb", "ok", 0, None, 10, 10, "ok"),
            ("anweb", "renamed", 0, None, 10, 10, "renamed"),
            ("anweb", "no_header", 0, None, 10, None, "no_header"),
            ("asc", "m", 1, "ASC BB", 2, 3, "shifted"),
        ]
    )


def test_rate_change_uses_previous_month_with_valid_rate(answer):
    rates_by_month = {
        "01": [
            ["123", "A2", "12.5"],
            ["0123*", "G2", "12.50"],
            [" 00123", "Z9", "3"],
            ["Note", "A2", "1"],
        ],
        "02": [["123", "A2", "1.234"]],
        "04": [["123", "NA", "0"]],
    }
    sheet_rows = []
    for month, rate_rows in rates_by_month.items():
        cells = [
            ["HCPCS Code"],
            *(
                [code, None, None, indicator, rate]
                for code, indicator, rate in rate_rows
            ),
        ]
        sheet_rows += make_landed_rows(
            f"data/2020/{month}/a", "ASC AA", dict(enumerate(cells, 3))
        )
    assert answer("asc_payment_schedule", asc_sheet_rows=sheet_rows) == to_multiset(
        [
            ("00123", "2020-01", "G2", 12.5, 2, None, None, None),
            ("00123", "2020-04", None, 0, 1, "2020-01", 12.5, -12.5),
        ]
    )


def test_zero_counts_as_missing_token_only_in_quarterly_sheets(answer):
    anweb_rows = workbook(
        "q", "price1 anest_bu line_no", ("0", "", "0"), ("0", "NA"), ("00", None)
    )
    asc_rows = make_landed_rows(
        "m", "ASC AA", {3: ["HCPCS Code"], 4: ["0", "NA", "N/A", "NA"], 5: ["null"]}
    )
    row_caps = [{"path": "m", "sheet": "ASC AA", "row_cap": 1}]
    assert answer(
        "missing_token_audit",
        anweb_sheet_rows=anweb_rows * 2,
        asc_sheet_rows=asc_rows,
        sheet_caps=row_caps,
    ) == to_multiset(
        [
            ("anweb", "price1", "0", 2),
            ("anweb", "anest_bu", "NA", 1),
            ("asc", "hcpcs_description", "N/A", 1),
        ]
    )

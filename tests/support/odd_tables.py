"""Generate small edge-case tables with nulls, duplicates, ties and malformed text. All values are synthetic."""

import random
from datetime import date, datetime

from codemill.layouts import DATE_FIELDS, QUARTERLY
from codemill.sources.tables import (
    FINAL_ASC_CODES,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    WAREHOUSE_CODE_LIST,
    Table,
)
from tests.support.workbooks import (
    QUARTERLY_HEADER,
    make_landed_rows,
    make_quarterly_cells,
)

CODES = [
    "A0001",
    "B0002",
    "C0003",
    "00123",
    "01234",
    "Z9999",
    "Z9999",
    "Z9999",
    *(f"J{n:04d}" for n in range(12)),
]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "nan",
    "00nan",
    "a0001",
    "A0001 ",
    "\xa0B0002",
    "\tC0003\n",
    "A0001*",
    "b0002 **",
    "123",
    "1234",
    "123 ",
    "12",
    "123456",
    "  25",
    "AB",
    "straß",
    "ı0001",
    "𝟘0001",
    "𝟘𝟙𝟚",
    "A0001\n",
    "\u3000A0001\x85",
    "\x1fA0001",
]
TEXTS = [
    "Brace knee left",
    "Brace knee right",
    "Infusion per 10 mg",
    "Repair of hip, each",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "nan",
    "0",
    "BRACE  KNEE LEFT ",
    "Brace knee left ",
    "knee brace left side",
    'say "left", not right',
    "back\\slash\\",
    "two\nlines",
    "car\rreturn",
    "both\r\nends",
    "#remark",
    "5 µg ≥ İ \u212a",
    "\uffee",
    "😀 brace",
    "'quoted'",
    '"',
    "long " * 400,
    "one two three four five six seven eight nine ten",
    "one two three four five six seven",
]
YEARS = ["2012", "2013", "2017", "2019", "2019", "2020", "2020", "2020", "2021"]
EDGE_CASE_YEARS = [
    None,
    "",
    "CY19",
    "2020 ",
    "2020\n",
    "+201",
    "20200",
    "２０２０",
    "0000",
    "9999",
    "201.",
    "2010",
]
DATES = [
    "2015-01-01",
    "2017-12-31",
    "2018-01-01",
    "2018-07-01",
    "2018-06-30",
    "2019-10-15",
    "nan--",
    "nan--",
]
EDGE_CASE_DATES = [
    None,
    "",
    "nan",
    "TBD--",
    "2019-02-29",
    "2020-02-29",
    "2018-7-1",
    "2018-07-1 ",
    "2018-07-1T",
    " 2018-07-01",
    "2018-07-01\n",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2018",
    "20180-7-01",
    "+018-07-01",
]
DATE_CELLS = ["20180701", "20180701.0", "20191015", "20200229", None, None, "0"]
EDGE_CASE_DATE_CELLS = [
    "",
    "0.0",
    ".0",
    "TBD",
    "20190229",
    "99991231",
    "00000101",
    "00010101",
    "2018071",
    "201807011",
    " 20180701",
    "20.0180701",
    "2018-07-01",
    "20180701.00",
    "NA",
    "𝟚𝟘180701",
]
DAYS = [
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2018, 7, 1),
    date(2019, 3, 4),
    date(2019, 10, 15),
    date(2020, 2, 29),
]
EDGE_CASE_DAYS = [None, None, date(1, 1, 2), date(1582, 10, 10), date(9999, 12, 31)]
ARRIVAL_TIMES = [
    datetime(2020, 4, 30, 23, 59),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 12, 31, 23),
    datetime(2021, 1, 1),
]
FOLDERS = [
    "data/2020/01",
    "data/2020/04",
    "data/2020/04",
    "data/2020/05",
    "data/2021/01",
    "data/2020/13",
    "x/data/2020/04",
]
RATES = ["0", "12.5", "12.50", "012.5", "215.85", "999999999.99"]
EDGE_CASE_RATES = [
    None,
    "NA",
    "12.",
    ".5",
    "1.234",
    "-3",
    " 7",
    "7\n",
    "1,200",
    "$5",
    "1e3",
    "1000000000",
    "７",
]
TOKENS = [None, "", "NA", "N/A", "0", "0.0", "00", "1", "A", " ", "null", "#N/A", " NA"]


class _RandomSampler(random.Random):
    def pick(self, typical: list, edge_cases: list, edge_case_rate: float = 0.2):
        return self.choice(edge_cases if self.random() < edge_case_rate else typical)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the workbook files, keyed by table name."""
    rng = _RandomSampler(seed)
    raw_anweb = [_make_raw_anweb_row(rng) for _ in range(500)]
    raw_anweb += [_mutate_row(rng, row) for row in rng.choices(raw_anweb, k=300)]
    asc_rows = [
        row
        for workbook_no in range(14)
        for row in _make_monthly_workbook(rng, workbook_no)
    ]
    sheets = sorted({(row["path"], row["sheet"]) for row in asc_rows})
    base_tables = {
        "anweb_sheet_rows": [
            row
            for workbook_no in range(14)
            for row in _make_quarterly_workbook(rng, workbook_no)
        ],
        "asc_sheet_rows": asc_rows,
        "raw_anweb_codes": [*raw_anweb, {}],
        "raw_asc_codes": [*(_make_raw_asc_row(rng) for _ in range(300)), {}],
        "raw_descriptors": [
            {
                "hcpc": rng.pick(CODES, [None, "", "a0001"], 0.4),
                "descriptor": rng.pick(TEXTS, EDGE_CASE_TEXTS, 0.7),
            }
            for _ in range(120)
        ],
        "final_asc_codes": [
            _make_final_asc_row(rng, row) for row in rng.choices(raw_anweb, k=200)
        ],
        "warehouse_code_list": [
            _make_code_list_row(rng, row) for row in raw_anweb[:150]
        ],
        "online_code_list": [
            _make_code_list_row(rng, row) for row in raw_anweb[30:180]
        ],
    }
    caps = [
        {
            "path": path,
            "sheet": sheet,
            "row_cap": rng.choice([-1, 0, 4, 9, 12, 100, 2**31 - 1]),
        }
        for path, sheet in rng.sample(sheets, len(sheets) * 3 // 4)
    ]
    tables = {name: rng.with_repeats(rows) for name, rows in base_tables.items()}
    editions = {
        f"{feed}_edition_rows": [
            {**row, "path": row["path"].replace("2020", "2022").replace("2021", "2023")}
            for row in tables[f"{feed}_sheet_rows"]
        ]
        for feed in ("anweb", "asc")
    }
    return {**tables, **editions, "sheet_caps": caps}


def _make_random_row(rng: _RandomSampler, table: Table) -> dict:
    pools = {"date": (DAYS, EDGE_CASE_DAYS, 0.1), "string": ([None], TOKENS)}
    return {
        column.name: rng.pick(*pools[column.dataType.typeName()])
        for column in table.schema
    }


def _make_raw_anweb_row(rng: _RandomSampler) -> dict:
    return {
        **_make_random_row(rng, RAW_ANWEB_CODES),
        **{field: rng.pick(DATES, EDGE_CASE_DATES) for field in DATE_FIELDS},
        **{
            f"xref{slot}": rng.pick([None], [*CODES, "", "Q0000"], 0.04 / slot**2)
            for slot in range(1, 6)
        },
        "hcpcs_code": rng.pick(CODES, EDGE_CASE_CODES),
        "clndr_hcpcs_yr_num": rng.pick(YEARS, EDGE_CASE_YEARS, 0.1),
        "long_description": rng.pick(TEXTS, EDGE_CASE_TEXTS),
        "short_description": rng.pick(TEXTS, EDGE_CASE_TEXTS, 0.3),
        "asc_grp": rng.pick(["YY", None], ["yy", "YY ", "Y", ""]),
        "betos": rng.choice([None, "", "none", "B2Q", "C4R"]),
    }


def _mutate_row(rng: _RandomSampler, row: dict) -> dict:
    """Return a copy of the row with one column resampled, to produce key conflicts and ranking ties."""
    column = rng.choice(
        [
            "clndr_hcpcs_yr_num",
            "act_eff_dt",
            "term_dt",
            "asc_grp",
            "short_description",
            "cov",
        ]
    )
    return {**row, column: _make_raw_anweb_row(rng)[column]}


def _make_raw_asc_row(rng: _RandomSampler) -> dict:
    return {
        **_make_random_row(rng, RAW_ASC_CODES),
        "hcpcs_code": rng.pick(CODES, [*EDGE_CASE_CODES, "Q0000", " j0001*"]),
        "hcpcs_description": rng.pick(TEXTS, EDGE_CASE_TEXTS),
        "hcpcs_asc_excluded": rng.pick(["N", "N", "Y"], [None, "y", ""], 0.1),
    }


def _make_final_asc_row(rng: _RandomSampler, raw_row: dict) -> dict:
    return {
        **_make_random_row(rng, FINAL_ASC_CODES),
        "hcpc_cd": raw_row["hcpcs_code"],
        "hcpc_grp1_ind": rng.pick(["Y"], [None, "y"], 0.1),
        "hcpc_grp1_eff_dt": raw_row["asc_dt"],
        "hcpc_grp1_end_dt": raw_row["term_dt"],
    }


def _make_code_list_row(rng: _RandomSampler, raw_row: dict) -> dict:
    return {
        **_make_random_row(rng, WAREHOUSE_CODE_LIST),
        "hcpcs_code": rng.pick([raw_row["hcpcs_code"]], ["Q0000"], 0.05),
        "hcpcs_description": raw_row["short_description"],
        "hcpcs_group": rng.pick(["Y"], [None]),
        "hcpcs_group_begin_dt": raw_row["asc_dt"],
        "hcpcs_group_end_dt": rng.pick([raw_row["term_dt"]], EDGE_CASE_DATES),
        "added_to_file_date": raw_row["add_dt"],
    }


def _make_quarterly_line(rng: _RandomSampler) -> list[str | None]:
    cells = make_quarterly_cells(
        **{
            field: rng.pick(DATE_CELLS[:2], DATE_CELLS + EDGE_CASE_DATE_CELLS, 0.15)
            for field in DATE_FIELDS
        },
        hcpcs_code=rng.pick(CODES, [*EDGE_CASE_CODES, "0"], 0.3),
        record_type=rng.pick(["3", "3", "4", "4", "7", "8"], [None, "3.0", "5"], 0.1),
        long_description=rng.pick(TEXTS[:1], EDGE_CASE_TEXTS),
        short_description=rng.pick(TEXTS[:1], EDGE_CASE_TEXTS),
    )
    if rng.random() < 0.3:
        cells[rng.randrange(len(cells))] = rng.choice(TOKENS)
    extra_cell_only = [*[None] * len(cells), "beyond"]
    return rng.pick(
        [cells],
        [
            cells[:4],
            cells[:40],
            [*cells, "beyond"],
            [],
            ["NA", "0010", "4", "0"],
            extra_cell_only,
        ],
    )


def _make_quarterly_workbook(rng: _RandomSampler, workbook_no: int) -> list[dict]:
    path = f"{FOLDERS[workbook_no % len(FOLDERS)]}/hcpc/{workbook_no}.xlsx"
    received_at = rng.choice(ARRIVAL_TIMES)
    rows = {
        row_no: _make_quarterly_line(rng)
        for row_no in [*range(8, 45), 63, 64, 4095, 4096, 9000, 2**31 - 1]
    }
    header = rng.pick(
        [QUARTERLY_HEADER],
        [["HCPC"], ["hcpc", *QUARTERLY_HEADER[1:]], QUARTERLY_HEADER[:-2]],
        0.3,
    )
    rows[rng.pick([QUARTERLY.header_row], [9, 11], 0.15)] = header
    notes = {QUARTERLY.header_row: QUARTERLY_HEADER, 11: _make_quarterly_line(rng)}
    return make_landed_rows(path, "Codes", rows, 0, received_at) + make_landed_rows(
        path, "Notes", notes, 1, received_at
    )


def _make_payment_cells(workbook_no: int, row_no: int) -> list[str | None]:
    rng = _RandomSampler(100 * workbook_no + row_no)
    return [rng.pick(["A2", "G2"], TOKENS), rng.pick(RATES, EDGE_CASE_RATES, 0.4)]


def _make_monthly_workbook(rng: _RandomSampler, workbook_no: int) -> list[dict]:
    path = f"{FOLDERS[workbook_no % len(FOLDERS)]}/asc/{workbook_no}.xlsx"
    received_at = rng.choice(ARRIVAL_TIMES)
    header_row_by_sheet = {
        "CY 2020 ASC AA": 3,
        "ASC BB": 2,
        "CY 2020 ASC EE": 3,
        "ASC DD1": 3,
        "Late ASC AA": 3,
        "asc aa": 3,
    }
    landed_rows = []
    for sheet_no, (sheet, header_row) in enumerate(
        rng.sample(sorted(header_row_by_sheet.items()), 4)
    ):
        pools = [
            (CODES, [*EDGE_CASE_CODES, "0", "Note"]),
            (TEXTS, EDGE_CASE_TEXTS),
            (TEXTS, EDGE_CASE_TEXTS),
        ]
        rows = {
            row_no: [
                *(rng.pick(*pool, 0.4) for pool in pools),
                *_make_payment_cells(workbook_no, row_no),
            ]
            for row_no in range(18)
        }
        rows |= {
            rng.randrange(18): cells
            for cells in ([], ["NA", None, "N/A"], ["* See the legend"])
        }
        rows[rng.pick([header_row], [header_row + 1], 0.1)] = [
            rng.pick(["HCPCS Code"], ["Code", None], 0.1)
        ]
        landed_rows += make_landed_rows(path, sheet, rows, sheet_no, received_at)
    return landed_rows

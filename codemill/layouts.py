"""Sheet layouts for the quarterly and monthly workbooks."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

# Cell values treated as null in every sheet.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)
# Quarterly sheets also use zero for missing values.
QUARTERLY_MISSING_TOKENS = (*MISSING_TOKENS, "0", "0.0")

# The fields of the quarterly code table, in sheet order.
QUARTERLY_FIELDS = (
    "hcpcs_code",
    "long_description",
    "short_description",
    "price1",
    "price2",
    "price3",
    "price4",
    "mult_pi",
    "cim1",
    "cim2",
    "cim3",
    "mcm1",
    "mcm2",
    "mcm3",
    "statute",
    "labcert1",
    "labcert2",
    "labcert3",
    "labcert4",
    "labcert5",
    "labcert6",
    "labcert7",
    "labcert8",
    "xref1",
    "xref2",
    "xref3",
    "xref4",
    "xref5",
    "cov",
    "asc_grp",
    "asc_dt",
    "opps",
    "opps_pi",
    "opps_dt",
    "procnote",
    "betos",
    "tos1",
    "tos2",
    "tos3",
    "tos4",
    "tos5",
    "anest_bu",
    "add_dt",
    "act_eff_dt",
    "term_dt",
    "action_cd",
)

# Header label for each quarterly date field.
DATE_LABELS = {
    "asc_dt": "ASC_DT",
    "opps_dt": "OPPS_DT",
    "add_dt": "ADD DT",
    "act_eff_dt": "ACT EFF DT",
    "term_dt": "TERM DT",
}
DATE_FIELDS = tuple(DATE_LABELS)


def column_indexes(letters: str) -> list[int]:
    """Convert spreadsheet column letters and ranges, such as ``"A, D:AV"``, to zero-based indexes."""
    indexes = []
    for column_range in letters.split(","):
        first, _, last = column_range.partition(":")
        indexes.extend(range(_column_index(first), _column_index(last or first) + 1))
    return indexes


def _column_index(letters: str) -> int:
    name = letters.strip().upper()
    if not (name.isascii() and name.isalpha()):
        raise ValueError(f"Not a spreadsheet column: {letters!r}")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(name))
        )
        - 1
    )


@dataclass(frozen=True)
class SheetLayout:
    """Tab selection rules and column-to-field mapping for one sheet type.

    Tabs are matched by ``tab_name``, then by ``tab_suffix``, falling back to the first tab.
    ``header_row`` is zero-based. A field's header comes from ``labels`` and defaults to its uppercased name.
    A layout with a ``drop`` (``YYYY-MM``) overrides the default layout of the same name for that drop.
    """

    name: str
    tab_suffix: str | None
    header_row: int
    letters: str
    fields: tuple[str, ...]
    labels: Mapping[str, str]
    missing: tuple[str, ...] = MISSING_TOKENS
    tab_name: str | None = None
    drop: str | None = None
    row_cap: int | None = None

    @cached_property
    def positions(self) -> dict[str, int]:
        """The zero-based column index of each field."""
        return dict(zip(self.fields, column_indexes(self.letters), strict=True))

    @cached_property
    def cell_fields(self) -> list[str | None]:
        """The field name for each column starting at A, with None for unmapped columns."""
        field_by_position = {
            position: field for field, position in self.positions.items()
        }
        return [
            field_by_position.get(position)
            for position in range(max(field_by_position) + 1)
        ]

    def label(self, field: str) -> str:
        return self.labels.get(field, field.upper())


QUARTERLY = SheetLayout(
    name="ANWEB",
    tab_suffix=None,
    header_row=10,
    letters="A, D:AV, B, C",
    fields=(*QUARTERLY_FIELDS, "line_no", "record_type"),
    labels={
        "hcpcs_code": "HCPC",
        "line_no": "SEQNUM",
        "record_type": "RECID",
        **DATE_LABELS,
    },
    missing=QUARTERLY_MISSING_TOKENS,
)

ADDENDUM_FIELDS = ("hcpcs_code", "hcpcs_description")
PAYMENT_FIELDS = (*ADDENDUM_FIELDS, "payment_indicator", "rate")
ADDENDUM_LABELS = dict(
    zip(PAYMENT_FIELDS, ("HCPCS Code", "Description", "Indicator", "Rate"), strict=True)
)

# AA and BB list the codes payable to surgery centers; EE lists the excluded codes.
PAYMENT_ADDENDA = (
    SheetLayout(
        "AA",
        "ASC AA",
        header_row=3,
        letters="A, C:E",
        fields=PAYMENT_FIELDS,
        labels=ADDENDUM_LABELS,
    ),
    SheetLayout(
        "BB",
        "ASC BB",
        header_row=2,
        letters="A, C:E",
        fields=PAYMENT_FIELDS,
        labels=ADDENDUM_LABELS,
    ),
)
ADDENDA = (
    *PAYMENT_ADDENDA,
    SheetLayout(
        "EE",
        "ASC EE",
        header_row=3,
        letters="A, B",
        fields=ADDENDUM_FIELDS,
        labels=ADDENDUM_LABELS,
    ),
)
EXCLUSION_ADDENDUM = "EE"

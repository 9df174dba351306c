"""User-defined overrides for editions whose sheets differ from the default layouts."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from codemill.layouts import (
    ADDENDA,
    ADDENDUM_FIELDS,
    QUARTERLY,
    QUARTERLY_FIELDS,
    SheetLayout,
    column_indexes,
)

# The fields that column letters map to, keyed by layout name.
FEED_FIELDS = {
    QUARTERLY.name: QUARTERLY_FIELDS,
    **{layout.name: ADDENDUM_FIELDS for layout in ADDENDA},
}


@dataclass(frozen=True)
class SheetSettings:
    """Layout overrides for ``sheets`` (ANWEB, AA, BB, EE) in one ``drop`` (``YYYY-MM``), or in all drops if omitted.

    ``tab`` is the exact tab name, matched at any position. ``header_row`` is zero-based, and that row must have
    exactly ``code_label`` in the code column. ``letters`` lists the column letters in the feed's field order,
    such as ``"A, D:AV"``. ``row_cap`` is the number of data rows below the header.
    """

    sheets: Sequence[str]
    drop: str | None = None
    tab: str | None = None
    header_row: int | None = None
    code_label: str | None = None
    letters: str | None = None
    row_cap: int | None = None

    def __post_init__(self) -> None:
        if not self.sheets or not set(self.sheets) <= FEED_FIELDS.keys():
            raise ValueError(
                f"Sheets must be a list of {', '.join(FEED_FIELDS)}, not {self.sheets!r}"
            )
        if self.drop is not None and not re.fullmatch(
            "[0-9]{4}-(0[1-9]|1[0-2])", self.drop
        ):
            raise ValueError(f"A drop is written YYYY-MM, not {self.drop!r}")
        for sheet in self.sheets if self.letters is not None else ():
            column_count = len(column_indexes(self.letters))
            field_count = len(FEED_FIELDS[sheet])
            if column_count != field_count:
                raise ValueError(
                    f"{self.letters!r} gives {column_count} columns, but {sheet} has {field_count} fields"
                )

    def applied_to(self, layout: SheetLayout) -> SheetLayout:
        overrides = {
            "drop": self.drop,
            "tab_name": self.tab,
            "header_row": self.header_row,
            "row_cap": self.row_cap,
        }
        if self.code_label is not None:
            overrides["labels"] = {**layout.labels, "hcpcs_code": self.code_label}
        if self.letters is not None:
            overrides |= {"letters": self.letters, "fields": FEED_FIELDS[layout.name]}
        return replace(
            layout,
            **{name: value for name, value in overrides.items() if value is not None},
        )


def parse_settings(text: str) -> list[SheetSettings]:
    """Parse a JSON array of objects into a list of ``SheetSettings``."""
    return [SheetSettings(**entry) for entry in json.loads(text)]


def apply_sheet_settings(
    layouts: Sequence[SheetLayout], settings: Sequence[SheetSettings]
) -> list[SheetLayout]:
    """Return each layout with global settings applied, plus a variant for each drop that has its own settings.

    Drop-specific settings override global ones. Within each group, later settings take precedence.
    """
    configured_layouts = []
    for layout in layouts:
        entries = sorted(
            (entry for entry in settings if layout.name in entry.sheets),
            key=lambda entry: entry.drop is not None,
        )
        for drop in dict.fromkeys([None, *(entry.drop for entry in entries)]):
            applicable = (entry for entry in entries if entry.drop in (None, drop))
            configured_layouts.append(
                reduce(lambda acc, entry: entry.applied_to(acc), applicable, layout)
            )
    return configured_layouts

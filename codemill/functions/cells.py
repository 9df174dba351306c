"""Cell accessors for ingested sheet rows, whose ``cells`` array holds the values starting at column A."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from codemill.functions.dates import date_cell_value

_LONGEST_FLAG, _LONGEST_TOKEN = 2, 10


def cell_value(position: int, missing_tokens: Sequence[str]) -> Column:
    """Return the cell at ``position``, or null if it is out of range or exactly matches a missing-value token."""
    return F.expr(_cell_value_sql(position, missing_tokens))


def cell_values(positions: Iterable[int], missing_tokens: Sequence[str]) -> Column:
    """Return an array with the ``cell_value`` at each position."""
    return F.expr(
        f"transform(array({', '.join(map(str, positions))}), i -> {_cell_value_sql('i', missing_tokens)})"
    )


def any_cell_filled(positions: Iterable[int], missing_tokens: Sequence[str]) -> Column:
    """Check whether any cell at the given positions has a value.

    Running the same check on named columns, as ``dropna`` does, makes Spark's optimizer infer one constraint
    per subset of columns, which effectively hangs on a 46-column sheet.
    """
    return F.expr(
        f"exists(array({', '.join(map(str, positions))}), i -> {_cell_value_sql('i', missing_tokens)} IS NOT NULL)"
    )


def cell_pattern(cell: str) -> Column:
    """Profile a cell as a flag value, a date's year, a token mask such as 'A9999', or a text length bucket."""
    length = F.length(cell)
    mask = F.translate(
        cell, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
    )
    return (
        F.when(length <= _LONGEST_FLAG, F.concat(F.lit("flag "), cell))
        .when(
            length <= _LONGEST_TOKEN,
            F.coalesce(F.concat(F.lit("year "), F.year(date_cell_value(cell))), mask),
        )
        .otherwise(F.concat(F.lit("text "), F.floor(F.log2(length))))
    )


def _cell_value_sql(position: int | str, missing_tokens: Sequence[str]) -> str:
    cell = f"get(cells, {position})"
    literals = ", ".join(
        "'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for token in missing_tokens
    )
    return f"IF({cell} IN ({literals}), NULL, {cell})" if missing_tokens else cell

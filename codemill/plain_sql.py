"""The queries once more in plain DuckDB SQL, written for clarity and not for scale. Tests compare the two.

A query's statement lies in the ``sql`` folder of its package, under the query's name. It may use the
views in ``plans/sql`` by their file names.
"""

import re
from collections.abc import Callable, Iterator
from importlib.resources import files


def plain_sql(query: Callable) -> str | None:
    """One self-contained statement that gives what the query gives by default, or None if SQL cannot state it."""
    source = files(query.__module__.rsplit(".", 1)[0]) / "sql" / f"{query.__name__}.sql"
    if not source.is_file():
        return None
    statement = source.read_text()
    views = ",\n".join(
        f"{name} AS (\n{text})"
        for name, text in dict(_resolve_view_dependencies(statement)).items()
    )
    return f"WITH {views}\nSELECT * FROM (\n{statement})" if views else statement


def _resolve_view_dependencies(statement: str) -> Iterator[tuple[str, str]]:
    """The name and text of each view that the statement needs, after the views that this one needs."""
    for view in sorted((files("codemill.plans") / "sql").iterdir(), key=str):
        name = view.name.removesuffix(".sql")
        if re.search(rf"\b{name}\b", statement):
            text = view.read_text()
            yield from _resolve_view_dependencies(text)
            yield name, text

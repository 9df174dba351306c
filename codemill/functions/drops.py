"""Extract the data drop and feed from workbook paths of the form ``data/YYYY/MM/KIND/NAME.xlsx``."""

from collections.abc import Iterable
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

DROP_FOLDER = "data/[0-9]{4}/(?:0[1-9]|1[0-2])/"
# Partition columns for ingested rows.
DROP_COLUMNS = ("drop_year", "drop_month")

# Workbook directory for each feed.
FEED_FOLDERS = {"asc": "/asc/", "anweb": "/hcpc/"}


def drop_month(path: str = "path") -> Column:
    """Return the drop month as ``YYYY-MM``, or null if the path has no drop prefix."""
    path_col = F.col(path)
    return F.when(
        path_col.rlike(rf"\A{DROP_FOLDER}"),
        F.translate(path_col.substr(len("data/") + 1, 7), "/", "-"),
    )


def drop_year_and_month(drop: Column) -> tuple[Column, Column]:
    return drop.substr(1, 4).cast("int"), drop.substr(6, 2).cast("int")


def in_drops(drops: Iterable[str], path: str = "path") -> Column:
    """Check whether the path belongs to one of the drops (``YYYY-MM``). Supports predicate pushdown."""
    predicates = [
        F.col(path).startswith(f"data/{drop.replace('-', '/')}/") for drop in drops
    ] or [F.lit(False)]
    # Combine pairwise to keep the expression tree shallow when the drops span many years.
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


def in_feed(feed: str, path: str = "path") -> Column:
    return F.col(path).contains(FEED_FOLDERS[feed])


def feed_name(path: str = "path") -> Column:
    """Return 'asc' or 'anweb' based on the directories in the path, or null if neither matches."""
    return F.coalesce(*(F.when(in_feed(feed, path), feed) for feed in FEED_FOLDERS))

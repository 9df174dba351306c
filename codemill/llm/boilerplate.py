"""Remove boilerplate lines that appear on a large share of a host's pages, such as menus, footers and notices.

Uses only built-in Spark SQL functions. Lines are counted by their 64-bit hash, so counting does not shuffle text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.llm.tasks import unique_column_name
from codemill.operators.joins import lookup
from codemill.session import checkpoint

MAX_RATIO = 0.02
MIN_PAGES = 5

# A page is a duplicate if frequent lines make up at least DUPLICATE_PERCENT of its text.
# When at least MIN_DUPLICATES duplicate pages contain a line, they count as one page for that line.
DUPLICATE_PERCENT = 80
MIN_DUPLICATES = 5

_TRIM_CHARS = " \t\r"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"\Awww\.", ""
    )


def find_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    The content of a heavily duplicated page also meets these thresholds. To preserve it, a page is treated as a
    duplicate if frequent lines make up at least ``DUPLICATE_PERCENT`` of its characters. When ``MIN_DUPLICATES``
    or more such pages contain a line, they count as one in its ``n_pages``. A footer that appears on enough
    other pages is still detected.

    Returns ``host``, ``line_hash``, ``n_pages``, ``host_pages`` and ``ratio``. All counts use map-side
    aggregation and line counts are partitioned by line, so hot hosts and hot lines do not cause task skew.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages_with_host = pages.select(_to_column(host).alias("host"), "text")
    line_counts = _count_lines(pages_with_host, "n_pages", min_pages)
    page_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    ratio = F.col("n_pages") / F.col("host_pages")
    counts = lookup(line_counts, page_counts, ["host"], "inner", nulls_match=True)
    frequent_lines = checkpoint(counts.filter(ratio > max_ratio))
    duplicate_counts = _count_lines(
        _find_duplicate_pages(pages_with_host, frequent_lines),
        "n_copies",
        MIN_DUPLICATES,
    )
    return (
        lookup(
            frequent_lines, duplicate_counts, ["host", "line_hash"], nulls_match=True
        )
        .withColumn(
            "n_pages", F.col("n_pages") - F.coalesce(F.col("n_copies") - 1, F.lit(0))
        )
        .select("host", "line_hash", "n_pages", "host_pages", ratio.alias("ratio"))
        .filter((F.col("n_pages") >= min_pages) & (F.col("ratio") > max_ratio))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Return all pages with their host's boilerplate removed from ``text``, preserving line order.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A line counts
    once per page, and blank lines are always kept. ``min_pages`` protects small sites, where every line appears
    on a large share of the pages. ``count_as`` names a column for the number of lines dropped from each page.
    Heavily duplicated pages and their near-duplicates keep their content; see ``find_boilerplate``.

    Regardless of page count, a host's boilerplate line count is bounded by its mean lines per page divided by
    ``max_ratio``. The per-host lists are checkpointed first, so Spark broadcasts them only if their actual size
    is small; otherwise it shuffles the pages and splits skewed partitions.

    Null text stays null and boilerplate-only pages become empty. Both count as pages, as does each duplicate
    row. Pages with a null host are grouped as one host. A line exactly at ``max_ratio`` is kept. Other columns
    pass through regardless of name, and empty input produces empty output.
    """
    host_col, hashes_col, content_col = (
        unique_column_name(pages, name) for name in ("_host", "_boilerplate", "_kept")
    )
    hashes_by_host = _collect_hashes_by_host(
        find_boilerplate(pages, host, max_ratio, min_pages), host_col, hashes_col
    )

    def is_content(line: Column) -> Column:
        return F.isnull(hashes_col) | ~_sorted_array_contains(
            _line_hash(line), hashes_col
        )

    joined = pages.join(
        hashes_by_host, _to_column(host).eqNullSafe(F.col(host_col)), "left"
    )
    updates = {"text": F.array_join(content_col, "\n")}
    if count_as:
        updates[count_as] = F.coalesce(
            F.array_size(F.split("text", "\n")) - F.array_size(content_col), F.lit(0)
        ).cast("long")
    cleaned = joined.withColumn(
        content_col, F.filter(F.split("text", "\n"), is_content)
    ).withColumns(updates)
    return cleaned.drop(host_col, hashes_col, content_col)


def _count_lines(pages: DataFrame, count_col: str, min_count: int) -> DataFrame:
    """Count the pages containing each line per host, excluding blank lines and counts below ``min_count``."""
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    return (
        pages.select("host", F.explode_outer(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("line_hash").alias(count_col))
        .filter(
            (F.col(count_col) >= min_count)
            & (F.col("line_hash") != _line_hash(F.lit("")))
        )
    )


def _find_duplicate_pages(pages: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return pages where the host's frequent lines make up at least ``DUPLICATE_PERCENT`` of the text."""
    lines = F.split("text", "\n")
    shared_lines = F.filter(
        lines, lambda line: _sorted_array_contains(_line_hash(line), "hashes")
    )
    joined = pages.join(
        _collect_hashes_by_host(frequent_lines, "site", "hashes"),
        F.col("host").eqNullSafe(F.col("site")),
    )
    return joined.filter(
        100 * _total_length(shared_lines) >= DUPLICATE_PERCENT * _total_length(lines)
    )


def _collect_hashes_by_host(
    lines: DataFrame, host_col: str, hashes_col: str
) -> DataFrame:
    """Aggregate line hashes into one sorted array per host and checkpoint the result."""
    sorted_hashes = F.sort_array(F.collect_list("line_hash")).alias(hashes_col)
    return checkpoint(lines.groupBy(F.col("host").alias(host_col)).agg(sorted_hashes))


def _sorted_array_contains(value: Column, array_col: str) -> Column:
    """Binary search a sorted array. ``array_contains`` would take quadratic time on duplicates of a very long page."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(F.get(array_col, next_index) <= target, next_index).otherwise(
                index
            )

        bits = F.sequence(F.log2(F.array_size(array_col)).cast("int"), F.lit(0))
        return F.get(array_col, F.aggregate(bits, F.lit(0), advance)) == target

    # Wrap the value in an array so it is evaluated once rather than at every search step.
    return F.exists(F.array(value), binary_search)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _total_length(lines: Column) -> Column:
    return F.aggregate(
        lines,
        F.lit(0).cast("long"),
        lambda total, line: total + F.length(_trim_line(line)),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column

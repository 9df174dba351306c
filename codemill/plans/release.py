"""End-to-end release pipeline: both feeds, the raw load and the three publish steps."""

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.plans import defaults
from codemill.plans.feeds.output import SKIPPED, write_feed
from codemill.plans.feeds.raw_load import (
    LOAD,
    LandedFeed,
    build_landed_feeds,
    load_feed,
)
from codemill.plans.publish.asc_groups import merge_asc_groups
from codemill.plans.publish.code_lists import publish_code_lists
from codemill.session import checkpoint, run_concurrently, create_scratch_dir
from codemill.sinks.merging import PUBLISH
from codemill.sinks.versioned import Draft, Run, VersionedTable
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    FINAL_ASC_CODES,
    ONLINE_CODE_LIST,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    SHEET_CAPS,
    WAREHOUSE_CODE_LIST,
)

JOURNAL = "releases"

# Maps each table in the release report to its writer.
_WRITERS = {
    **{table.name: LOAD for table in (RAW_ANWEB_CODES, RAW_ASC_CODES)},
    **{
        table.name: PUBLISH
        for table in (FINAL_ASC_CODES, WAREHOUSE_CODE_LIST, ONLINE_CODE_LIST)
    },
}


def run_release(
    spark: SparkSession,
    data_dir: str,
    output: str,
    as_of: date,
    user: str | None = None,
) -> DataFrame:
    """Process the landed workbooks in ``data_dir`` into the published tables in ``output`` and report row counts.

    A release first records the starting table versions in a journal, and each stage is a single commit
    that records its inputs. Reruns are therefore idempotent: they skip completed stages, resume the rest
    and produce the same report. Once a release has completed, a change to the date, the user or the
    landed tables starts a new one.
    """
    landed_paths = [
        table.locate(spark, data_dir)
        for table in (ANWEB_SHEET_ROWS, ASC_SHEET_ROWS, SHEET_CAPS)
    ]
    asc_target = FINAL_ASC_CODES.locate(spark, data_dir)
    list_targets = {
        table.name: table.locate(spark, data_dir)
        for table in (WAREHOUSE_CODE_LIST, ONLINE_CODE_LIST)
    }
    journal = VersionedTable(spark, f"{output}/{JOURNAL}")
    finish_run = Run.over(spark, "finish", landed_paths, as_of, user)
    tables = {name: VersionedTable(spark, f"{output}/{name}") for name in _WRITERS}

    start_versions = _begin_release(
        journal, Run.of("start", as_of, user), finish_run, tables
    )
    load_tasks = (
        partial(_load, spark, feed, data_dir, output)
        for feed in build_landed_feeds(spark, *landed_paths)
    )
    export_tasks = run_concurrently(spark, *load_tasks)
    quarterly_path = tables[RAW_ANWEB_CODES.name].location
    monthly_path = tables[RAW_ASC_CODES.name].location
    run_concurrently(
        spark,
        lambda: merge_asc_groups(
            spark, quarterly_path, monthly_path, asc_target, output, as_of
        ),
        lambda: publish_code_lists(
            spark, quarterly_path, list_targets, output, as_of, user
        ),
        *export_tasks,
    )
    journal.commit(_get_latest_finish_run(journal, finish_run), lambda draft: None)
    return _build_row_count_report(
        spark,
        {
            name: _counts(table, _WRITERS[name], start_versions[name])
            for name, table in tables.items()
        },
    )


def release_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.RELEASE_DATE,
    user: str = defaults.USER,
) -> DataFrame:
    """Run a full release and report before and after row counts for the two raw and three published tables."""
    return run_release(
        spark, data_dir, create_scratch_dir(spark, "release"), as_of, user
    )


def _begin_release(
    journal: VersionedTable,
    start_run: Run,
    finish_run: Run,
    tables: dict[str, VersionedTable],
) -> dict[str, int]:
    """Return the release's starting table versions, which are recorded once and reused on every restart."""
    if not journal.has_committed(_get_latest_finish_run(journal, finish_run)):
        next_start_run = Run.of(
            start_run.writer,
            start_run.token,
            journal.version().commits.get(finish_run.writer),
        )
        versions = {name: table.version().number for name, table in tables.items()}
        journal.commit(next_start_run, lambda draft: draft.settings.update(versions))
    return journal.version().settings


def _get_latest_finish_run(journal: VersionedTable, finish_run: Run) -> Run:
    """Return the run that marks the most recently started release as finished."""
    return Run.of(
        finish_run.writer, finish_run.token, journal.version().commits.get("start")
    )


def _load(
    spark: SparkSession, feed: LandedFeed, data_dir: str, output: str
) -> Callable[[], object]:
    """Load a feed and return a callable that exports it. The rows are computed at most once for both steps."""

    @cache
    def build_feed_rows() -> tuple[DataFrame, DataFrame]:
        sheets = feed.read(feed.sheet_rows())
        return checkpoint(feed.rows_by_workbook(sheets)), sheets.skipped

    def export(draft: Draft) -> None:
        rows, skipped = build_feed_rows()
        write_feed(draft, rows.drop("path").distinct(), {SKIPPED: skipped})

    run = Run.over(spark, "feed", feed.inputs, None)
    load_feed(
        spark,
        feed,
        feed.raw.locate(spark, data_dir),
        output,
        lambda: build_feed_rows()[0],
    )
    return partial(VersionedTable(spark, f"{output}/{feed.name}").commit, run, export)


def _counts(
    table: VersionedTable, writer: str, start_version: int
) -> tuple[int, int, int]:
    """Return the (before, matched, after) row counts from the writer's last commit.

    A commit at or before ``start_version`` means this release had nothing to change.
    """
    commit = table.last_commit(writer)
    counts = commit.counts
    if commit.number > start_version:
        return (
            counts["rows_before"],
            counts.get("rows_matched", 0),
            counts["rows_after"],
        )
    return (
        counts["rows_after"],
        counts.get("rows_matching_after", 0),
        counts["rows_after"],
    )


def _build_row_count_report(
    spark: SparkSession, table_counts: dict[str, tuple[int, int, int]]
) -> DataFrame:
    rows = (
        F.struct(F.lit(name), *(F.lit(count).cast("bigint") for count in counts))
        for name, counts in table_counts.items()
    )
    report = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return report.toDF("table_name", "rows_before", "rows_matched", "rows_after")

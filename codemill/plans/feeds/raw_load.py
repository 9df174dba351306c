"""Incremental raw load: append each landed workbook's feed rows to the raw tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from codemill.operators.joins import anti_join
from codemill.operators.reshape import union_by_name, union_with_label
from codemill.operators.sheets import (
    Sheets,
    count_distinct_rows,
    read_addenda,
    read_quarterly,
)
from codemill.operators.workbooks import Workbooks
from codemill.plans.feeds import monthly, quarterly
from codemill.plans.feeds.output import LEDGER
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.versioned import ROWS, Draft, Run, VersionedTable
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    SHEET_CAPS,
    Table,
)

LOAD = "load"
LOAD_INPUTS = (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    SHEET_CAPS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
)


@dataclass(frozen=True)
class LandedFeed:
    """A feed's name, raw table and input paths, plus the callables that load, parse and transform its sheet rows."""

    name: str
    raw: Table
    inputs: Sequence[str]
    sheet_rows: Callable[[], DataFrame]
    read: Callable[[DataFrame], Sheets]
    build: Callable[..., DataFrame]

    def rows_by_workbook(self, sheets: Sheets) -> DataFrame:
        return self.build(sheets.data_rows, by=["path"])


def build_landed_feeds(
    spark: SparkSession, anweb_rows: str, asc_rows: str, caps: str
) -> tuple[LandedFeed, LandedFeed]:
    """Build the quarterly and monthly feed definitions for the given input paths."""
    return (
        LandedFeed(
            quarterly.OUTPUT_NAME,
            RAW_ANWEB_CODES,
            [anweb_rows],
            partial(ANWEB_SHEET_ROWS.read, spark, anweb_rows, partitions=True),
            read_quarterly,
            quarterly.build_anweb_codes,
        ),
        LandedFeed(
            monthly.OUTPUT_NAME,
            RAW_ASC_CODES,
            [asc_rows, caps],
            partial(ASC_SHEET_ROWS.read, spark, asc_rows, partitions=True),
            lambda rows: read_addenda(rows, SHEET_CAPS.read(spark, caps)),
            monthly.build_asc_codes,
        ),
    )


def load_raw_tables(
    spark: SparkSession,
    anweb_rows: str,
    asc_rows: str,
    caps: str,
    raw_anweb: str,
    raw_asc: str,
    output: str,
) -> dict[str, VersionedTable]:
    """Append new feed rows to both raw tables.

    The tables in ``output`` reference the given raw files as their initial data without copying or modifying
    them, so a load's cost depends only on its new rows. Those rows and their ledger entries commit atomically.

    The ledger records the number of landed sheet rows per workbook. A workbook is reprocessed for missing rows
    if it has grown since then (it first arrived truncated) or has not produced any rows yet.
    """
    feeds = build_landed_feeds(spark, anweb_rows, asc_rows, caps)
    loads = (
        partial(load_feed, spark, feed, start, output)
        for feed, start in zip(feeds, (raw_anweb, raw_asc))
    )
    return {
        feed.raw.name: table
        for feed, table in zip(feeds, run_concurrently(spark, *loads))
    }


def load_feed(
    spark: SparkSession,
    feed: LandedFeed,
    start: str,
    output: str,
    built: Callable[[], DataFrame] | None = None,
) -> VersionedTable:
    """Load one feed incrementally. Pass ``built`` to reuse rows the caller already builds for all workbooks."""
    table = feed.raw.continued(spark, start, f"{output}/{feed.raw.name}")

    def write(draft: Draft) -> None:
        sheet_rows = feed.sheet_rows()
        last_commit = table.last_commit(LOAD)
        rows_before = (
            last_commit.counts["rows_after"] if last_commit else draft.read().count()
        )
        landed = count_distinct_rows(sheet_rows, ["path"]).withColumnRenamed(
            "row_count", "rows_landed"
        )
        ledger = [draft.read(LEDGER)] if LEDGER in draft.parts else []
        pending, filter_pending = None, lambda rows: rows
        if ledger:
            pending = Workbooks(_find_pending_workbooks(landed, *ledger))
            landed = pending.listed.drop("rows_loaded")
            filter_pending = pending.rows_in
        rows = (
            filter_pending(built())
            if built
            else feed.rows_by_workbook(feed.read(filter_pending(sheet_rows)))
        )
        appended, rows_added = _append_new_rows(draft, feed.raw, rows, pending)
        by_path = union_by_name(
            [*ledger, landed, appended.selectExpr("path", "1L AS rows_loaded")]
        ).groupBy("path")
        agg_exprs = F.expr("nvl(sum(rows_loaded), 0) AS rows_loaded"), F.max(
            "rows_landed"
        ).alias("rows_landed")
        draft.replace(LEDGER, by_path.agg(*agg_exprs))
        draft.counts.update(
            rows_before=rows_before, rows_after=rows_before + rows_added
        )

    return table.commit(Run.over(spark, LOAD, feed.inputs), write)


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw load and return the number of rows each landed workbook added to its raw table."""
    inputs = (table.locate(spark, data_dir) for table in LOAD_INPUTS)
    tables = load_raw_tables(spark, *inputs, create_scratch_dir(spark, "raw-load"))
    ledgers = {
        name: table.read(LEDGER).select("path", "rows_loaded")
        for name, table in tables.items()
    }
    return union_with_label("target_table", ledgers)


def _find_pending_workbooks(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return workbooks that may have new rows, with their current ``rows_loaded``, without reading cell data."""
    joined = landed.join(
        ledger.withColumnRenamed("rows_landed", "rows_then"), "path", "left"
    )
    return joined.filter("NOT rows_landed <=> rows_then OR rows_loaded = 0").drop(
        "rows_then"
    )


def _append_new_rows(
    draft: Draft, raw: Table, rows: DataFrame, pending: Workbooks | None
) -> tuple[DataFrame, int]:
    """Append rows not yet stored for their workbook ``path``; return the appended rows and their count."""
    raw.check(rows)
    schema = StructType([*raw.schema, StructField("path", StringType())])
    draft.parts[ROWS] = replace(draft.parts[ROWS], schema=schema.jsonValue())
    if pending and (
        partially_loaded := Workbooks(pending.listed.filter("rows_loaded > 0"))
    ):
        rows = anti_join(
            rows, partially_loaded.rows_in(draft.read()), schema.names, nulls_match=True
        )
    observation = Observation()
    appended = draft.append(
        ROWS,
        rows.select(*schema.names).observe(observation, F.count("*").alias("rows")),
    )
    return appended, observation.get["rows"]

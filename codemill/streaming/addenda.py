"""Streaming jobs for the monthly addenda: the code table, current status per code, and conflict alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.functions.codes import APPROVED_FLAG
from codemill.functions.drops import drop_month
from codemill.operators.joins import lookup, anti_join
from codemill.operators.reshape import union_by_name
from codemill.operators.sheets import (
    SHEET_COLUMNS,
    WITHIN_CAP,
    addendum_fields,
    with_row_caps,
)
from codemill.plans.feeds.exports import with_load_month
from codemill.plans.feeds.monthly import build_asc_codes
from codemill.plans.raw_views import EXCLUDED, get_listings, with_load_year
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.merging import append_folding, append_unseen, partitions_of
from codemill.sinks.versioned import ROWS, Draft, FileLayout, VersionedTable
from codemill.sources.tables import (
    ASC_SHEET_ROWS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    SHEET_CAPS,
)
from codemill.streaming.batches import (
    AVAILABLE_NOW,
    MergeOnReadTable,
    StreamSource,
    TriggerConfig,
    run_stream,
)

HEADERS = "headers"
WAITING = "waiting"
SUMMARIES = "summaries"
FACTS = "facts"

_CODE_AND_YEAR = ("hcpcs_code", "load_year")


def follow_asc_feed(
    spark: SparkSession,
    sheet_rows: str,
    caps: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> VersionedTable:
    """Append new monthly feed rows to the surgery-center (ASC) code table, partitioned by load month.

    A data row may arrive before its sheet's header. It is buffered in the ``waiting`` part until the row at
    the header position arrives and its validation result is recorded in the ``headers`` part. Both parts are
    partitioned by drop month, and a micro-batch reads and writes only its own partitions.
    """

    def parse_cells(df: DataFrame) -> DataFrame:
        return (
            addendum_fields(df)
            .drop("cells")
            .withColumn("drop_month", F.coalesce(drop_month(), F.lit("none")))
        )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        drop_months = partitions_of(batch_df, "drop_month")
        batch_headers_df = batch_df.filter("row_no = header_row").select(
            *SHEET_COLUMNS, "labelled", "drop_month"
        )
        append_unseen(draft, HEADERS, batch_headers_df.distinct(), "drop_month")
        headers_df = draft.read(HEADERS, drop_months).drop("drop_month")
        data_df = batch_df.filter("row_no > header_row").drop("labelled")
        if WAITING in draft.parts:
            data_df = union_by_name([data_df, draft.read(WAITING, drop_months)])
        valid_df = lookup(
            data_df, headers_df.filter("labelled"), SHEET_COLUMNS, "inner"
        )
        codes_df = build_asc_codes(
            with_row_caps(valid_df, SHEET_CAPS.read(spark, caps)).filter(WITHIN_CAP)
        )
        run_concurrently(
            spark,
            lambda: append_unseen(draft, ROWS, with_load_month(codes_df), "load_month"),
            lambda: draft.replace_partitions(
                WAITING,
                anti_join(data_df, headers_df, SHEET_COLUMNS),
                "drop_month",
                drop_months,
            ),
        )

    codes_table = VersionedTable(spark, f"{output}/streamed_asc_codes")
    return run_stream(
        [StreamSource(ASC_SHEET_ROWS, sheet_rows, parse_cells)],
        codes_table,
        write_batch,
        pace,
    )


class StatusTable(MergeOnReadTable):
    """Merge-on-read table that aggregates per-batch summaries into the current status of each code."""

    def fold(self, read_part: Callable[[str], DataFrame]) -> DataFrame:
        return _combine_summaries(read_part(SUMMARIES)).selectExpr(
            "hcpcs_code",
            "last.hcpcs_asc_excluded",
            "last.hcpcs_description",
            "first_listed",
            "last.load_day AS last_listed",
            "first_excluded",
        )


def follow_asc_status(
    spark: SparkSession, raw_asc: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> VersionedTable:
    """Maintain a table of each code's current status. Each micro-batch appends one row per code it contains.

    An exclusion takes precedence over a payable listing on the same day.
    """

    def to_summaries(df: DataFrame) -> DataFrame:
        return get_listings(df).select(
            "hcpcs_code",
            F.struct("load_day", "hcpcs_asc_excluded", "hcpcs_description").alias(
                "last"
            ),
            F.col("load_day").alias("first_listed"),
            F.when(F.col("hcpcs_asc_excluded") == EXCLUDED, F.col("load_day")).alias(
                "first_excluded"
            ),
        )

    def write_batch(draft: Draft, summaries: DataFrame) -> None:
        append_folding(draft, SUMMARIES, summaries, _combine_summaries)

    status_table = StatusTable(spark, f"{output}/asc_status")
    return run_stream(
        [StreamSource(RAW_ASC_CODES, raw_asc, to_summaries)],
        status_table,
        write_batch,
        pace,
    )


def read_asc_status(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of the streamed status table at the given location."""
    return StatusTable(spark, table).read()


def follow_flagged_exclusions(
    spark: SparkSession,
    raw_anweb: str,
    raw_asc: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> VersionedTable:
    """Append one alert per code and exclusion date once a flag and an exclusion for the same year have arrived.

    The ``facts`` part stores the deduplicated flags (rows with a null date) and exclusion dates. State is
    therefore bounded at 367 rows per code and year, regardless of duplicates in the input.
    """

    def select_flags(df: DataFrame) -> DataFrame:
        return with_load_year(
            df.filter(F.col("asc_grp") == APPROVED_FLAG), "hcpcs_code"
        )

    def select_exclusions(df: DataFrame) -> DataFrame:
        return df.filter(F.col("hcpcs_asc_excluded") == EXCLUDED).selectExpr(
            "year(hcpcs_asc_excluded_dt) AS load_year",
            "hcpcs_code",
            "hcpcs_asc_excluded_dt AS excluded_dt",
        )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_df = batch_df.dropna(subset=_CODE_AND_YEAR).select(
            "hcpcs_code", "excluded_dt", "load_year"
        )
        new_df = append_unseen(draft, FACTS, incoming_df.distinct(), "load_year")
        state_df = draft.read(FACTS, partitions_of(new_df, "load_year"))
        alerts_df = union_by_name(
            [
                _find_flagged_exclusion_days(new_df, state_df),
                _find_flagged_exclusion_days(state_df, new_df),
            ]
        ).distinct()
        draft.append(ROWS, alerts_df, FileLayout(["load_year"]))

    sources = [
        StreamSource(RAW_ANWEB_CODES, raw_anweb, select_flags),
        StreamSource(RAW_ASC_CODES, raw_asc, select_exclusions),
    ]
    return run_stream(
        sources, VersionedTable(spark, f"{output}/exclusion_alerts"), write_batch, pace
    )


def stream_asc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available monthly sheet rows and return the ASC code table."""
    sheet_rows = ASC_SHEET_ROWS.locate(spark, data_dir)
    caps = SHEET_CAPS.locate(spark, data_dir)
    return RAW_ASC_CODES.conform(
        follow_asc_feed(
            spark, sheet_rows, caps, create_scratch_dir(spark, "asc-stream")
        ).read()
    )


def stream_latest_asc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available addenda rows and return each code's payable or excluded status."""
    raw_asc = RAW_ASC_CODES.locate(spark, data_dir)
    return follow_asc_status(
        spark, raw_asc, create_scratch_dir(spark, "status-stream")
    ).read()


def stream_flagged_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for codes flagged in the quarterly feed and excluded in the monthly feed in the same year."""
    input_paths = (
        table.locate(spark, data_dir) for table in (RAW_ANWEB_CODES, RAW_ASC_CODES)
    )
    return follow_flagged_exclusions(
        spark, *input_paths, create_scratch_dir(spark, "alert-stream")
    ).read()


def _combine_summaries(summaries: DataFrame) -> DataFrame:
    min_date_aggs = (
        F.min(column).alias(column) for column in ("first_listed", "first_excluded")
    )
    return summaries.groupBy("hcpcs_code").agg(
        F.max("last").alias("last"), *min_date_aggs
    )


def _find_flagged_exclusion_days(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the exclusions in ``left_df`` that have a flag in ``right_df`` for the same code and year."""
    flags_df = right_df.filter("excluded_dt IS NULL").drop("excluded_dt")
    return lookup(
        left_df.filter("excluded_dt IS NOT NULL"), flags_df, _CODE_AND_YEAR, "inner"
    )

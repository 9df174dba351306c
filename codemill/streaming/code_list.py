"""Streaming upsert of raw quarterly rows into a code list."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codemill.functions.stamps import audit_columns
from codemill.operators.reshape import max_row_per_key
from codemill.operators.upsert import upsert
from codemill.plans import defaults
from codemill.plans.publish.backfill import NULL_KEYS
from codemill.plans.publish.list_source import (
    CODE_LIST_RULE,
    HAS_FULL_KEY,
    LIST_KEY,
    PRECEDENCE,
    effective_entries,
)
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.merging import append_folding, append_unseen
from codemill.sinks.versioned import ROWS, Draft, VersionedTable
from codemill.sources.tables import ONLINE_CODE_LIST, RAW_ANWEB_CODES
from codemill.streaming.batches import (
    AVAILABLE_NOW,
    MergeOnReadTable,
    StreamSource,
    TriggerConfig,
    run_stream,
)

START, WINNERS = "start", "winners"


class StreamedCodeList(MergeOnReadTable):
    """Merge-on-read table that upserts the highest-precedence streamed entry per key into the initial code list."""

    def fold(self, read_part: Callable[[str], DataFrame]) -> DataFrame:
        return upsert(
            read_part(START),
            _deduplicate_by_precedence(read_part(WINNERS)),
            CODE_LIST_RULE,
        )


def follow_code_list(
    spark: SparkSession,
    raw_anweb: str,
    target: str,
    output: str,
    as_of: date,
    user: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> VersionedTable:
    """Upsert the effective year's revisions into the code list in ``output``, initialized from ``target``.

    Each micro-batch appends only its own deduplicated entries, so write volume scales with the batch, not the
    list. A late-arriving older revision has no effect. Entries with a null key column could never be
    updated again, so they are quarantined in the ``null_keys`` part.
    """

    def write_batch(draft: Draft, entries: DataFrame) -> None:
        audited_df = entries.withColumns(audit_columns(as_of, user))
        null_key_df = audited_df.filter(f"NOT ({HAS_FULL_KEY})").select(
            *ONLINE_CODE_LIST.columns, "act_eff_dt"
        )
        run_concurrently(
            spark,
            lambda: append_folding(
                draft,
                WINNERS,
                audited_df.filter(HAS_FULL_KEY),
                _deduplicate_by_precedence,
            ),
            lambda: append_unseen(draft, NULL_KEYS, null_key_df.distinct()),
        )

    location = f"{output}/streamed_code_list"
    table = StreamedCodeList(
        spark,
        location,
        {START: ONLINE_CODE_LIST.starting_parts(spark, target, location)[ROWS]},
    )
    return run_stream(
        [
            StreamSource(
                RAW_ANWEB_CODES, raw_anweb, partial(effective_entries, as_of=as_of)
            )
        ],
        table,
        write_batch,
        pace,
    )


def read_streamed_code_list(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of the streamed code list at the given location."""
    return StreamedCodeList(spark, table).read()


def stream_code_list_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.PUBLISH_DATE,
    user: str = defaults.USER,
) -> DataFrame:
    """Stream all available raw quarterly rows and return the updated online code list."""
    input_paths = (
        table.locate(spark, data_dir) for table in (RAW_ANWEB_CODES, ONLINE_CODE_LIST)
    )
    return follow_code_list(
        spark, *input_paths, create_scratch_dir(spark, "list-stream"), as_of, user
    ).read()


def _deduplicate_by_precedence(entries: DataFrame) -> DataFrame:
    return max_row_per_key(
        entries, LIST_KEY, [*PRECEDENCE, "last_edit_date", "user_id"]
    )

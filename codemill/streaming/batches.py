"""Write a stream to a versioned table, with one commit per micro-batch.

Plain Parquet directories are streamed file by file. Versioned tables are streamed commit by commit, so
uncommitted files from an interrupted run are never read and compacted rows are not reprocessed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codemill.operators.reshape import union_by_name
from codemill.session import temporary_copy
from codemill.sinks.versioned import (
    CONSOLIDATION,
    ROWS,
    ChangedInputError,
    Draft,
    Run,
    VersionedTable,
)
from codemill.sources.tables import ANY_FILE_AGE, Table

WriteBatch = Callable[[Draft, DataFrame], object]

_COMMIT = "_commit"


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. Without ``poll_seconds``, the stream processes the available input and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamSource:
    """A source table, its location, and the row-level transformation that prepares it for a stream."""

    table: Table
    location: str
    prepare: Callable[[DataFrame], DataFrame]


class MergeOnReadTable(VersionedTable):
    """A table that batches only append to. Its rows are merged from its other parts at read time."""

    def read(self, name: str = ROWS, version: int | None = None) -> DataFrame:
        if name != ROWS:
            return super().read(name, version)
        version_number = self.version(version).number
        return self.fold(lambda part: self.read(part, version_number))

    def fold(self, read_part: Callable[[str], DataFrame]) -> DataFrame:
        raise NotImplementedError


def run_stream(
    sources: Sequence[StreamSource],
    output: VersionedTable,
    write_batch: WriteBatch,
    trigger_config: TriggerConfig,
) -> VersionedTable:
    """Union the prepared sources and commit each micro-batch as a new output version using ``write_batch``.

    Each version records its batch ID, so replays after a restart are idempotent. The batch is materialized
    first, so ``write_batch`` can read it repeatedly and Spark knows whether it is small enough to broadcast.
    """
    spark = output.spark
    source_tables = {
        source.table.name: VersionedTable(spark, source.location) for source in sources
    }
    versioned_sources = {
        source.table.name: source
        for source in sources
        if source_tables[source.table.name].version_numbers()
    }
    file_sources = [
        source for source in sources if source.table.name not in versioned_sources
    ]

    def read_new_rows(draft: Draft, batch_df: DataFrame) -> DataFrame:
        if not versioned_sources:
            return batch_df
        source_dfs = (
            [batch_df.filter(F.isnull(_COMMIT)).drop(_COMMIT)] if file_sources else []
        )
        batch_versions = dict(
            batch_df.select(f"{_COMMIT}.*")
            .dropna()
            .groupBy("name")
            .max("number")
            .collect()
        )
        for name, source in versioned_sources.items():
            last_read_version = draft.settings.get(f"version of {name}")
            end_version = (
                source_tables[name].version().number
                if last_read_version is None
                else max(last_read_version, batch_versions.get(name, last_read_version))
            )
            draft.settings[f"version of {name}"] = end_version
            source_dfs.append(
                source.prepare(
                    source.table.conform(
                        _read_incremental_rows(
                            source_tables[name], last_read_version, end_version
                        )
                    )
                )
            )
        return union_by_name(source_dfs)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_draft(draft: Draft) -> None:
            with temporary_copy(spark, read_new_rows(draft, batch_df)) as new_rows_df:
                write_batch(draft, new_rows_df)

        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        output.commit(Run("stream", f"{query_id} {batch_id}"), write_draft)

    stream_df = union_by_name(
        [
            *(
                source.prepare(
                    source.table.stream(
                        spark, source.location, trigger_config.files_per_batch
                    )
                )
                for source in file_sources
            ),
            *(
                _read_commit_stream(source_tables[name], name, trigger_config)
                for name in versioned_sources
            ),
        ]
    )
    trigger_options = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output.location}/_progress"
    )
    writer.trigger(**trigger_options).foreachBatch(
        commit_batch
    ).start().awaitTermination()
    return output


def _read_commit_stream(
    table: VersionedTable, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Return a stream of the table's committed version numbers."""
    rate_limit_options = (
        {"maxFilesPerTrigger": trigger_config.files_per_batch}
        if trigger_config.files_per_batch
        else {}
    )
    reader = table.spark.readStream.schema("number long").options(
        pathGlobFilter="*.json", **ANY_FILE_AGE, **rate_limit_options
    )
    return reader.json(table.versions_folder).select(
        F.struct(F.lit(name).alias("name"), "number").alias(_COMMIT)
    )


def _read_incremental_rows(
    table: VersionedTable, last_read_version: int | None, end_version: int
) -> DataFrame:
    """Read rows added after ``last_read_version`` through ``end_version``, or the full snapshot on the first read."""
    part = table.version(end_version).parts[ROWS]
    if last_read_version is None:
        return table.scan(ROWS, part)
    added_folders = []
    for previous, current in pairwise(
        map(table.version, range(last_read_version, end_version + 1))
    ):
        previous_folders, current_folders = (
            set(previous.parts[ROWS].folders),
            current.parts[ROWS].folders,
        )
        if current.writer != CONSOLIDATION:
            if (
                not previous_folders <= set(current_folders)
                or previous.parts[ROWS].adopted != current.parts[ROWS].adopted
            ):
                raise ChangedInputError(
                    f"Version {current.number} of {table.location} takes back streamed rows"
                )
            added_folders += [
                folder for folder in current_folders if folder not in previous_folders
            ]
    return table.scan(ROWS, replace(part, folders=added_folders, adopted=[]))

"""Atomic table commits: write data to new directories, then publish it with a single manifest file.

A table location holds one or more named parts, such as a table, its CSV export and its rejected rows::

    LOCATION/rows/write=3f9c.../part-0000.parquet
    LOCATION/csv/write=71ab.../part-0000.csv
    LOCATION/_versions/0000000001.json

Each version's manifest lists the directories of every part. Directories are immutable and never deleted, so readers
get a consistent snapshot, earlier versions stay readable, and no version references the files of a failed run.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codemill.session import checkpoint_with_metric, run_concurrently
from codemill.storage import StoragePath

ROWS = "rows"
# Writer name for compaction commits, which rewrite files without changing the data.
CONSOLIDATION = "consolidation"

# RFC 4180 CSV with a header: quotes are doubled, whitespace is preserved and nulls are empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "1000000",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}

log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was published; rerun the job."""


class ChangedInputError(RuntimeError):
    """Input data that a table or stream depends on has changed."""


@dataclass(frozen=True)
class Run:
    """An idempotency key that lets a restarted job detect work it has already committed."""

    writer: str
    token: str

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        writer: str,
        input_paths: Iterable[str],
        *settings: object,
    ) -> "Run":
        """Create a run for ``writer`` from the current signatures of its inputs and the given settings."""
        signatures = [
            VersionedTable(spark, location).signature() for location in input_paths
        ]
        return cls.of(writer, signatures, *settings)

    @classmethod
    def of(cls, writer: str, *components: object) -> "Run":
        """Create a run for ``writer`` whose token is a hash of the given components."""
        return cls(writer, hashlib.sha256(repr(components).encode()).hexdigest())


def checkpoint_with_run(
    writer: str, rows: DataFrame, *settings: object
) -> tuple[DataFrame, Run]:
    """Checkpoint the rows and return them with a run keyed on their content checksum.

    Use this for writes that must not be applied twice. The same rows produce the same run, even if the
    input files have since been touched, copied or compacted.
    """
    checkpointed_df, checksum = checkpoint_with_metric(
        rows, F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)"))
    )
    return checkpointed_df, Run.of(writer, checksum, *settings)


@dataclass(frozen=True)
class FileLayout:
    """The storage layout of a part: partition columns, sort order within each file, and file format."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"


PARQUET = FileLayout()
CSV_FILES = FileLayout(format="csv")


@dataclass(frozen=True)
class Part:
    """A dataset stored in ``folders`` under the table location and in external ``adopted`` files."""

    schema: dict
    layout: FileLayout = PARQUET
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)

    @property
    def is_empty(self) -> bool:
        return not (self.folders or self.adopted)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its parts, persistent settings, and the ``writer`` and ``counts`` of its commit.

    ``runs`` maps each writer to its latest run token, and ``commits`` to the version that run created.
    Version 0 records the size of each adopted path.
    """

    number: int = 0
    parts: dict[str, Part] = field(default_factory=dict)
    runs: dict[str, str] = field(default_factory=dict)
    settings: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    writer: str | None = None
    commits: dict[str, int] = field(default_factory=dict)
    adopted_bytes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        manifest = json.loads(text)
        parts = {
            name: Part(layout=FileLayout(**part.pop("layout")), **part)
            for name, part in manifest["parts"].items()
        }
        return cls(**{**manifest, "parts": parts})


class VersionedTable:
    """A table with numbered versions. Version 0 is the state before the first commit."""

    def __init__(
        self, spark: SparkSession, location: str, initial: dict[str, Part] | None = None
    ):
        self.spark = spark
        self._root = StoragePath(spark, location)
        self._initial = Version(parts=initial or {})
        self._last_seen: Version | None = None
        self.location = str(self._root)
        self.versions_folder = f"{self.location}/_versions"

    def version_numbers(self) -> list[int]:
        names = StoragePath(self.spark, self.versions_folder).names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        current = self._current()
        return current if number in (None, current.number) else self._load(number)

    def signature(self) -> tuple:
        """Return a fingerprint for change detection. Also works for locations with unversioned files."""
        return self.location, self.version_numbers()[-1:] or self._root.signature()

    def folders(self, name: str = ROWS, version: int | None = None) -> list[str]:
        """Return a part's data paths, for tools that read the files directly."""
        part = self.version(version).parts[name]
        return [
            *part.adopted,
            *(f"{self.location}/{name}/{folder}" for folder in part.folders),
        ]

    def parts_to_adopt(self) -> dict[str, Part]:
        """Return the current parts as external references, so another table can shallow-clone them."""
        parts = self.version().parts
        return {
            name: replace(part, folders=[], adopted=self.folders(name))
            for name, part in parts.items()
        }

    def partitions(self, name: str = ROWS) -> set[str]:
        """Return a part's partition values."""
        return {
            _parse_partition_value(folder)
            for folder in self.version().parts[name].folders
        }

    def read(self, name: str = ROWS, version: int | None = None) -> DataFrame:
        parts = self.version(version).parts
        if name not in parts:
            raise LookupError(
                f"{self.location} has no part {name}; it has {', '.join(parts) or 'none'}"
            )
        return self.scan(name, parts[name])

    def scan(self, name: str, part: Part) -> DataFrame:
        """Read the part's files using its recorded schema."""
        schema = StructType.fromJson(part.schema)
        if part.is_empty:
            return (
                self.spark.range(1)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = (
            self.spark.read.format(part.layout.format)
            .options(**FORMAT_OPTIONS[part.layout.format])
            .schema(schema)
        )
        dfs = [reader.load(part.adopted)] if part.adopted else []
        if part.folders:
            base_path = f"{self.location}/{name}"
            dfs.append(
                reader.option("basePath", base_path).load(
                    [f"{base_path}/{folder}" for folder in part.folders]
                )
            )
        return reduce(DataFrame.union, (df.to(schema) for df in dfs))

    def has_committed(self, run: Run) -> bool:
        return self.version().runs.get(run.writer) == run.token

    def last_commit(self, writer: str) -> Version | None:
        """Return the writer's latest committed version, if any, ignoring commits that were rolled back."""
        number = self.version().commits.get(writer)
        return None if number is None else self.version(number)

    def commit(
        self, run: Run, write_fn: Callable[["Draft"], object]
    ) -> "VersionedTable":
        """Apply ``write_fn`` to a draft and publish it as the next version. No-op if ``run`` is already committed."""
        current = self.version()
        if current.runs.get(run.writer) == run.token:
            log.info("%s has this %s already", self.location, run.writer)
            return self
        draft = Draft(self, current)
        number = current.number + 1
        write_fn(draft)
        self._record_start(current)
        runs = {**current.runs, run.writer: run.token}
        commits = {**current.commits, run.writer: number}
        self._publish(
            Version(
                number,
                draft.parts,
                runs,
                draft.settings,
                draft.counts,
                run.writer,
                commits,
            )
        )
        return self

    def restore(self, number: int) -> "VersionedTable":
        """Roll back to an earlier version. Only metadata changes, and rolled-back runs can be reapplied.

        Raises ChangedInputError if the version's adopted files have been deleted or have changed size.
        """
        target = self.version(number)
        for path in (path for part in target.parts.values() for path in part.adopted):
            if self.version(0).adopted_bytes.get(path) not in (None, self._size(path)):
                raise ChangedInputError(
                    f"Version {number} of {self.location} is made of {path}, which has changed"
                )
        self._record_start(self.version())
        self._publish(
            replace(target, number=self.version().number + 1, counts={}, writer=None)
        )
        return self

    def _record_start(self, current: Version) -> None:
        """Publish the table's initial parts as version 0 before the first commit."""
        if current is self._initial and current.parts:
            adopted_paths = (
                path for part in current.parts.values() for path in part.adopted
            )
            self._publish(
                replace(
                    current,
                    adopted_bytes={path: self._size(path) for path in adopted_paths},
                )
            )

    def _size(self, path: str) -> int:
        return StoragePath(self.spark, path).size()

    def _current(self) -> Version:
        """Return the latest version. Streams create many, so list them once and then only probe for the next."""
        if self._last_seen is None:
            numbers = self.version_numbers()
            if not numbers:
                return self._initial
            self._last_seen = self._load(numbers[-1])
        while self._version_file(self._last_seen.number + 1).exists():
            self._last_seen = self._load(self._last_seen.number + 1)
        return self._last_seen

    def _load(self, number: int) -> Version:
        manifest_path = self._version_file(number)
        if not manifest_path.exists():
            raise LookupError(f"{self.location} has no version {number}")
        return Version.from_json(manifest_path.read_text())

    def _publish(self, version: Version) -> None:
        try:
            self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"Version {version.number} of {self.location} exists already"
            ) from error
        self._last_seen = version
        log.info(
            "Committed version %d of %s %s",
            version.number,
            self.location,
            version.counts or "",
        )

    def _version_file(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.versions_folder}/{number:010d}.json")


class Draft:
    """Staged changes for the next version. Unmodified parts carry over from the base version."""

    def __init__(self, table: VersionedTable, base_version: Version):
        self._table = table
        self.parts = dict(base_version.parts)
        self.settings = dict(base_version.settings)
        self.counts: dict[str, int] = {}

    def read(
        self, name: str = ROWS, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the part, including staged changes, optionally pruned to the given partitions."""
        part = self.parts[name]
        if partitions is not None:
            part = replace(
                part,
                folders=[
                    folder
                    for folder in part.folders
                    if _parse_partition_value(folder) in partitions
                ],
            )
        return self._table.scan(name, part)

    def replace(self, name: str, rows: DataFrame, layout: FileLayout = PARQUET) -> None:
        """Overwrite the part with the given rows."""
        self.parts[name] = self._write(name, rows, layout)

    def remove(self, name: str) -> None:
        """Drop the part from this version. Earlier versions are unaffected."""
        self.parts.pop(name, None)

    def replace_all(self, parts: Mapping[str, DataFrame]) -> None:
        """Overwrite several parts concurrently."""
        run_concurrently(
            self._table.spark,
            *(partial(self.replace, name, df) for name, df in parts.items()),
        )

    def append(
        self, name: str, rows: DataFrame, layout: FileLayout = PARQUET
    ) -> DataFrame:
        """Append rows without rewriting existing files, and return the new rows read back from storage."""
        new_part = self._write(name, rows, layout)
        existing = self.parts.get(name, Part(new_part.schema))
        self.parts[name] = (
            new_part
            if existing.is_empty
            else replace(existing, folders=existing.folders + new_part.folders)
        )
        return self._table.scan(name, new_part)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with the rows. Files in other partitions are retained."""
        if name in self.parts:
            existing = self.parts[name]
            retained_folders = [
                folder
                for folder in existing.folders
                if _parse_partition_value(folder) not in partitions
            ]
            self.parts[name] = replace(existing, folders=retained_folders)
        self.append(name, rows, FileLayout([partition_by]))

    def _write(self, name: str, rows: DataFrame, layout: FileLayout) -> Part:
        base_path, folders = f"{self._table.location}/{name}", [f"write={uuid.uuid4()}"]
        if layout.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *map(F.col, layout.partition_by))
        if layout.sort_by:
            rows = rows.sortWithinPartitions(
                *layout.partition_by, *map(F.expr, layout.sort_by)
            )
        writer = rows.write.format(layout.format).options(
            **FORMAT_OPTIONS[layout.format]
        )
        writer.partitionBy(*layout.partition_by).save(f"{base_path}/{folders[0]}")
        for column in layout.partition_by:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in StoragePath(
                    self._table.spark, f"{base_path}/{folder}"
                ).names()
                if child.startswith(f"{column}=")
            ]
        return Part(rows.schema.toNullable().jsonValue(), layout, folders)


def _parse_partition_value(folder: str) -> str:
    """Return the value of the last partition column in a directory path, without unescaping it."""
    return folder.rpartition("=")[2]

"""Table definitions and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from codemill.layouts import QUARTERLY_FIELDS
from codemill.sinks.versioned import ROWS, Part, VersionedTable
from codemill.storage import StoragePath

YEAR_STAMP = "clndr_hcpcs_yr_num"

# Cap the micro-batch size so that a stream interrupted while processing a backlog loses little work.
BYTES_PER_BATCH = 2**40
# By default, the file source skips newly arrived files whose modification time is over a week old.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class SchemaMismatchError(ValueError):
    """A declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema. The data is stored as either plain Parquet or a versioned table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        """Resolve the table's path in ``data_dir``: ``NAME`` (job output) if it exists, else ``NAME.parquet``."""
        location = f"{data_dir}/{self.name}"
        return (
            location if StoragePath(spark, location).exists() else f"{location}.parquet"
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.locate(spark, data_dir), verify=False)

    def read(
        self,
        spark: SparkSession,
        location: str,
        verify: bool = True,
        partitions: bool = False,
    ) -> DataFrame:
        """Read the table at ``location``. With ``partitions``, include a versioned table's partition columns.

        Spark reads missing columns as null, so reading the wrong table would go unnoticed.
        With ``verify``, one file is checked for the declared columns first.
        """
        table = VersionedTable(spark, location)
        if table.version_numbers():
            df = table.read()
            partition_columns = table.version().parts[ROWS].layout.partition_by
            self.check(df)
            return df.to(
                StructType(
                    [
                        *self.schema,
                        *(df.schema[name] for name in partition_columns if partitions),
                    ]
                )
            )
        if verify and (
            missing_columns := set(self.columns)
            - set(spark.read.parquet(location).columns)
        ):
            raise SchemaMismatchError(
                f"{location} is not {self.name}: it lacks {', '.join(sorted(missing_columns))}"
            )
        return spark.read.schema(self.schema).parquet(location)

    def stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they arrive in a directory. A single file is read as one micro-batch."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = spark.readStream.schema(self.schema).options(**limit)
        if StoragePath(spark, location).is_file():
            folder, separator, name = location.rpartition("/")
            location = f"{folder}{separator}{{{name}}}"
        return reader.options(**ANY_FILE_AGE).parquet(location)

    def continued(
        self, spark: SparkSession, source: str, output: str
    ) -> VersionedTable:
        """Return the versioned table at ``output``, initialized from ``source`` without modifying the source data."""
        return VersionedTable(spark, output, self.starting_parts(spark, source, output))

    def starting_parts(
        self, spark: SparkSession, source: str, output: str
    ) -> dict[str, Part]:
        """Return initial parts for a table at ``output`` that reference the files at ``source``.

        If ``source`` is itself a versioned table, its other parts, such as a ledger, are included.
        """
        source_table = VersionedTable(spark, source)
        if source_table.version_numbers():
            self.check(source_table.read())
            paths = source_table.folders()
            parts = source_table.parts_to_adopt()
        elif source_table.location == str(StoragePath(spark, output)):
            raise ValueError(
                f"{source} holds plain files, which stay untouched; choose another output folder"
            )
        else:
            self.check(spark.read.parquet(source))
            paths, parts = [source_table.location], {}
        return {**parts, ROWS: Part(self.schema.jsonValue(), adopted=paths)}

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the declared columns in order."""
        self.check(df)
        return df.to(self.schema)

    def fill_up(self, df: DataFrame) -> DataFrame:
        """Add missing columns as typed nulls and conform the result to the declared schema."""
        missing_fields = (
            field for field in self.schema if field.name not in df.columns
        )
        return self.conform(
            df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in missing_fields
                }
            )
        )

    def check(self, df: DataFrame) -> None:
        """Raise SchemaMismatchError if any declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"Rows do not fit {self.name}: {'; '.join(mismatches)}"
            )


def _build_schema(columns: Iterable[str], **types: DataType) -> StructType:
    """Build a schema from the columns in order. Columns not listed in ``types`` default to string."""
    return StructType(
        [StructField(column, types.get(column, StringType())) for column in columns]
    )


_DATE = DateType()
_INT = IntegerType()
_ARRIVAL = TimestampNTZType()

_SHEET_ROWS = _build_schema(
    ["path", "sheet", "sheet_no", "row_no", "cells", "received_at"],
    sheet_no=_INT,
    row_no=_INT,
    cells=ArrayType(StringType()),
    received_at=_ARRIVAL,
)
_CODE_LIST = _build_schema(
    [
        "hcpcs_code",
        "hcpcs_description",
        "hcpcs_group",
        "hcpcs_group_begin_dt",
        "hcpcs_group_end_dt",
        "added_to_file_date",
        "last_edit_date",
        "user_id",
    ],
    last_edit_date=_DATE,
)

WORKBOOK_FILES = Table(
    "workbook_files",
    _build_schema(
        ["path", "received_at", "content"], received_at=_ARRIVAL, content=BinaryType()
    ),
)
ANWEB_SHEET_ROWS = Table("anweb_sheet_rows", _SHEET_ROWS)
ASC_SHEET_ROWS = Table("asc_sheet_rows", _SHEET_ROWS)
ANWEB_EDITION_ROWS = Table("anweb_edition_rows", _SHEET_ROWS)
ASC_EDITION_ROWS = Table("asc_edition_rows", _SHEET_ROWS)
SHEET_CAPS = Table(
    "sheet_caps", _build_schema(["path", "sheet", "row_cap"], row_cap=_INT)
)

RAW_ANWEB_CODES = Table(
    "raw_anweb_codes",
    _build_schema([QUARTERLY_FIELDS[0], YEAR_STAMP, *QUARTERLY_FIELDS[1:]]),
)
RAW_ASC_CODES = Table(
    "raw_asc_codes",
    _build_schema(
        [
            "hcpcs_code",
            "hcpcs_description",
            "hcpcs_asc_excluded",
            "hcpcs_asc_excluded_dt",
            "hcpcs_group",
            "hcpcs_group_begin_dt",
            "hcpcs_group_end_dt",
            "added_to_file_date",
            "last_edit_date",
            "user_id",
        ],
        hcpcs_asc_excluded_dt=_DATE,
        hcpcs_group_begin_dt=_DATE,
        hcpcs_group_end_dt=_DATE,
        added_to_file_date=_DATE,
        last_edit_date=_DATE,
    ),
)
RAW_DESCRIPTORS = Table("raw_descriptors", _build_schema(["hcpc", "descriptor"]))

FINAL_ASC_CODES = Table(
    "final_asc_codes",
    _build_schema(
        [
            "hcpc_cd",
            "hcpc_grp1_ind",
            "hcpc_grp1_eff_dt",
            "hcpc_grp1_end_dt",
            "hcpc_grp2_ind",
            "hcpc_grp2_eff_dt",
            "hcpc_grp2_end_dt",
            "hcpc_grp3_ind",
            "hcpc_grp3_eff_dt",
            "hcpc_grp3_end_dt",
        ],
        hcpc_grp2_eff_dt=_DATE,
        hcpc_grp2_end_dt=_DATE,
        hcpc_grp3_eff_dt=_DATE,
        hcpc_grp3_end_dt=_DATE,
    ),
)
WAREHOUSE_CODE_LIST = Table("warehouse_code_list", _CODE_LIST)
ONLINE_CODE_LIST = Table("online_code_list", _CODE_LIST)

TABLES = (
    WORKBOOK_FILES,
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    SHEET_CAPS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    RAW_DESCRIPTORS,
    FINAL_ASC_CODES,
    WAREHOUSE_CODE_LIST,
    ONLINE_CODE_LIST,
    ANWEB_EDITION_ROWS,
    ASC_EDITION_ROWS,
)

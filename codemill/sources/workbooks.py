"""Read xlsx workbooks into sheet rows, decoding the files in parallel across the cluster."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codemill.functions.drops import DROP_FOLDER
from codemill.operators.joins import anti_join
from codemill.operators.reshape import union_by_name
from codemill.session import SHUFFLE_PARTITIONS, checkpoint
from codemill.sources import xlsx
from codemill.sources.tables import ANWEB_SHEET_ROWS, WORKBOOK_FILES

cloudpickle.register_pickle_by_value(xlsx)

OUTCOME_COLUMNS = (
    "path",
    "received_at",
    "size_bytes",
    "sheet_count",
    "row_count",
    "reason",
)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Sheet rows from the readable files, plus one outcome per file with ``reason`` set on failure."""

    rows: DataFrame
    outcomes: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.outcomes.where("reason IS NOT NULL").select(
            "path", "received_at", "size_bytes", "reason"
        )


def read_workbook_files(
    spark: SparkSession, location: str, xlsx_folder: bool = False
) -> DataFrame:
    """Read each file's ``path``, ``received_at`` and ``content`` from a table or a directory of xlsx files."""
    return (
        read_xlsx_folder(spark, location)
        if xlsx_folder
        else WORKBOOK_FILES.read(spark, location)
    )


def read_xlsx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read xlsx files recursively, using each file's modification time in UTC as ``received_at``."""
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[xX][lL][sS][xX]",
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    received_at = F.timestamp_add(
        "MICROSECOND", F.unix_micros("modificationTime"), epoch
    )
    # Use the _metadata path so that path filters are pushed down to the listing, before any file is opened.
    scanned_df = files_df.select(
        _extract_release_path("_metadata.file_path"),
        received_at.alias("received_at"),
        "content",
    )
    # Spark lists zero-byte files but does not scan them. Add them back so that empty downloads are quarantined.
    empty_files_df = anti_join(
        _list_input_files(files_df).select(_extract_release_path("value")),
        scanned_df,
        ["path"],
    )
    return union_by_name([scanned_df, checkpoint(empty_files_df)])


def decode_workbooks(files_df: DataFrame) -> DecodedWorkbooks:
    """Decode the files into rows and outcomes, checkpointed so that downstream jobs do not decode them again."""
    records_df = checkpoint(_decode_to_records(files_df, with_rows=True))
    return DecodedWorkbooks(
        rows=records_df.where("row_no IS NOT NULL").select(*ANWEB_SHEET_ROWS.columns),
        outcomes=records_df.where("row_no IS NULL").select(*OUTCOME_COLUMNS),
    )


def inspect_workbooks(files_df: DataFrame) -> DataFrame:
    """Return each file's decoding outcome, without its rows."""
    return _decode_to_records(files_df, with_rows=False).select(*OUTCOME_COLUMNS)


def _decode_to_records(files_df: DataFrame, with_rows: bool) -> DataFrame:
    """Repartition the files evenly and decode them. Decoding costs far more than shuffling the compressed bytes."""
    num_partitions = int(files_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    files_df = files_df.select(*WORKBOOK_FILES.columns).repartition(
        num_partitions, "path"
    )
    decode = partial(xlsx.decode_files, with_rows=with_rows)
    return files_df.mapInArrow(
        decode, from_arrow_schema(xlsx.RECORD_SCHEMA, prefer_timestamp_ntz=True)
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the DataFrame's input file paths in a ``value`` column, keeping the listing in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )


def _extract_release_path(uri_column: str) -> Column:
    """Extract ``path`` from a file URI, starting at ``data/YYYY/MM/`` if present, else stripping the scheme."""
    decoded_uri = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(
        decoded_uri, rf"(?s)\A(?:.*/(?={DROP_FOLDER})|[\w+.-]+:/*(?=/))", ""
    ).alias("path")

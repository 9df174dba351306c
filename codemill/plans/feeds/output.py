"""Output part names and the writer shared by all feeds."""

from functools import partial

from pyspark.sql import DataFrame

from codemill.session import run_concurrently
from codemill.sinks.versioned import CSV_FILES, ROWS, Draft

CSV = "csv"
LEDGER = "ledger"
SKIPPED = "skipped"
QUARANTINE = "quarantine"


def write_feed(draft: Draft, codes: DataFrame, reports: dict[str, DataFrame]) -> None:
    """Write the code table as both Parquet and CSV, and each report as a separate part."""

    def write_codes() -> None:
        draft.replace(ROWS, codes)
        draft.replace(CSV, draft.read(), CSV_FILES)

    report_writers = (partial(draft.replace, name, df) for name, df in reports.items())
    run_concurrently(codes.sparkSession, write_codes, *report_writers)

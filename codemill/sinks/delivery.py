"""Export a table's current snapshot to stable paths for consumers that are not version-aware."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from codemill.session import run_concurrently
from codemill.sinks.versioned import FORMAT_OPTIONS, VersionedTable
from codemill.storage import StoragePath

CURRENT, DELIVERIES = "current", "deliveries"


def deliver(spark: SparkSession, table: str) -> dict[str, str]:
    """Export the current snapshot to ``TABLE/current/parquet`` and ``TABLE/current/csv`` and return these paths.

    Both formats are staged and then renamed into place together, so readers never see a partial or mixed
    delivery. ``current`` is briefly absent between the two renames; if the job stops at that point, rerun
    the delivery. The previous delivery is archived under ``deliveries``.
    """
    source_table = VersionedTable(spark, table)
    root = StoragePath(spark, table)
    version = source_table.version().number
    current_dir = root / CURRENT
    version_marker = f"_version_{version}"
    if not (current_dir / version_marker).exists():
        df = source_table.read(version=version)
        delivery_dir = root / f"{DELIVERIES}/write={uuid.uuid4()}"
        writers = {
            fmt: df.write.format(fmt).options(**options)
            for fmt, options in FORMAT_OPTIONS.items()
        }
        run_concurrently(
            spark,
            *(
                partial(writer.save, f"{delivery_dir}/new/{fmt}")
                for fmt, writer in writers.items()
            ),
        )
        (delivery_dir / f"new/{version_marker}").publish_text("")
        if current_dir.exists():
            current_dir.move_to(delivery_dir / "replaced")
        (delivery_dir / "new").move_to(current_dir)
    return {fmt: str(current_dir / fmt) for fmt in FORMAT_OPTIONS}

"""Test helpers for overriding Spark config, injecting commit failures and capturing query plans."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession

from codemill.storage import StoragePath

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_JOB_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(
    table: str, version: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the given table version is committed, and assert that the block raises."""
    original_publish = StoragePath.publish_text

    def publish_with_failure(path: StoragePath, text: str) -> None:
        is_target_commit = str(path).endswith(f"/{table}/_versions/{version:010d}.json")
        if after or not is_target_commit:
            original_publish(path, text)
        if is_target_commit:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoragePath, "publish_text", publish_with_failure)
        yield


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()

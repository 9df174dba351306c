"""Test atomic commits and maintenance of versioned tables."""

import csv
from pathlib import Path

import pytest

from codemill.session import CHECKPOINT_DIR, checkpoint, temporary_copy
from codemill.sinks.versioned import (
    CSV_FILES,
    ROWS,
    ChangedInputError,
    ConcurrentCommitError,
    Run,
    VersionedTable,
)
from codemill.sources.tables import RAW_DESCRIPTORS, SHEET_CAPS, SchemaMismatchError
from codemill.upkeep import (
    consolidate,
    list_unused_folders,
    list_versions,
    restore_version,
)
from tests.support.odd_tables import EDGE_CASE_TEXTS
from tests.support.sessions import stopped_at_commit
from tests.support.tables import to_multiset, local_path, write_table


@pytest.fixture
def table(spark, output):
    return VersionedTable(spark, f"{output}/numbers")


def append(table, start, end):
    return table.commit(
        Run("test", f"{start}"),
        lambda txn: txn.append(ROWS, table.spark.range(start, end)),
    )


def numbers(df):
    return sorted(row.id for row in df.collect())


def test_commit_is_idempotent_per_run(table):
    append(append(append(table, 0, 2), 2, 4), 2, 4)
    assert (table.version_numbers(), numbers(table.read())) == ([1, 2], [0, 1, 2, 3])


def test_interrupted_commit_is_not_visible_and_can_be_retried(table):
    append(table, 0, 2)
    with stopped_at_commit("numbers", 2):
        append(table, 2, 4)
    assert numbers(table.read()) == [0, 1]
    assert numbers(append(table, 2, 4).read()) == [0, 1, 2, 3]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = append(table, 0, 2).read()
    table.commit(Run("test", "new"), lambda txn: txn.replace(ROWS, spark.range(5, 6)))
    assert (
        numbers(snapshot_df),
        numbers(table.read(version=1)),
        numbers(table.read()),
    ) == ([0, 1], [0, 1], [5])


def test_second_concurrent_commit_is_rejected(spark, table):
    def write_with_concurrent_commit(txn):
        append(table, 0, 1)
        txn.replace(ROWS, spark.range(7, 8))

    with pytest.raises(ConcurrentCommitError):
        table.commit(Run("slow", "1"), write_with_concurrent_commit)
    assert numbers(table.read()) == [0]


def test_run_identity_depends_on_inputs_and_settings(spark, tmp_path):
    write_table(tmp_path / "one.parquet", RAW_DESCRIPTORS, [{}])
    first_run = Run.over(spark, "job", [str(tmp_path)], 1)
    assert (
        first_run
        == Run.over(spark, "job", [str(tmp_path)], 1)
        != Run.over(spark, "job", [str(tmp_path)], 2)
    )
    write_table(tmp_path / "two.parquet", RAW_DESCRIPTORS, [{}])
    assert first_run != Run.over(spark, "job", [str(tmp_path)], 1)


def test_initial_version_can_be_restored(spark, tmp_path, output):
    seed_path = write_table(
        tmp_path / "start.parquet", RAW_DESCRIPTORS, [{"hcpc": "A0001"}]
    )
    table = RAW_DESCRIPTORS.continued(spark, seed_path, output)
    table.commit(Run("test", "1"), lambda txn: txn.replace(ROWS, txn.read().limit(0)))
    assert RAW_DESCRIPTORS.read(spark, output).count() == 0
    restore_version(spark, output, 0)
    assert to_multiset(RAW_DESCRIPTORS.read(spark, output)) == to_multiset(
        [("A0001", None)]
    )
    with pytest.raises(LookupError, match="no version 7"):
        restore_version(spark, output, 7)
    assert (list(list_versions(spark, output)), table.version().number) == (
        [0, 1, 2],
        2,
    )


def test_rejects_schema_mismatch_and_writing_to_input_path(spark, tmp_path, output):
    write_table(tmp_path / "start" / "rows.parquet", RAW_DESCRIPTORS, [])
    seed_path = str(tmp_path / "start")
    with pytest.raises(SchemaMismatchError, match="row_cap is missing"):
        SHEET_CAPS.continued(spark, seed_path, output)
    with pytest.raises(SchemaMismatchError, match="lacks path, row_cap, sheet"):
        SHEET_CAPS.read(spark, seed_path)
    with pytest.raises(ValueError, match="another output"):
        RAW_DESCRIPTORS.continued(spark, seed_path, seed_path)


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, table):
    texts = [
        *EDGE_CASE_TEXTS,
        "text",
        ",",
        '""',
        "\r",
        "\n",
        '\\"',
        "\ufeffmark",
        "nul\0byte",
        "\ttab\t",
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, again string"
    )
    table.commit(Run("test", "1"), lambda txn: txn.replace(ROWS, df, CSV_FILES))
    assert to_multiset(table.read()) == to_multiset(
        (text or None,) * 2 for text in texts
    )
    csv_rows = []
    for path in local_path(table.folders()[0]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == df.columns
        csv_rows += data_rows
    assert to_multiset(csv_rows) == to_multiset((text or "",) * 2 for text in texts)


def test_restore_fails_when_seed_files_have_changed(spark, tmp_path, output):
    seed_path = write_table(
        tmp_path / "start.parquet",
        RAW_DESCRIPTORS,
        [{"hcpc": "A0001"}, {"hcpc": "B0002"}],
    )
    table = RAW_DESCRIPTORS.continued(spark, seed_path, output)
    table.commit(Run("test", "1"), lambda txn: txn.replace(ROWS, txn.read()))
    write_table(tmp_path / "start.parquet", RAW_DESCRIPTORS, [])
    with pytest.raises(ChangedInputError, match="start.parquet"):
        restore_version(spark, output, 0)
    assert restore_version(spark, output, 1).read().count() == 2


def test_compaction_preserves_rows_and_makes_old_folders_reclaimable(spark, table):
    original_folders = append(append(table, 0, 2), 2, 4).folders()
    consolidate(spark, table.location)
    assert (len(table.folders()), numbers(append(table, 2, 4).read())) == (
        1,
        [0, 1, 2, 3],
    )
    assert list_unused_folders(spark, table.location) == []
    assert sorted(
        list_unused_folders(spark, table.location, keep_versions=1)
    ) == sorted(original_folders)


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    assert all(
        local_path(file).is_relative_to(checkpoint_dir)
        for file in checkpoint(spark.range(3)).inputFiles()
    )
    with temporary_copy(spark, spark.range(3)) as temp_df:
        files = [local_path(file) for file in temp_df.inputFiles()]
        assert numbers(temp_df) == [0, 1, 2]
    assert files and all(
        file.is_relative_to(checkpoint_dir) and not file.exists() for file in files
    )

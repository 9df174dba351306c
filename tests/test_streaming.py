"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from codemill.plans.defaults import PUBLISH_DATE, USER
from codemill.plans.feeds.landing import land_workbooks
from codemill.plans.feeds.output import QUARANTINE
from codemill.plans.feeds.raw_load import LOAD_INPUTS, load_raw_tables
from codemill.plans.publish.backfill import NULL_KEYS
from codemill.sinks.versioned import VersionedTable
from codemill.sources.tables import (
    ANWEB_SHEET_ROWS,
    ASC_SHEET_ROWS,
    RAW_ANWEB_CODES,
    RAW_ASC_CODES,
    WORKBOOK_FILES,
)
from codemill.streaming import addenda, code_list, intake
from codemill.streaming.batches import TriggerConfig
from codemill.upkeep import consolidate, create_tables, restore_version
from tests.support.sessions import settings, stopped_at_commit
from tests.support.tables import to_multiset, local_path, write_table
from tests.support.workbooks import ARRIVAL_TIME, make_landed_rows, xlsx

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Output table -> (job, streaming sources, static tables, query that defines the result).
STREAMS = {
    "streamed_asc_codes": (
        addenda.follow_asc_feed,
        [ASC_SHEET_ROWS],
        ["sheet_caps"],
        addenda.stream_asc_feed,
    ),
    "asc_status": (
        addenda.follow_asc_status,
        [RAW_ASC_CODES],
        [],
        addenda.stream_latest_asc_status,
    ),
    "weekly_arrivals": (
        intake.follow_weekly_arrivals,
        [ANWEB_SHEET_ROWS],
        [],
        intake.stream_weekly_arrivals,
    ),
    "exclusion_alerts": (
        addenda.follow_flagged_exclusions,
        [RAW_ANWEB_CODES, RAW_ASC_CODES],
        [],
        addenda.stream_flagged_exclusions,
    ),
    "streamed_code_list": (
        partial(code_list.follow_code_list, as_of=PUBLISH_DATE, user=USER),
        [RAW_ANWEB_CODES],
        ["online_code_list"],
        code_list.stream_code_list_upsert,
    ),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_streams_read_committed_landing_and_raw_data(spark, tmp_path, output):
    content = xlsx([("ASC EE", {3: ["HCPCS Code"], 4: ["123", "Brace"]})])
    file_row = {
        "path": "data/2020/07/asc/a.xlsx",
        "received_at": ARRIVAL_TIME,
        "content": content,
    }
    files_path = write_table(tmp_path / "files.parquet", WORKBOOK_FILES, [file_row])
    create_tables(spark, output)
    with stopped_at_commit("asc_sheet_rows", 2):
        land_workbooks(spark, files_path, output, "asc")
    assert addenda.stream_asc_feed(spark, output).count() == 0
    land_workbooks(spark, files_path, output, "asc")
    load_raw_tables(
        spark, *(table.locate(spark, output) for table in LOAD_INPUTS), output
    )
    for query in (addenda.stream_asc_feed, addenda.stream_latest_asc_status):
        assert to_multiset(
            query(spark, output).select("hcpcs_code", "hcpcs_asc_excluded")
        ) == to_multiset([("00123", "Y")])


@pytest.mark.parametrize("name", ["asc_status", "streamed_code_list"])
def test_rows_written_scale_with_micro_batch_size(
    spark, tmp_path, odd_dir, output, name
):
    job, [source], static_tables, _ = STREAMS[name]
    values = dict.fromkeys(["short_description", "asc_dt", "add_dt"], "text") | {
        "clndr_hcpcs_yr_num": "2020"
    }
    values |= {"hcpcs_asc_excluded": "N", "added_to_file_date": PUBLISH_DATE}
    cumulative_row_counts = []
    for batch_size in (500, 40):
        write_table(
            tmp_path / f"raw/{batch_size}.parquet",
            source,
            [{**values, "hcpcs_code": f"{n}"} for n in range(batch_size)],
        )
        job(
            spark,
            str(tmp_path / "raw"),
            *(f"{odd_dir}/{table}.parquet" for table in static_tables),
            output,
        )
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in local_path(output).rglob("*.parquet")
            )
        )
    assert cumulative_row_counts == [500, 540]


def test_rows_are_buffered_until_sheet_header_is_validated(
    spark, tmp_path, empty_dir, output
):
    def process_batch(batch_number: int, rows: list[dict]) -> tuple[int, int]:
        write_table(tmp_path / "rows" / f"{batch_number}.parquet", ASC_SHEET_ROWS, rows)
        table = addenda.follow_asc_feed(
            spark, str(tmp_path / "rows"), f"{empty_dir}/sheet_caps.parquet", output
        )
        return table.read().count(), table.read(addenda.WAITING).count()

    assert process_batch(
        1,
        make_landed_rows("a", "ASC EE", {4: ["A0001"]})
        + make_landed_rows("b", "ASC EE", {4: ["B0002"]}),
    ) == (0, 2)
    assert process_batch(
        2,
        make_landed_rows("a", "ASC EE", {3: ["HCPCS Code"]})
        + make_landed_rows("b", "ASC EE", {3: ["Code"]}),
    ) == (1, 0)


def test_late_older_revision_is_ignored_and_null_keys_are_quarantined_once(
    spark, tmp_path, empty_dir, output
):
    partial_key = {
        "hcpcs_code": "A0001",
        "clndr_hcpcs_yr_num": "2020",
        "asc_dt": "nan--",
        "add_dt": "nan--",
    }
    for batch_number, effective_date in enumerate(["2019-01-01", "2018-01-01"]):
        revision = {
            **partial_key,
            "short_description": "Brace",
            "act_eff_dt": effective_date,
            "term_dt": effective_date,
        }
        write_table(
            tmp_path / "raw" / f"{batch_number}.parquet",
            RAW_ANWEB_CODES,
            [revision, partial_key],
        )
        target_path = f"{empty_dir}/online_code_list.parquet"
        table = code_list.follow_code_list(
            spark, str(tmp_path / "raw"), target_path, output, PUBLISH_DATE, USER
        )
    assert [row.hcpcs_group_end_dt for row in table.read().collect()] == ["2019-01-01"]
    assert [row.hcpcs_description for row in table.read(NULL_KEYS).collect()] == [None]


def test_intake_registers_each_file_once_and_quarantines_corrupt_files(
    spark, tmp_path, output
):
    for name, content in {
        "sound": xlsx([("Tab", {0: [" "]})]),
        "broken": b"PK",
    }.items():
        write_table(
            tmp_path / "files" / f"{name}.parquet",
            WORKBOOK_FILES,
            [{"path": name, "content": content}],
        )
    run_intake = partial(
        intake.follow_workbook_files,
        spark,
        str(tmp_path / "files"),
        output,
        ONE_FILE_PER_BATCH,
    )
    with stopped_at_commit("workbook_register", after=True):
        run_intake()
    table = run_intake()
    assert to_multiset(
        table.read().select("path", "readable", "row_count")
    ) == to_multiset([("sound", True, 1), ("broken", False, 0)])
    assert to_multiset(table.read(QUARANTINE).select("path", "reason")) == to_multiset(
        [("broken", "archive cut off or damaged")]
    )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, output):
    source_dir = tmp_path / "rows"
    table = VersionedTable(spark, f"{output}/weekly_arrivals")
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            intake.follow_weekly_arrivals,
            spark,
            str(source_dir),
            output,
            TriggerConfig(poll_seconds=1),
        )
        try:
            for batch_number in (1, 2):
                write_table(
                    tmp_path / "complete.parquet",
                    ANWEB_SHEET_ROWS,
                    make_landed_rows("a", "Codes", {0: ["A title"]}),
                )
                (tmp_path / "complete.parquet").rename(
                    source_dir / f"{batch_number}.parquet"
                )
                deadline = time.monotonic() + 120
                while (
                    table.version().number < batch_number
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_multiset(
        future.result().read().select("landed_rows", "distinct_rows")
    ) == to_multiset([(2, 1)])

"""Tests for the command-line interface."""

import pytest

from codemill import cli
from codemill.plain_sql import plain_sql
from codemill.plans.feeds.quarterly import anweb_feed
from codemill.plans.history.revisions import code_snapshot
from codemill.queries import all_queries
from codemill.streaming.addenda import stream_latest_asc_status
from tests.support.tables import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def build_publish_command(data_dir: str, output: str) -> list[str]:
    return [
        "publish-lists",
        *("--raw-anweb", f"{data_dir}/raw_anweb_codes.parquet"),
        *("--targets", f"online={data_dir}/online_code_list.parquet"),
        *("--output", output, "--as-of", "2019-10-15"),
    ]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [
        [],
        ["query"],
        *([job] for job in cli.JOBS),
        *(["query", name] for name in all_queries()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: codemill" in capsys.readouterr().out


def test_publish_then_list_versions_and_restore(odd_dir, output, capsys):
    assert cli.main([*build_publish_command(odd_dir, output), "--log-changes"]) == 0
    assert "at version 1 with change_log" in capsys.readouterr().out
    assert cli.main(["versions", "--table", f"{output}/online"]) == 0
    assert "rows_matched" in capsys.readouterr().out
    assert cli.main(["restore", "--table", f"{output}/online", "--version", "0"]) == 0
    assert "at version 2 with rows" in capsys.readouterr().out


def test_strict_publish_returns_error_code_on_duplicate_keys(odd_dir, output, caplog):
    assert cli.main([*build_publish_command(odd_dir, output), "--strict"]) == 1
    assert "several rows for some keys" in caplog.text


def test_invalid_arguments_fail_fast_with_usage_error(monkeypatch, capsys):
    monkeypatch.delenv("CODEMILL_JDBC_URL", raising=False)
    expected_errors = {
        "publish-lists --raw-anweb a --targets online --output b --as-of 2020-01-01": "not of the form NAME=LOCATION",
        "extract-descriptors --table a --output b --as-of 2020-01-01": "Set CODEMILL_JDBC_URL",
    }
    for command, error_message in expected_errors.items():
        with pytest.raises(SystemExit, match="2"):
            cli.main(command.split())
        assert error_message in capsys.readouterr().err


def test_query_accepts_query_specific_options_and_saves_result(spark, odd_dir, output):
    assert (
        cli.main(
            [
                "query",
                "code_snapshot",
                "--data-dir",
                odd_dir,
                "--day",
                "2015-01-01",
                "--save-to",
                output,
            ]
        )
        == 0
    )
    reference_sql = plain_sql(code_snapshot).replace("2018-07-01", "2015-01-01")
    assert_matches_sql(spark.read.parquet(output), reference_sql, odd_dir)


def test_stream_accepts_files_per_batch_option(odd_dir, output, capsys):
    source_path = f"{odd_dir}/anweb_sheet_rows.parquet"
    assert (
        cli.main(
            [
                "follow-arrivals",
                "--sheet-rows",
                source_path,
                "--output",
                output,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "weekly_arrivals is at version 1" in capsys.readouterr().out


def test_streamed_status_table_requires_read_asc_status_command(
    spark, tmp_path, odd_dir, output
):
    assert (
        cli.main(
            [
                "follow-asc-status",
                "--raw-asc",
                f"{odd_dir}/raw_asc_codes.parquet",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "read-asc-status",
                "--table",
                f"{output}/asc_status",
                "--save-to",
                f"{tmp_path}/status",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/status"),
        plain_sql(stream_latest_asc_status),
        odd_dir,
    )
    with pytest.raises(LookupError, match="no part rows; it has summaries"):
        cli.main(["deliver", "--table", f"{output}/asc_status"])


def test_deliver_writes_feed_to_printed_paths(spark, odd_dir, output, capsys):
    assert (
        cli.main(
            [
                "anweb-feed",
                "--sheet-rows",
                f"{odd_dir}/anweb_sheet_rows.parquet",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert cli.main(["deliver", "--table", f"{output}/anweb_codes"]) == 0
    paths = dict(line.split(": ") for line in capsys.readouterr().out.splitlines()[-2:])
    assert_matches_sql(
        spark.read.parquet(paths["parquet"]), plain_sql(anweb_feed), odd_dir
    )

"""Publish the effective year's code revisions to the warehouse and online code lists."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codemill.functions.dates import real_date
from codemill.functions.stamps import audit_columns
from codemill.operators.reshape import (
    convert_columns,
    max_row_per_key,
    union_with_label,
)
from codemill.operators.upsert import describe_changes, refuse_conflicts, repeated_keys
from codemill.plans import defaults
from codemill.plans.publish.list_source import (
    CODE_LIST_RULE,
    HAS_FULL_KEY,
    LIST_DATES,
    LIST_KEY,
    PRECEDENCE,
    effective_entries,
    winning_entries,
)
from codemill.plans.publish.years import report_malformed_years
from codemill.session import run_concurrently, create_scratch_dir
from codemill.sinks.merging import CHANGE_LOG, PUBLISH, commit_merge, write_merged
from codemill.sinks.versioned import (
    ROWS,
    Draft,
    Run,
    VersionedTable,
    checkpoint_with_run,
)
from codemill.sources.tables import (
    ONLINE_CODE_LIST,
    RAW_ANWEB_CODES,
    WAREHOUSE_CODE_LIST,
)


def merge_code_lists(
    spark: SparkSession,
    raw_anweb: str,
    targets: Mapping[str, str],
    output: str,
    as_of: date,
    user: str | None = None,
    strict: bool = False,
    log_changes: bool = False,
) -> dict[str, VersionedTable]:
    """Commit the upsert to each target list unless already applied. The source is computed once for all targets."""
    raw = RAW_ANWEB_CODES.read(spark, raw_anweb)
    if strict:
        refuse_conflicts(
            repeated_keys(effective_entries(raw, as_of).distinct(), CODE_LIST_RULE)
        )
    tables = {
        name: WAREHOUSE_CODE_LIST.continued(spark, path, f"{output}/{name}")
        for name, path in targets.items()
    }
    source, run = checkpoint_with_run(PUBLISH, winning_entries(raw, as_of, user), as_of)
    log_fn = log_list_changes if log_changes else None
    run_concurrently(
        spark,
        *(
            partial(commit_merge, table, run, source, CODE_LIST_RULE, log_fn)
            for table in tables.values()
        ),
    )
    return tables


def publish_code_lists(
    spark: SparkSession,
    raw_anweb: str,
    targets: Mapping[str, str],
    output: str,
    as_of: date,
    user: str | None = None,
    strict: bool = False,
    log_changes: bool = False,
) -> dict[str, VersionedTable]:
    """Upsert the effective year's revisions into the code lists and write a report of malformed years.

    ``targets`` maps each list's name in ``output`` to the path of its initial data. Key conflicts resolve
    to the latest revision, or fail the publish if ``strict`` is set. With ``log_changes``, each new
    version includes a ``change_log`` part. Call ``restore`` on the table to roll back the run.
    """
    tables, _ = run_concurrently(
        spark,
        lambda: merge_code_lists(
            spark, raw_anweb, targets, output, as_of, user, strict, log_changes
        ),
        lambda: report_malformed_years(spark, raw_anweb, output),
    )
    return tables


def log_list_changes(code_list: DataFrame, source: DataFrame) -> DataFrame:
    """Classify the merge action for each complete source key: 'insert', 'update' or 'restamp' (audit columns only)."""
    column_aliases = {"hcpcs_group": "group", "hcpcs_group_end_dt": "end_dt"}
    return describe_changes(
        code_list,
        source.filter(HAS_FULL_KEY),
        CODE_LIST_RULE,
        column_aliases,
        "restamp",
    )


def build_typed_merge_source(
    raw_anweb: DataFrame, as_of: date, user: str | None
) -> DataFrame:
    """Build the merge source with typed dates. Nulls are valid key values, and null effective dates sort lowest."""
    entries = convert_columns(
        effective_entries(raw_anweb, as_of), [*LIST_DATES, "act_eff_dt"], real_date
    )
    precedence = [column for column in PRECEDENCE if column != "undated"]
    return max_row_per_key(entries, LIST_KEY, precedence).withColumns(
        audit_columns(as_of, user)
    )


def publish_typed_code_list(
    spark: SparkSession,
    raw_anweb: str,
    target: str,
    output: str,
    as_of: date,
    user: str | None = None,
) -> VersionedTable:
    """Upsert into a code list with typed dates, initialized from the list with string dates at ``target``.

    Missing dates are nulls rather than placeholder strings, so the merge needs null-safe equality to be idempotent.
    """

    def write(draft: Draft) -> None:
        if ROWS in draft.parts:
            code_list = draft.read()
        else:
            code_list = convert_columns(
                ONLINE_CODE_LIST.read(spark, target), LIST_DATES, real_date
            )
        source = build_typed_merge_source(
            RAW_ANWEB_CODES.read(spark, raw_anweb), as_of, user
        )
        write_merged(
            draft, code_list, source, replace(CODE_LIST_RULE, nulls_match=True)
        )

    run = Run.over(spark, PUBLISH, [raw_anweb], as_of, user)
    return VersionedTable(spark, f"{output}/typed_code_list").commit(run, write)


def code_list_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.PUBLISH_DATE,
    user: str = defaults.USER,
) -> DataFrame:
    """Publish both code lists and return their union, labeled by ``target``."""
    targets = {
        "warehouse": WAREHOUSE_CODE_LIST.locate(spark, data_dir),
        "online": ONLINE_CODE_LIST.locate(spark, data_dir),
    }
    raw_anweb = RAW_ANWEB_CODES.locate(spark, data_dir)
    output = create_scratch_dir(spark, "list-publish")
    tables = publish_code_lists(spark, raw_anweb, targets, output, as_of, user)
    return union_with_label(
        "target", {name: table.read() for name, table in tables.items()}
    )


def code_list_change_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.PUBLISH_DATE,
    user: str = defaults.USER,
) -> DataFrame:
    """Publish to the warehouse list and return the change log with old and new values."""
    targets = {"warehouse": WAREHOUSE_CODE_LIST.locate(spark, data_dir)}
    raw_anweb = RAW_ANWEB_CODES.locate(spark, data_dir)
    output = create_scratch_dir(spark, "list-publish")
    tables = merge_code_lists(
        spark, raw_anweb, targets, output, as_of, user, log_changes=True
    )
    return tables["warehouse"].read(CHANGE_LOG)


def typed_code_list_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.PUBLISH_DATE,
    user: str = defaults.USER,
) -> DataFrame:
    """Publish the online code list with typed dates and return the result."""
    inputs = (
        table.locate(spark, data_dir) for table in (RAW_ANWEB_CODES, ONLINE_CODE_LIST)
    )
    return publish_typed_code_list(
        spark, *inputs, create_scratch_dir(spark, "typed-publish"), as_of, user
    ).read()

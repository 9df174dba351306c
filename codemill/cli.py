"""Run a job or a query from the command line. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from fractions import Fraction
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from codemill import upkeep
from codemill.operators.upsert import KeyConflictError
from codemill.plans import release
from codemill.plans.catalog import master
from codemill.plans.feeds import (
    configured,
    descriptors,
    editions,
    exports,
    landing,
    monthly,
    quarterly,
    raw_load,
    validated,
)
from codemill.plans.history import payments
from codemill.plans.publish import (
    asc_groups,
    backfill,
    code_lists,
    database,
    list_source,
)
from codemill.plans.quality import estimates, row_caps, rules
from codemill.queries import all_queries
from codemill.session import build_session
from codemill.sheet_settings import SheetSettings, parse_settings
from codemill.sinks.delivery import deliver
from codemill.sinks.versioned import (
    ChangedInputError,
    ConcurrentCommitError,
    VersionedTable,
)
from codemill.sources.database import Database, read_database_query
from codemill.sources.tables import SchemaMismatchError
from codemill.streaming import addenda, code_list, intake
from codemill.streaming.batches import TriggerConfig

JOBS: dict[str, Callable] = {
    "release": release.run_release,
    "land": landing.land_workbooks,
    "realign": editions.realign_editions,
    "infer-caps": row_caps.complete_row_caps,
    "asc-feed": monthly.run_asc_feed,
    "asc-feed-from-files": monthly.run_asc_feed_from_files,
    "anweb-feed": quarterly.run_anweb_feed,
    "anweb-feed-from-files": quarterly.run_anweb_feed_from_files,
    "feeds": configured.run_configured_feeds,
    "deliver": deliver,
    "typed-anweb-feed": validated.run_typed_anweb_feed,
    "enforce-code-length": validated.enforce_code_length,
    "load-raw": raw_load.load_raw_tables,
    "extract-descriptors": descriptors.extract_descriptors,
    "extract-query": read_database_query,
    "screen-raw": rules.screen_raw_table,
    "compact-raw": exports.compact_raw_table,
    "export-csv": exports.export_csv,
    "export-months": exports.export_by_month,
    "reload-months": exports.reload_months,
    "publish-asc": asc_groups.publish_asc_groups,
    "publish-lists": code_lists.publish_code_lists,
    "publish-typed-list": code_lists.publish_typed_code_list,
    "publish-to-database": database.publish_to_database,
    "ordered-list": list_source.write_ordered_list,
    "backfill": backfill.backfill_code_list,
    "code-master": master.write_code_master,
    "payment-schedule": payments.write_payment_schedule,
    "summarise-years": estimates.summarise_years,
    "follow-files": intake.follow_workbook_files,
    "follow-arrivals": intake.follow_weekly_arrivals,
    "follow-asc-feed": addenda.follow_asc_feed,
    "follow-asc-status": addenda.follow_asc_status,
    "follow-exclusions": addenda.follow_flagged_exclusions,
    "follow-code-list": code_list.follow_code_list,
    "read-asc-status": addenda.read_asc_status,
    "read-code-list": code_list.read_streamed_code_list,
    "create-tables": upkeep.create_tables,
    "versions": upkeep.list_versions,
    "restore": upkeep.restore_version,
    "consolidate": upkeep.consolidate,
    "unused-folders": upkeep.list_unused_folders,
}


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not (name and location):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=LOCATION")
    return name, location


def _load_settings_file(path: str) -> list[SheetSettings]:
    try:
        return parse_settings(Path(path).read_text())
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Fraction: {"type": Fraction},
    Sequence[str]: {"nargs": "+"},
    Sequence[SheetSettings]: {"type": _load_settings_file, "metavar": "FILE.json"},
    Mapping[str, str]: {
        "nargs": "+",
        "type": _parse_named_location,
        "metavar": "NAME=LOCATION",
    },
}

log = logging.getLogger("codemill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if the job aborts on a conflict or validation error."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    function = options["function"]
    try:
        arguments = {
            parameter.name: _build_argument(parameter, options)
            for parameter in _get_cli_parameters(function)
        }
    except LookupError as exc:
        parser.error(str(exc))
    try:
        result = function(build_session(options["master"]), **arguments)
    except (
        KeyConflictError,
        SchemaMismatchError,
        ConcurrentCommitError,
        ChangedInputError,
    ) as exc:
        log.error("%s", exc)
        return 1
    if options.get("save_to"):
        result.write.parquet(options["save_to"])
    else:
        _print_result(result)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="codemill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    queries = subparsers.add_parser(
        "query", help="Answer a question about a folder of tables."
    )
    queries = queries.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        _add_command(queries, name, query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        for option in _get_cli_options(parameter):
            required = option.default is option.empty
            command.add_argument(
                "--" + option.name.replace("_", "-"),
                required=required,
                default=option.default,
                help=None if required or not option.default else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[_get_parameter_type(option)],
            )
    if inspect.signature(function).return_annotation is DataFrame:
        command.add_argument(
            "--save-to",
            help="a new folder for the whole result; without it the first rows are shown",
        )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _get_cli_options(parameter: inspect.Parameter) -> list[inspect.Parameter]:
    """Expand a parameter into CLI options. ``Database`` uses the environment to keep credentials out of argv."""
    return {Database: [], TriggerConfig: _get_cli_parameters(TriggerConfig)}.get(
        _get_parameter_type(parameter), [parameter]
    )


def _build_argument(
    parameter: inspect.Parameter, options: Mapping[str, object]
) -> object:
    parameter_type = _get_parameter_type(parameter)
    if parameter_type is Database:
        return Database.from_environment()
    if parameter_type is TriggerConfig:
        return TriggerConfig(
            *(options[option.name] for option in _get_cli_options(parameter))
        )
    return (
        dict(options[parameter.name])
        if parameter_type == Mapping[str, str]
        else options[parameter.name]
    )


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping ``T | None`` to ``T``."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, Mapping):
        for name, item in result.items():
            print(f"{name}: {_format_result(item)}")
    else:
        print(_format_result(result))


def _format_result(result: object) -> str:
    if isinstance(result, VersionedTable):
        version = result.version()
        parts = (
            (
                f"{name} ({result.read(name).count()} rows)"
                if part.layout.format == "parquet"
                else name
            )
            for name, part in sorted(version.parts.items())
        )
        return f"{result.location} is at version {version.number} with {', '.join(parts) or 'no parts'}"
    return "\n".join(result) if isinstance(result, list) else str(result)

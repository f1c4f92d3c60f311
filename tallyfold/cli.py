"""Command-line interface."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType

from tallyfold.catalog import discover_queries
from tallyfold.functions.dates import get_session_time
from tallyfold.jobs.changes import MUTABLE_FOLDER, MutableLedger
from tallyfold.jobs.compaction import MAX_DISORDER, compact_replicas
from tallyfold.jobs.layouts import HISTORY_FOLDER, stored_history_lookups
from tallyfold.jobs.reconciliation import reconcile_stored_copies
from tallyfold.session import build_session
from tallyfold.sources.ledger import Ledger, SchemaError
from tallyfold.sources.schemas import SCHEMAS, TEXT, TIME, Labels
from tallyfold.sources.store import StoredTable, list_obsolete_folders


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    parsed = parser.parse_args(arguments)
    try:
        parsed.command(parsed)
    except SchemaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyfold", description="Ledger analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_handle_list
    )

    run = commands.add_parser("run", help="run a named query")
    run.set_defaults(command=_handle_run)
    run.add_argument("name", choices=discover_queries(), metavar="NAME")
    run.add_argument("--input", required=True, help="the folder of the ledger tables")
    run.add_argument("--output", help="the folder to store tables in")
    run.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the reporting time (default: now)"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="a parameter of the query: JSON, an ISO time, text, or labels=CREDIT,DEBIT,ACTIVE",
    )
    run.add_argument(
        "--explain", action="store_true", help="also print the plan of the result"
    )

    change = commands.add_parser("change", help="update and delete stored transactions")
    change.set_defaults(command=_handle_change)
    change.add_argument(
        "batches", nargs="*", help="Parquet tables of id, deleted and new_status"
    )
    change.add_argument(
        "--input", help="the folder of ledger tables to take new rows from first"
    )
    change.add_argument("--output", required=True, help="the folder of the copies")

    history = commands.add_parser(
        "history", help="answer a batch of account-history requests"
    )
    history.set_defaults(command=_handle_history)
    history.add_argument("requests", help="a Parquet table of account_id and after_at")
    history.add_argument("answers", help="a folder that does not exist yet")
    history.add_argument(
        "--input", required=True, help="the folder of the ledger tables"
    )
    history.add_argument("--output", required=True, help="the folder of the copies")

    reconcile = commands.add_parser(
        "reconcile", help="compare the stored copies with the ledger"
    )
    reconcile.set_defaults(command=_reconcile)
    reconcile.add_argument(
        "--input", required=True, help="the folder of the ledger tables"
    )
    reconcile.add_argument("--output", required=True, help="the folder of the copies")
    reconcile.add_argument(
        "--repair", action="store_true", help="also remove the differences"
    )

    compact = commands.add_parser(
        "compact", help="rewrite the stored copies that are in disorder"
    )
    compact.set_defaults(command=_handle_compact)
    compact.add_argument("--output", required=True, help="the folder of the copies")
    compact.add_argument(
        "--max-disorder",
        type=float,
        default=MAX_DISORDER,
        help="by what factor a copy may have too many files or too few shards",
    )

    replaced = commands.add_parser(
        "replaced", help="list what a stored table no longer needs"
    )
    replaced.set_defaults(command=_replaced)
    replaced.add_argument("table", help="the folder of the table")
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not PARAMETER=VALUE")
    if name.endswith("labels"):
        return name, Labels(*value.split(","))
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _handle_list(_: argparse.Namespace) -> None:
    for query in discover_queries().values():
        print(f"{query.name}: {query.purpose}")


def _handle_run(arguments: argparse.Namespace) -> None:
    spark = build_session()
    query = discover_queries()[arguments.name]
    options = dict(arguments.set)
    if query.accepts("as_of"):
        options["as_of"] = arguments.as_of or get_session_time(spark)
        print(f"as of {options['as_of'].isoformat()}")
    if query.accepts("output_dir"):
        options["output_dir"] = arguments.output

    result = query.run(spark, arguments.input, **options)
    if arguments.explain:
        result.explain("formatted")
    if arguments.output and not query.accepts("output_dir"):
        table = StoredTable(spark, f"{arguments.output}/{query.name}", result.schema)
        table.replace(result)
        result = table.read()
    result.show(truncate=40)


def _read_columns(path: str, **expected_types: DataType) -> DataFrame:
    df = build_session().read.parquet(path)
    for name, data_type in expected_types.items():
        if name not in df.columns or df.schema[name].dataType != data_type:
            raise SchemaError(
                f"{path} needs a column {name} of type {data_type.simpleString()}"
            )
    return df.select(*expected_types)


def _handle_change(arguments: argparse.Namespace) -> None:
    spark = build_session()
    folder = f"{arguments.output}/{MUTABLE_FOLDER}"
    # Validate the schema of every batch before applying any of them.
    batches = [
        _read_columns(path, id=TEXT, deleted=BooleanType(), new_status=TEXT)
        for path in arguments.batches
    ]
    ledger = MutableLedger(spark, folder, SCHEMAS["account_transactions"])
    if arguments.input:
        ledger.load(Ledger(spark, arguments.input).transactions)
    elif not ledger.transactions.exists():
        raise SystemExit(f"{folder} holds no ledger yet; name one with --input")
    for batch in batches:
        ledger.apply(batch)


def _handle_history(arguments: argparse.Namespace) -> None:
    requests = _read_columns(arguments.requests, account_id=TEXT, after_at=TIME)
    ledger = Ledger(build_session(), arguments.input).transactions
    result = stored_history_lookups(
        ledger, requests, f"{arguments.output}/{HISTORY_FOLDER}"
    )
    result.write.parquet(arguments.answers)


def _reconcile(arguments: argparse.Namespace) -> None:
    ledger = Ledger(build_session(), arguments.input).transactions
    differences = reconcile_stored_copies(ledger, arguments.output, arguments.repair)
    differences.groupBy("copy_name").sum("missing_rows", "surplus_rows").show(
        truncate=False
    )


def _handle_compact(arguments: argparse.Namespace) -> None:
    for result in compact_replicas(
        build_session(), arguments.output, arguments.max_disorder
    ):
        print(
            f"{result.folder}: {result.files_before} files became {result.files_after}"
        )


def _replaced(arguments: argparse.Namespace) -> None:
    for folder in list_obsolete_folders(build_session(), arguments.table):
        print(folder)

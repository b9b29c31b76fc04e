"""Customer value and sales analytics for restaurant chains."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from patronage.dashboard.export import export_dashboard
from patronage.dataset import Dataset
from patronage.gold.jobs import build_gold
from patronage.models.jobs import PREDICTORS, score_model, train_model
from patronage.plans.extract import STANDARD_EXTRACTS, Extract, extract_tables
from patronage.plans.load import load_report, load_tables
from patronage.plans.nightly import run_night
from patronage.plans.rollback import roll_back
from patronage.plans.snapshots import SNAPSHOTS, append_snapshot, start_snapshots
from patronage.registry import get_named_queries
from patronage.session import build_session
from patronage.silver.cleaning import FEEDS
from patronage.silver.jobs import rebuild_silver
from patronage.sources.bronze import (
    PULL_TIMESTAMP_FORMAT,
    register_archive,
    checked_stamp,
    stream_bronze,
)
from patronage.sources.database import FileSource, JdbcSource, Source
from patronage.sources.lake import Lake
from patronage.sources.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    ParquetWarehouse,
    Warehouse,
)
from patronage.streaming.alerts import start_lapse_alert_stream, get_due_alerts
from patronage.streaming.ingest import ingest_available
from patronage.streaming.orders import follow_orders
from patronage.streaming.runner import arriving_files
from patronage.streaming.views import REFRESHES
from patronage.tables import BRONZE_LINES, BRONZE_TABLES, GOLD_TABLES

_BRONZE_TABLES_BY_NAME = {table.name: table for table in BRONZE_TABLES}
_QUERY_PARAMETERS = {
    "--date": "as_of",
    "--start": "start",
    "--end": "end",
    "--categories": "categories",
    "--customers": "customers",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def list_queries(_args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in get_named_queries().items():
        print(f"{name:32}{_get_doc_summary(query_fn)}")


def query(args: Namespace) -> None:
    """Run a named query on a lake or an archive."""
    query_fn = get_named_queries()[args.name]
    kwargs = {}
    for flag, parameter in _QUERY_PARAMETERS.items():
        if (value := getattr(args, flag.removeprefix("--"))) is not None:
            if parameter not in inspect.signature(query_fn).parameters:
                raise SystemExit(f"{args.name} does not take {flag}")
            kwargs[parameter] = value
    _write_or_show(args, query_fn(build_session(), args.data, **kwargs))


def sql(args: Namespace) -> None:
    """Run a Spark SQL statement over the stored tables of a lake."""
    _open_dataset(args).register_views()
    _write_or_show(args, build_session().sql(args.statement))


def dashboard(args: Namespace) -> None:
    """Export each dashboard dataset to Parquet from the stored Gold tables."""
    report_df = export_dashboard(
        build_session(), args.gold, args.folder, args.categories or ()
    )
    report_df.show(truncate=False)


def adopt(args: Namespace) -> None:
    """Initialize a lake from an archive of earlier pulls."""
    register_archive(_open_lake(args), args.data)


def nightly(args: Namespace) -> None:
    """Run the nightly pipeline. To resume a run, pass the same pull timestamp and date."""
    lake = _open_lake(args)
    report_df = run_night(
        lake.spark,
        lake.base,
        args.pulled_at,
        args.as_of,
        _build_source(args),
        _build_warehouse(args, lake),
        _build_extracts(args),
        args.incremental,
    )
    report_df.show(truncate=False)


def rollback(args: Namespace) -> None:
    """Roll back pulls at or after a timestamp and restore all downstream layers."""
    lake = _open_lake(args)
    warehouse = _build_warehouse(args, lake)
    roll_back(lake.spark, lake.base, args.first_faulty, args.as_of, warehouse)
    load_report(lake, warehouse).show(truncate=False)


def extract(args: Namespace) -> None:
    """Extract the source tables into Bronze."""
    extract_tables(
        _open_lake(args), _build_source(args), args.pulled_at, _build_extracts(args)
    )


def silver(args: Namespace) -> None:
    """Rebuild Silver from Bronze."""
    rebuild_silver(_open_lake(args))


def gold(args: Namespace) -> None:
    """Rebuild Gold tables from Silver."""
    tables = [
        table for table in GOLD_TABLES if not args.only or table.name in args.only
    ]
    build_gold(_open_lake(args), args.as_of, tables)


def load(args: Namespace) -> None:
    """Load the Gold tables into the warehouse."""
    lake = _open_lake(args)
    warehouse = _build_warehouse(args, lake)
    load_tables(lake, warehouse)
    load_report(lake, warehouse).show(truncate=False)


def snapshot(args: Namespace) -> None:
    """Store every customer's lifetime value snapshot for one day."""
    dataset = Dataset(_open_lake(args))
    write_snapshot = (
        append_snapshot if dataset.lake.exists(SNAPSHOTS) else start_snapshots
    )
    write_snapshot(dataset.lake, dataset.lines, dataset.options, args.as_of)


def ingest(args: Namespace) -> None:
    """Append new files from a landing folder to a Bronze table."""
    lake = _open_lake(args)
    table = _BRONZE_TABLES_BY_NAME[args.table]
    stream_df = arriving_files(lake.spark, args.inbox, table)
    ingest_available(lake, table, stream_df, args.pulled_at).awaitTermination()


def follow(args: Namespace) -> None:
    """Stream new Bronze pulls into live tables in a separate lake."""
    lake = _open_lake(args)
    streams = {feed: stream_bronze(lake, feed.bronze) for feed in FEEDS}
    follow_orders(
        Lake(lake.spark, args.live), streams, REFRESHES, args.every
    ).awaitTermination()


def alerts(args: Namespace) -> None:
    """Update lapse alerts from new Bronze pulls and show the alerts that are due."""
    lake = _open_lake(args)
    start_lapse_alert_stream(
        lake, stream_bronze(lake, BRONZE_LINES), every=args.every
    ).awaitTermination()
    _write_or_show(args, get_due_alerts(lake, args.as_of))


def train(args: Namespace) -> None:
    """Train a model on the orders up to a date and store it in the lake."""
    lake = _open_lake(args)
    train_model(lake, args.model, _open_dataset(args).lines, args.as_of)


def score(args: Namespace) -> None:
    """Generate predictions as of a date using a stored model."""
    lake = _open_lake(args)
    _write_or_show(
        args, score_model(lake, args.model, _open_dataset(args).lines, args.as_of)
    )


def superseded(args: Namespace) -> None:
    """List superseded output from earlier runs, for a retention policy to expire."""
    print(*_open_lake(args).superseded(), sep="\n")


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC)
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    json_arg = {"type": _read_json, "default": {}, "metavar": "FILE"}
    arg_specs = {
        "name": {"choices": list(get_named_queries()), "metavar": "NAME"},
        "statement": {"help": "such as 'SELECT * FROM location_performance'"},
        "folder": {"help": "where the dashboard tool reads from"},
        "model": {"choices": list(PREDICTORS)},
        "table": {"choices": list(_BRONZE_TABLES_BY_NAME)},
        "first_faulty": {"type": checked_stamp, "help": "the first stamp to withdraw"},
        "--gold": {"required": True, "help": "the folder of the Gold tables"},
        "--lake": {"required": True, "help": "the lake's base folder"},
        "--data": {"required": True, "help": "the folder to read"},
        "--live": {
            "required": True,
            "help": "the base folder of the live tables' lake",
        },
        "--inbox": {"required": True, "help": "the folder where files arrive"},
        "--source": {
            "required": True,
            "help": "a JDBC URL, or a folder of exported tables",
        },
        "--source-options": {
            **json_arg,
            "help": "JSON with JDBC options such as the password",
        },
        "--warehouse": {
            "help": "a JDBC URL or a database of Spark's catalog (default: the lake)"
        },
        "--warehouse-options": {
            **json_arg,
            "help": "JSON with JDBC options such as the password",
        },
        "--pulled-at": {
            "type": checked_stamp,
            "default": now.strftime(PULL_TIMESTAMP_FORMAT),
        },
        "--as-of": {**date_arg, "default": now.date(), "help": "default: today in UTC"},
        "--date": {**date_arg, "help": "the as-of date, for queries that have one"},
        "--start": {**date_arg, "help": "the first day, for queries over a period"},
        "--end": {**date_arg, "help": "the last day, for queries over a period"},
        "--categories": {
            "nargs": "*",
            "help": "menu categories to look at; none means all",
        },
        "--customers": {"nargs": "+", "help": "the ids of the customers to look at"},
        "--overlap-hours": {
            "type": int,
            "default": 0,
            "help": "look this far behind the mark",
        },
        "--incremental": {
            "action": "store_true",
            "help": "merge instead of rebuilding",
        },
        "--only": {"nargs": "+", "choices": [table.name for table in GOLD_TABLES]},
        "--every": {"help": "keep running at an interval such as '5 minutes'"},
        "--output": {
            "help": "write all rows to this new Parquet folder instead of showing some"
        },
    }
    extract_flags = ("--source", "--source-options", "--pulled-at", "--overlap-hours")
    load_flags = ("--warehouse", "--warehouse-options")
    commands = {
        "list": (list_queries,),
        "query": (query, "name", "--data", *_QUERY_PARAMETERS, "--output"),
        "sql": (sql, "statement", "--lake", "--output"),
        "dashboard": (dashboard, "folder", "--gold", "--categories"),
        "adopt": (adopt, "--lake", "--data"),
        "nightly": (
            nightly,
            "--lake",
            *extract_flags,
            "--as-of",
            *load_flags,
            "--incremental",
        ),
        "rollback": (rollback, "first_faulty", "--lake", "--as-of", *load_flags),
        "extract": (extract, "--lake", *extract_flags),
        "silver": (silver, "--lake"),
        "gold": (gold, "--lake", "--as-of", "--only"),
        "load": (load, "--lake", *load_flags),
        "snapshot": (snapshot, "--lake", "--as-of"),
        "ingest": (ingest, "table", "--lake", "--inbox", "--pulled-at"),
        "follow": (follow, "--lake", "--live", "--every"),
        "alerts": (alerts, "--lake", "--as-of", "--every", "--output"),
        "train": (train, "model", "--lake", "--as-of"),
        "score": (score, "model", "--lake", "--as-of", "--output"),
        "superseded": (superseded, "--lake"),
    }
    parser = ArgumentParser(prog="patronage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read_json(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _open_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake)


def _open_dataset(args: Namespace) -> Dataset:
    return Dataset.open(build_session(), args.lake)


def _build_source(args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return JdbcSource(args.source, args.source_options)
    return FileSource(args.source)


def _build_warehouse(args: Namespace, lake: Lake) -> Warehouse:
    if not args.warehouse:
        return ParquetWarehouse(lake)
    if args.warehouse.startswith("jdbc:"):
        return JdbcWarehouse(lake.spark, args.warehouse, args.warehouse_options)
    return CatalogWarehouse(lake, args.warehouse)


def _build_extracts(args: Namespace) -> list[Extract]:
    overlap = timedelta(hours=args.overlap_hours)
    return [replace(config, overlap=overlap) for config in STANDARD_EXTRACTS]


def _write_or_show(args: Namespace, df: DataFrame) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)

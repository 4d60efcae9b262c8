"""The command line: `python -m tallyhouse --help`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans
from tallyhouse.plans.downloads import land_indicators
from tallyhouse.plans.exports import copy_to_database
from tallyhouse.plans.manifest import standard_manifest
from tallyhouse.plans.quarantine import replay_all
from tallyhouse.plans.refresh import warehouse_refresh
from tallyhouse.plans.storing import add_surrogate_keys, reload_dataset
from tallyhouse.plans.views import GULF_STATES
from tallyhouse.session import build_session
from tallyhouse.sinks.database import Database
from tallyhouse.sinks.merge import compact
from tallyhouse.sinks.scripts import run_warehouse_script
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.service import Service
from tallyhouse.sources.tables import Inputs
from tallyhouse.streaming import incidents, indicators, quakes, runner

Job = Callable[..., DataFrame]

# Each stream's schema, and how to make its writer from (arriving rows, warehouse, inputs).
STREAMS = {
    "quake_catalogue": (
        quakes.SCHEMA,
        lambda rows, to, _: quakes.maintain_catalogue(rows, to),
    ),
    "quake_daily": (
        quakes.SCHEMA,
        lambda rows, to, _: quakes.maintain_daily_totals(rows, to),
    ),
    "incident_waves": (
        incidents.SCHEMA,
        lambda rows, to, _: incidents.maintain_waves(rows, to),
    ),
    "incident_monthly": (
        incidents.SCHEMA,
        lambda rows, to, inputs: incidents.maintain_monthly_totals(
            rows, to, inputs.codes
        ),
    ),
    "latest_readings": (
        indicators.SCHEMA,
        lambda rows, to, inputs: indicators.maintain_latest_readings(
            rows, to, inputs.codes, inputs["mart_indicators"]
        ),
    ),
}


def jobs() -> dict[str, Job]:
    """The functions of `tallyhouse.plans` that start from a session and the folder of inputs."""
    found = {}
    for entry in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(entry.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = job
    return found


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    manifest = standard_manifest(args.states, unpacked=not args.workbooks_only)
    manifest = replace(manifest, scripts=args.sql)
    warehouse = Warehouse(spark, args.warehouse)
    report = warehouse_refresh(
        spark, args.data, warehouse, manifest, args.resume
    ).collect()
    for table_name, row_count, status in report:
        print(f"{table_name:<24}{'' if row_count is None else row_count:>16}  {status}")
    return int(any(line.status != "ok" for line in report))


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = standard_manifest(unpacked=not args.workbooks_only).dataset(args.dataset)
    reload_dataset(Warehouse(spark, args.warehouse), Inputs(spark, args.data), dataset)


def _key(spark: SparkSession, args: argparse.Namespace) -> None:
    add_surrogate_keys(Warehouse(spark, args.warehouse), standard_manifest())


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, recovered in replay_all(Warehouse(spark, args.warehouse)).items():
        print(f"{name:<24}{recovered:>16}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    options = dict(args.options)
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} has no option {', '.join(sorted(unknown))}")
    if args.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} does not use a warehouse")
        options["warehouse"] = Warehouse(spark, args.warehouse)
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _script(spark: SparkSession, args: argparse.Namespace) -> None:
    run_warehouse_script(Warehouse(spark, args.warehouse), args.file)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact(Warehouse(spark, args.warehouse), args.table)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    schema, make_writer = STREAMS[args.table]
    rows = runner.read_landing_stream(spark, args.landing, schema)
    writer = make_writer(
        rows, Warehouse(spark, args.warehouse), Inputs(spark, args.data)
    )
    if args.every:
        runner.start(
            spark, writer.trigger(processingTime=args.every)
        ).awaitTermination()
    else:
        runner.run_available_now(spark, writer)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    ids = spark.createDataFrame(
        [(name,) for name in args.indicators], "indicator_id string"
    )
    service = Service(args.template, args.connections)
    land_indicators(Warehouse(spark, args.warehouse), ids, service, args.data)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    database = Database(args.url, properties, args.connections)
    for name, row_count in copy_to_database(
        Warehouse(spark, args.warehouse), database
    ).items():
        print(f"{name:<40}{row_count:>16}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--master", help="such as local[8]; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs for run").set_defaults(action=None)

    def command(
        action: Callable, summary: str, data: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=summary)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--warehouse", required=action is not _run, help="its root folder"
        )
        if data:
            sub.add_argument("--data", required=True, help="the folder of raw inputs")
        return sub

    sub = command(_refresh, "load all datasets and publish the views")
    sub.add_argument(
        "--resume", action="store_true", help="keep what the last refresh built"
    )
    sub.add_argument(
        "--states", nargs="+", default=GULF_STATES, help="the region of the marts"
    )
    sub.add_argument(
        "--workbooks-only", action="store_true", help="no sheets come unpacked"
    )
    sub.add_argument(
        "--sql", nargs="+", default=(), help="files to run after the views, in order"
    )

    sub = command(_reload, "load, code and key one dataset again")
    sub.add_argument(
        "dataset", choices=[one.target.name for one in standard_manifest().datasets]
    )
    sub.add_argument(
        "--workbooks-only", action="store_true", help="no sheets come unpacked"
    )

    command(_key, "give the stored tables a primary key", data=False)
    command(_replay, "recover quarantined rows under relaxed rules", data=False)

    sub = command(_run, "run one job")
    sub.add_argument("job", choices=jobs(), metavar="job")
    sub.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    sub.add_argument(
        "--options", type=json.loads, default={}, help="its parameters, in JSON"
    )

    command(_script, "run a SQL file against the warehouse", data=False).add_argument(
        "file"
    )
    command(
        _compact, "rewrite a merged table for fast reading", data=False
    ).add_argument("table")

    sub = command(_stream, "bring a table up to date with the files that have landed")
    sub.add_argument("table", choices=STREAMS)
    sub.add_argument(
        "--landing", required=True, help="the folder that Parquet files arrive in"
    )
    sub.add_argument(
        "--every", help="keep running, with an interval such as '5 minutes'"
    )

    sub = command(_fetch, "download indicators into the feed's input table")
    sub.add_argument("indicators", nargs="+")
    sub.add_argument(
        "--template", required=True, help="an address with {indicator_id} and {page}"
    )
    sub.add_argument("--connections", type=int, default=8)

    sub = command(_export, "copy the warehouse into a relational database", data=False)
    sub.add_argument("--url", required=True, help="the JDBC address")
    sub.add_argument(
        "--properties", help="a JSON file with the user, password and the like"
    )
    sub.add_argument("--connections", type=int, default=8)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    if args.action is None:
        for name, job in sorted(jobs().items()):
            print(f"{name:<32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return args.action(spark, args) or 0

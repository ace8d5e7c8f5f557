"""Command-line interface: run `python -m lotflow COMMAND`, or pass `lotflow/__main__.py` to `spark-submit`."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from lotflow.jobs import ingest, maintenance
from lotflow.jobs.archive import archive_lots
from lotflow.jobs.migrate import migrate
from lotflow.jobs.publish import publish_events
from lotflow.jobs.refresh import refresh_summaries
from lotflow.jobs.restate import correct_and_restate
from lotflow.operators.hourly import monthly_duration
from lotflow.operators.listings import timeline
from lotflow.plans import get_all_plans
from lotflow.schemas import (
    FIRST_STAGE,
    LAST_STAGE,
    OUTBOUND_EVENT,
    PLANT_ZONE,
    ROUTE_STEP,
)
from lotflow.sources.files import names_in
from lotflow.sources.messages import FORMATS, open_messages
from lotflow.sources.tables import Step, Table
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.consumer import start_consumer
from lotflow.streaming.displays import DISPLAYS, get_display_table, start_display

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotflow").setLevel(logging.INFO)
    result = options.command(
        SparkSession.builder.appName("lotflow").getOrCreate(), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write a Parquet table of typed events as message files, one message per line."""
    outbound_events = spark.read.schema(OUTBOUND_EVENT).parquet(options.source)
    publish_events(
        outbound_events,
        options.target,
        options.first_stage,
        options.last_stage,
        options.zone,
    )


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Stream message files from a folder, storing the events and refreshing the summaries."""
    messages = open_messages(
        spark, options.source, options.format, options.zone, stream=True
    )
    warehouse = Warehouse(spark, options.warehouse)
    start_consumer(
        messages, warehouse, options.zone, options.interval, monitor=options.monitor
    ).awaitTermination()


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Stream a warehouse's incoming events to keep a live display's table up to date."""
    if options.display == "work" and not options.route:
        raise SystemExit("lotflow: the work display needs --route")
    warehouse = _open_existing_warehouse(spark, options)
    route = (
        spark.read.schema(ROUTE_STEP).parquet(options.route) if options.route else None
    )
    start_display(
        options.display, warehouse, options.folder, options.interval, route
    ).awaitTermination()


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a live display's table."""
    return get_display_table(
        spark, options.display, _require_existing_path(spark, options.folder)
    ).read()


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a backlog of message files into the event table."""
    warehouse = Warehouse(spark, options.warehouse)
    messages = open_messages(spark, options.source, options.format, options.zone)
    step = ingest.ingest_messages(warehouse, messages, options.zone, options.load_id)
    _print_ingest_counts(step, warehouse.events, warehouse.rejects)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a Parquet table of typed events into the event table."""
    warehouse = Warehouse(spark, options.warehouse)
    outbound_events = spark.read.schema(OUTBOUND_EVENT).parquet(options.source)
    stages = options.first_stage, options.last_stage
    step = ingest.load_typed_events(
        warehouse, outbound_events, *stages, options.zone, options.load_id
    )
    _print_ingest_counts(step, warehouse.events, warehouse.typed_rejects)


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Initialise a warehouse from the event and summary tables of a previous installation."""
    migrate(Warehouse(spark, options.warehouse), options.data_dir)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally refresh the three summary tables and show the rows written."""
    return refresh_summaries(_open_existing_warehouse(spark, options))


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Repair quarantined messages and store those that become valid."""
    warehouse = _open_existing_warehouse(spark, options)
    recovered = warehouse.events.written_by(
        ingest.replay_quarantine(warehouse, options.zone)
    )
    print(f"recovered {recovered.count()} events")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute one month of both hourly tables from the events."""
    maintenance.backfill_month(
        _open_existing_warehouse(spark, options), options.year, options.month
    )


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Correct stage names, positions and duplicate scans in the events, then rebuild the summaries."""
    correct_and_restate(
        _open_existing_warehouse(spark, options),
        spark.read.schema(ROUTE_STEP).parquet(options.route),
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the append-only tables and list the superseded paths."""
    print(
        *maintenance.compact_warehouse(_open_existing_warehouse(spark, options)),
        sep="\n",
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Move completed lots whose last activity precedes a cutoff from the live event table to the archive."""
    archive_lots(_open_existing_warehouse(spark, options), options.cutoff)


def _timeline(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the events ordered by lot, time and stage."""
    return timeline(_open_existing_warehouse(spark, options).all_events())


def _monthly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the mean duration for a given stage and month."""
    durations = _open_existing_warehouse(spark, options).durations.read()
    return monthly_duration(durations, options.stage, options.year, options.month)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over events, archive, all_events, rejects, the three summaries, overflows and refresh_log."""
    _open_existing_warehouse(spark, options).register_views()
    return spark.sql(options.statement)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined plan over a folder of input tables."""
    return options.plan(spark, options.data_dir)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or exit if it is missing or empty.

    Missing tables read as empty, so a mistyped path would otherwise silently produce empty results.
    """
    if not names_in(spark, path):
        raise SystemExit(f"lotflow: there are no tables at {path}")
    return path


def _open_existing_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, _require_existing_path(spark, options.warehouse))


def _validate_timezone(name: str) -> str:
    if name not in available_timezones():
        raise ArgumentTypeError(f"unknown time zone {name!r}")
    return name


def _print_ingest_counts(step: Step, events: Table, rejects: Table) -> None:
    print(
        f"stored {events.written_by(step).count()} events, quarantined {rejects.written_by(step).count()}"
    )


_ARGUMENTS = {
    "warehouse": {"help": "folder of the event and summary tables"},
    "source": {"help": "file or folder to read"},
    "target": {"help": "folder to add the message files to"},
    "data_dir": {"help": "folder of input tables, each at NAME.parquet"},
    "display": {
        "choices": DISPLAYS,
        "help": "latest status per lot, trailing-hour output, overdue starts, open work",
    },
    "folder": {"help": "folder of the display's table"},
    "route": {"help": "Parquet table of the planned route"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "a date or time at the plant, such as 2025-03-01",
    },
    "statement": {},
    "stage": {},
    "year": {"type": int},
    "month": {"type": int},
    "--format": {
        "choices": FORMATS,
        "help": "layout of the message files (default: by their names)",
    },
    "--zone": {
        "type": _validate_timezone,
        "default": PLANT_ZONE,
        "help": "the plant's time zone (default: %(default)s)",
    },
    "--interval": {
        "help": "keep running and refresh this often, e.g. '1 minute'; otherwise catch up and end"
    },
    "--route": {"help": "Parquet table of the planned route, for the work display"},
    "--monitor": {
        "action": "store_true",
        "help": "also count outcomes per hour in message_health",
    },
    "--first-stage": {
        "default": FIRST_STAGE,
        "help": "the stage that opens a cycle (default: %(default)s)",
    },
    "--last-stage": {
        "default": LAST_STAGE,
        "help": "the stage that closes a cycle (default: %(default)s)",
    },
    "--load-id": {
        "type": Step,
        "help": "a name for this load; repeating it finishes the load or does nothing",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show (default: %(default)s)",
    },
}
_STAGE_OPTIONS = ("--first-stage", "--last-stage")
_OUTPUT_OPTIONS = ("--output", "--rows")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "publish": (_publish, ["source", "target", *_STAGE_OPTIONS, "--zone"]),
    "consume": (
        _consume,
        ["warehouse", "source", "--format", "--zone", "--interval", "--monitor"],
    ),
    "watch": (_watch, ["display", "folder", "warehouse", "--interval", "--route"]),
    "show": (_show, ["display", "folder", *_OUTPUT_OPTIONS]),
    "ingest": (_ingest, ["warehouse", "source", "--format", "--zone", "--load-id"]),
    "load": (_load, ["warehouse", "source", *_STAGE_OPTIONS, "--zone", "--load-id"]),
    "migrate": (_migrate, ["warehouse", "data_dir"]),
    "refresh": (_refresh, ["warehouse", *_OUTPUT_OPTIONS]),
    "replay": (_replay, ["warehouse", "--zone"]),
    "backfill": (_backfill, ["warehouse", "year", "month"]),
    "correct": (_correct, ["warehouse", "route"]),
    "compact": (_compact, ["warehouse"]),
    "archive": (_archive, ["warehouse", "cutoff"]),
    "timeline": (_timeline, ["warehouse", *_OUTPUT_OPTIONS]),
    "monthly": (_monthly, ["warehouse", "stage", "year", "month", *_OUTPUT_OPTIONS]),
    "sql": (_sql, ["warehouse", "statement", *_OUTPUT_OPTIONS]),
}


def _build_parser() -> ArgumentParser:
    def add_subcommand(
        subparsers, name: str, summary: str, arguments: Sequence[str], **defaults
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(**defaults)
        return subparser

    parser = ArgumentParser(
        prog="lotflow", description="Production-line analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        add_subcommand(commands, name, command.__doc__, arguments, command=command)
    plans = add_subcommand(
        commands, "run", _run.__doc__, [], command=_run
    ).add_subparsers(required=True, metavar="PLAN")
    for name, plan in get_all_plans().items():
        add_subcommand(
            plans, name, plan.__doc__, ["data_dir", *_OUTPUT_OPTIONS], plan=plan
        )
    return parser

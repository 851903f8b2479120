"""Run a job, stream or query. Exits with status 0 only on success, so a scheduler can call it directly."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from stormledger.catalog import JOBS, QUERIES, STREAMS
from stormledger.operators.checks import DataQualityError
from stormledger.schemas import INPUT_TABLES
from stormledger.session import start_session
from stormledger.sources.feed import read_landed_bodies
from stormledger.sources.inputs import has_input, resolve_input_path
from stormledger.sources.table import Table
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.runner import POLL_INTERVAL, TriggerConfig

logger = logging.getLogger(__name__)

# Maps a parameter name to the CLI option added for any job or stream that accepts that parameter.
_OPTIONS = {
    "responses": (
        "--bodies",
        {
            "metavar": "FOLDER",
            "help": "read JSON bodies, one per file, not outage_responses",
        },
    ),
    "batch_id": (
        "--batch-id",
        {
            "required": True,
            "metavar": "ID",
            "help": "names the batch; repeat it on a retry",
        },
    ),
    "prefix": (
        "--prefix",
        {"help": "put this in front of the database names raw and analytics"},
    ),
    "dates": (
        "--date",
        {
            "type": date.fromisoformat,
            "action": "append",
            "help": "rebuild only these dates",
        },
    ),
    "hold_out_from": (
        "--hold-out-from",
        {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "test on this day and later, train on the rest",
        },
    ),
}


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_TABLES or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION, with a table from: {', '.join(INPUT_TABLES)}"
        )
    return name, location


def _add_subcommands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Add one subcommand per function, using its docstring as the help text."""
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    commands = []
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function)
        command.add_argument(
            "--inputs",
            metavar="FOLDER",
            help="a folder with <table>.parquet for each input",
        )
        command.add_argument(
            "--input",
            type=_parse_named_path,
            action="append",
            default=[],
            help="one input, as TABLE=LOCATION",
        )
        for parameter in sorted(
            _OPTIONS.keys() & inspect.signature(function).parameters
        ):
            flag, settings = _OPTIONS[parameter]
            command.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **settings
            )
        commands.append(command)
    return commands


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stormledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)

    jobs = _add_subcommands(
        subparsers.add_parser("job", help="update the warehouse's tables once"), JOBS
    )
    streams = _add_subcommands(
        subparsers.add_parser("stream", help="update them as files land"), STREAMS
    )
    queries = _add_subcommands(
        subparsers.add_parser("query", help="compute a result from the inputs"), QUERIES
    )
    for command in jobs + streams:
        command.add_argument(
            "--warehouse",
            metavar="FOLDER",
            required=True,
            help="where the tables are kept",
        )
    for command in streams:
        command.add_argument(
            "--every",
            nargs="?",
            const=POLL_INTERVAL,
            metavar="INTERVAL",
            help=f"keep running, by default every {POLL_INTERVAL}; without it, drain what has landed and stop",
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="catch up in batches of N files",
        )
        command.add_argument(
            "--disorder-hours",
            type=int,
            default=TriggerConfig.disorder_hours,
            help="how far files may be out of order",
        )
    for command in queries:
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result; without it, a preview",
        )

    superseded = subparsers.add_parser(
        "superseded", help="list the folders that a written table no longer uses"
    )
    superseded.add_argument("table", metavar="FOLDER")
    return parser


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    folder = args.inputs
    paths = {
        name: resolve_input_path(folder, name)
        for name in INPUT_TABLES
        if folder and has_input(spark, folder, name)
    }
    if folder and not paths:
        raise FileNotFoundError(f"{folder} holds none of the input tables")
    return paths | dict(args.input)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.kind == "superseded":
        print(*Table(spark, args.table).superseded_folders(), sep="\n")
    elif args.kind == "query":
        result = args.function(spark, _resolve_inputs(spark, args))
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
    else:
        is_stream = args.kind == "stream"
        warehouse = Warehouse(spark, args.warehouse, _resolve_inputs(spark, args))
        options = {
            name: value for name, value in vars(args).items() if name in _OPTIONS
        }
        if "responses" in options:
            reader = spark.readStream if is_stream else spark.read
            options["responses"] = read_landed_bodies(reader, options["responses"])
        if is_stream:
            trigger_config = TriggerConfig(
                args.every, args.files_per_batch, args.disorder_hours
            )
            args.function(warehouse, trigger_config, **options).awaitTermination()
        else:
            args.function(warehouse, **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stormledger").setLevel(logging.INFO)
    try:
        _run_command(
            SparkSession.getActiveSession() or start_session(args.master), args
        )
    except DataQualityError as error:
        logger.error("data tests failed: %s", error)
        return 1
    return 0

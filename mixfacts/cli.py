"""Build regional marketing and sales facts, and run the jobs around them."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from mixfacts.config import Config
from mixfacts.errors import ConfigurationError, MixfactsError
from mixfacts.jobs import JOBS, JOBS_BY_TOPIC
from mixfacts.plans.model import DataModel
from mixfacts.plans.publish import PUBLISHED_TABLES, expose_as_view, publish
from mixfacts.reporting import logger
from mixfacts.session import create_session
from mixfacts.sources.deliveries import Location
from mixfacts.sources.schemas import SCHEMAS
from mixfacts.sources.tables import overwrite_table
from mixfacts.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `MixfactsError`."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MixfactsError as error:
        logger.error("%s", error)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    streams = {name: job for name, (job, _) in STREAMS.items()}
    for topic, jobs in {**JOBS_BY_TOPIC, "streams": streams}.items():
        print(f"{topic}:")
        for name, job in jobs.items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _publish(arguments: argparse.Namespace) -> None:
    config = _load_config(arguments)
    tables = [arguments.table] if arguments.table else PUBLISHED_TABLES
    model = _open_model(config)
    publish(model, tables, resume=arguments.resume, file_format=config.output_format)
    if config.database:
        for table in tables:
            expose_as_view(model.spark, model.output, table, config.database)


def _run_jobs(arguments: argparse.Namespace) -> None:
    config = _load_config(arguments)
    options = _parse_job_options(arguments.jobs, arguments.option)
    model = _open_model(config)
    for name in arguments.jobs:
        path = f"{model.output}/results/{name}"
        result = overwrite_table(
            JOBS[name](model.spark, model, **options[name]), path, config.output_format
        )
        logger.info("stored %s", path)
        if arguments.show:
            result.show(arguments.show)


def _stream(arguments: argparse.Namespace) -> None:
    model = _open_model(_load_config(arguments))
    job, tables = STREAMS[arguments.name]
    streams = (model.inputs.stream(table, arguments.max_files) for table in tables)
    job(model, *streams, every=arguments.every).awaitTermination()


def _load_config(arguments: argparse.Namespace) -> Config:
    if bool(arguments.input) != bool(arguments.output):
        raise ConfigurationError("give either --config, or both --input and --output")
    if arguments.config:
        return Config.from_file(arguments.config)
    return Config([Location(arguments.input, tables=tuple(SCHEMAS))], arguments.output)


def _open_model(config: Config) -> DataModel:
    return config.open(create_session(config.spark))


def _parse_job_options(
    jobs: Sequence[str], assignments: Sequence[str]
) -> dict[str, dict[str, Any]]:
    """Parse ``name=value`` options into keyword arguments for each job that accepts them."""
    try:
        options = tomllib.loads("\n".join(assignments))
    except tomllib.TOMLDecodeError as error:
        raise ConfigurationError(
            f"an option must be name=value as in TOML: {error}"
        ) from error
    parameters = {
        job: list(inspect.signature(JOBS[job]).parameters)[2:] for job in jobs
    }
    if unknown := sorted(set(options).difference(*parameters.values())):
        raise ConfigurationError(
            f"none of the jobs has these options: {', '.join(unknown)}"
        )
    return {
        job: {k: v for k, v in options.items() if k in parameters[job]} for job in jobs
    }


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    source_group = io_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--config", help="TOML file with locations, output and rules"
    )
    source_group.add_argument(
        "--input", help="folder of <table>.parquet, read under the default rules"
    )
    io_parser.add_argument("--output", help="folder for the results; goes with --input")

    parser = argparse.ArgumentParser(prog="mixfacts", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    command = commands.add_parser(
        "publish", parents=[io_parser], help="build the fact tables"
    )
    command.add_argument(
        "--table", choices=PUBLISHED_TABLES, help="build only this one"
    )
    command.add_argument(
        "--resume", action="store_true", help="skip tables that are up to date"
    )
    command.set_defaults(command=_publish)

    command = commands.add_parser(
        "run", parents=[io_parser], help="run jobs and store their rows"
    )
    command.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    command.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    command.add_argument(
        "--show", type=int, metavar="ROWS", help="also print the first rows"
    )
    command.set_defaults(command=_run_jobs)

    command = commands.add_parser(
        "stream", parents=[io_parser], help="keep a table current"
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )
    command.add_argument(
        "--max-files", type=int, help="most files per input in one batch"
    )
    command.set_defaults(command=_stream)
    return parser

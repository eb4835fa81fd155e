"""Run a job over a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from envspark.errors import ConfigurationError, LoadCheckError
from envspark.jobs import JOBS, Job
from envspark.session import build_session
from envspark.streaming.runner import TriggerConfig

log = logging.getLogger("envspark")

LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"

# CLI argument parsers by parameter type. Parameters of unsupported types get no CLI option.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the job named in the arguments and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    _set_up_logging(options.pop("log_file"))
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )

    spark = build_session(f"envspark {job_name}")
    try:
        result_df = jobs[job_name](spark, options.pop("data_dir"), **options)
    except (ConfigurationError, LoadCheckError) as error:
        log.error("%s stopped: %s", job_name, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if num_rows:
        result_df.show(num_rows, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for the job's parameters."""
    parser = argparse.ArgumentParser(prog="envspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result here, as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=5, help="rows to print"
        )
        subparser.add_argument(
            "--log-file", metavar="PATH", help="also log to this file"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        hint = hints[parameter.name]
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        # For an optional type such as `date | None`, use the first member of the union.
        param_type, *_ = typing.get_args(hint) or [hint]
        if typing.get_origin(hint) is typing.Literal:
            parser.add_argument(option, choices=typing.get_args(hint), **default_kwargs)
        elif param_type in _CONVERTERS:
            parser.add_argument(option, type=_CONVERTERS[param_type], **default_kwargs)
        elif param_type is TriggerConfig:
            parser.add_argument(
                "--interval", help="keep running, with a batch this often"
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )


def _set_up_logging(log_file: str | None) -> None:
    logging.basicConfig(format=LOG_FORMAT)
    log.setLevel(logging.INFO)
    if log_file:
        handler = logging.FileHandler(log_file)
        handler.setFormatter(logging.Formatter(LOG_FORMAT))
        log.addHandler(handler)

"""Command-line interface: ``leafline <job> <input> [options]``.

Options are generated from each job's signature, and help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from leafline.plans.catalogue import JOBS
from leafline.session import build_session


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "leafline", description="Run one of the farm's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job selected by ``argv``, and write its result to Parquet or display it."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("leafline").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is None:
            parser.add_argument(flag)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            help_text = f"default: {default}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
    parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )

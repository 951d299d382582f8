"""Run a job from the command line: ``python -m clickvalue JOB --data-dir DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from clickvalue.catalog import JOBS, Jobs
from clickvalue.reporting import LOG
from clickvalue.session import create_session

# argparse settings by parameter annotation; any other type is parsed as a string.
_OPTION_KINDS = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "*"},
}


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser("clickvalue", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_OPTION_KINDS.get(parameter.annotation, {}),
                required=required,
                default=None if required else parameter.default,
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job, then save its result or show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    result_df = job(create_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

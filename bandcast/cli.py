"""Command line: ``python -m bandcast <job> --data <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from bandcast.ml.boosting import BoostingSettings
from bandcast.plans import (
    baseline,
    coverage,
    diagnostics,
    enrichment,
    exploration,
    features,
    forecast,
    ingest,
    panel,
    runs,
    segments,
)
from bandcast.session import build_session
from bandcast.streaming import jobs as streaming

JobFunction = Callable[..., DataFrame]

_JOB_MODULES = (
    *(forecast, baseline, features, runs),
    *(ingest, panel, exploration, coverage, enrichment, segments, diagnostics),
    streaming,
)
# Maps each job parameter to its CLI flag and argparse options.
_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "history_location": ("--history", {"help": "history CSV file, folder or glob"}),
    "scoring_location": ("--scoring", {"help": "scoring CSV file, folder or glob"}),
    "model_dir": (
        "--model",
        {"help": "the model folder written by quantile_boost_fit"},
    ),
    "calibration_dir": (
        "--calibration",
        {"help": "the table written by backtest_calibration"},
    ),
    "output_dir": ("--output", {"help": "folder for the tables that the job writes"}),
    "tolerant": (
        "--tolerant",
        {"help": "accept any ids and dated times", "action": "store_true"},
    ),
    "cutoff": (
        "--cutoff",
        {"help": "first validation day", "type": date.fromisoformat},
    ),
}


def discover_jobs() -> dict[str, JobFunction]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Mapping[str, JobFunction]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from its signature."""
    parser = argparse.ArgumentParser(prog="bandcast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = job.__doc__.replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--result", help="new folder for the result, which is otherwise shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag, dest=parameter.name, required=required, **kwargs
                )
            elif parameter.name == "settings":
                command.add_argument(
                    "--boosting",
                    dest="settings",
                    type=_boosting_settings,
                    help="changes to the boosting settings, such as rounds=200,max_leaves=31",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, JobFunction] | None = None
) -> None:
    """Run the job named in ``argv``, chosen from ``offered`` (default: ``discover_jobs()``)."""
    arguments = vars(build_parser(offered or discover_jobs()).parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bandcast").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


def _boosting_settings(text: str) -> BoostingSettings:
    defaults = BoostingSettings()
    try:
        overrides = dict(override.split("=") for override in text.split(","))
        return BoostingSettings(
            **{k: type(getattr(defaults, k))(v) for k, v in overrides.items()}
        )
    except (AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error

"""CLI entry point: ``python -m tickvol <command>``. Options are derived from command signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tickvol import commands
from tickvol.config import DEFAULTS, MODEL_TYPES, Config
from tickvol.errors import JobError
from tickvol.models.store import MODEL_NAMES
from tickvol.operators.drift import COMPARISONS
from tickvol.operators.runs import SERVING_VARIANTS
from tickvol.session import build_session

log = logging.getLogger(__name__)

_TOPIC_HELP = "a folder, or kafka://host:port/topic[?option=value]"
OPTIONS = {
    "calibrate": {"action": "store_true", "help": "add three-fold sigmoid calibration"},
    "comparison": {"choices": COMPARISONS, "help": "which two windows to compare"},
    "config": {
        "type": Config.load,
        "default": DEFAULTS,
        "help": "TOML, JSON or YAML settings",
    },
    "data": {"help": "folder that holds each table as <name>.parquet"},
    "experiment": {"help": "name of one experiment; all by default"},
    "feature_topic": {"help": f"where to publish features: {_TOPIC_HELP}"},
    "features": {"help": "Parquet feature table"},
    "final": {
        "action": "store_true",
        "help": "the input has ended: deliver the waiting rows",
    },
    "interval": {"help": "keep running and poll this often, such as '5 seconds'"},
    "metrics": {"help": "Parquet metric history"},
    "minimum": {"type": int, "help": "fail with fewer messages than this"},
    "model": {"choices": MODEL_NAMES, "help": "name of the stored model"},
    "model_type": {
        "choices": MODEL_TYPES,
        "help": "overrides the configured model type",
    },
    "models": {"help": "model store: a folder written by training, or a Parquet table"},
    "name": {"help": "name of the query"},
    "output": {"help": "folder for the job's tables, reports and progress"},
    "paths": {"nargs": "+", "help": "files, folders or glob patterns"},
    "prediction_topic": {"help": f"where to publish predictions: {_TOPIC_HELP}"},
    "predictions": {"help": "Parquet prediction log"},
    "raw_topic": {"help": f"where to publish raw messages: {_TOPIC_HELP}"},
    "registry": {"help": "folder with the run tables"},
    "requests": {"help": "Parquet request log"},
    "source": {"help": f"the topic to read: {_TOPIC_HELP}"},
    "store": {"help": "folder store with one directory per run"},
    "threshold": {"type": float, "help": "probability from which a spike is predicted"},
    "ticks": {"help": "Parquet ticks"},
    "train_test_split": {
        "type": float,
        "help": "overrides the share of rows before test",
    },
    "validation_split": {
        "type": float,
        "help": "overrides the share of validation rows",
    },
    "variant": {
        "choices": SERVING_VARIANTS,
        "help": "'baseline' rolls back to the logistic model",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in :data:`tickvol.commands.COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="tickvol", description="Volatility-spike analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickvol").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    try:
        options.pop("command")(build_session(), **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        kwargs = dict(OPTIONS[parameter.name])
        if parameter.default is not parameter.empty:
            kwargs["default"] = parameter.default
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, required="default" not in kwargs, **kwargs)

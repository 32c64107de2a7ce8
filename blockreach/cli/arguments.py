"""Argument types and options shared by CLI commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from blockreach.operators.counts import WALKING_DISTANCE_M

Arguments = argparse.Namespace
# Takes a command handler and the names of its positional arguments, and returns the command's subparser.
AddCommand = Callable[..., argparse.ArgumentParser]


def pair(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument."""
    name, separator, value = text.partition("=")
    if not (separator and name.isidentifier()):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def add_distance_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--distance`` option."""
    parser.add_argument(
        "--distance", type=float, default=WALKING_DISTANCE_M, help="in metres"
    )


def add_count_options(parser: argparse.ArgumentParser) -> None:
    """Add the options shared by commands that count amenities."""
    add_distance_option(parser)
    parser.add_argument(
        "--true-counts",
        dest="at_least_one",
        action="store_false",
        help="count no match as 0",
    )

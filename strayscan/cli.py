"""Command-line interface for the text file job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from strayscan.errors import MalformedInputError, NoPointsError
from strayscan.jobs.text_files import JobSettings, run_file_job
from strayscan.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    defaults = JobSettings()
    parser = argparse.ArgumentParser(
        prog="strayscan", description="Find the outliers in text files of x,y lines."
    )
    add = parser.add_argument
    add("input_path", help="a text file, a folder of them or a pattern")
    add("output_dir", help="the folder for centers.csv, predictions and outliers")
    add(
        "--k",
        type=int,
        default=defaults.k,
        help="number of clusters (default: %(default)s)",
    )
    add(
        "--multiplier",
        type=float,
        default=defaults.multiplier,
        help="deviations above the mean distance that make an outlier (default: %(default)s)",
    )
    add(
        "--seed",
        type=int,
        default=defaults.seed,
        help="random start (default: %(default)s)",
    )
    add("--no-detect", dest="detect", action="store_false", help="only assign clusters")
    add(
        "--remove",
        action="store_true",
        help="leave the outliers out of the predictions",
    )
    add(
        "--strict",
        action="store_true",
        help="abort on a malformed line instead of dropping it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    input_path = options.pop("input_path")
    output_dir = options.pop("output_dir")
    try:
        run_file_job(build_session(), input_path, output_dir, JobSettings(**options))
    except (AnalysisException, MalformedInputError, NoPointsError) as error:
        print(f"strayscan: {error}", file=sys.stderr)
        return 1
    return 0

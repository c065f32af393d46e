"""Command for a scheduler: load one batch date from raw events to the gold tables.

    PAYLAKE_RAW=/lake/raw PAYLAKE_LAKE=/lake python -m paylake.command 2026-03-31

The exit code is 0 on success and 1 on any failure, whose cause is written to the
error output.  A failed run leaves the gold tables as they were.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from paylake.plans.loads import run_pipeline


def run_date(spark: SparkSession, raw_root: str, lake: str, arguments: Sequence[str]) -> int:
    """Load the one date in ``arguments``, written yyyy-MM-dd, and return the exit code."""
    try:
        if len(arguments) != 1:
            raise ValueError("give exactly one batch date, written yyyy-MM-dd")
        date = dt.datetime.strptime(arguments[0], "%Y-%m-%d").date()
        if date.isoformat() != arguments[0]:
            raise ValueError(f"{arguments[0]} is not written yyyy-MM-dd")
        run_pipeline(spark, raw_root, lake, [date])
    except Exception as error:  # whatever the cause, a scheduler needs the code and the message
        print(f"load failed: {error}", file=sys.stderr)
        return 1
    return 0


def main() -> int:
    try:
        raw_root, lake = os.environ["PAYLAKE_RAW"], os.environ["PAYLAKE_LAKE"]
    except KeyError as missing:
        print(f"load failed: set {missing.args[0]}", file=sys.stderr)
        return 1
    return run_date(SparkSession.builder.appName("paylake-load").getOrCreate(), raw_root, lake, sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main())

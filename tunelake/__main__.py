"""Run one job by name over a tables folder and print a preview: ``python -m tunelake NAME FOLDER``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tunelake.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 2 or argv[0] not in JOBS:
        print("usage: python -m tunelake NAME TABLES_FOLDER | --list", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tunelake-{argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1]).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""Run a corpus report on a folder of tables, and show or store its result."""

import argparse
from collections.abc import Sequence

from feedwarden.cli import discover_queries
from feedwarden.llm import queries
from feedwarden.session import build_session

REPORTS = discover_queries(queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m feedwarden.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--input", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    result_df = REPORTS[args.name](build_session(f"feedwarden {args.name}"), args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

"""Run one corpus query on a folder of input tables and write its result to a new Parquet folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wedgework.llm import queries
from wedgework.session import build_session

QUERIES = {
    name: query_fn
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
    if query_fn.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m wedgework.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="folder of input tables")
    parser.add_argument("output", help="folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"wedgework {args.query}")
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

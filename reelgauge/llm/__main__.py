"""Run one corpus operator on the tables in a data directory and write its result."""

import argparse

from reelgauge.llm import queries
from reelgauge.registry import get_module_queries, run_query
from reelgauge.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose `query`, `data_dir` and `output_dir`."""
    parser = argparse.ArgumentParser(
        prog="python -m reelgauge.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in get_module_queries(queries).items():
        query_parser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument("data_dir")
        query_parser.add_argument("output_dir")
        query_parser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    args = build_parser().parse_args()
    with build_session(f"reelgauge {args.name}") as spark:
        run_query(spark, args.query, args.data_dir, args.output_dir).show(truncate=40)

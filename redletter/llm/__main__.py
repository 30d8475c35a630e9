"""Run a corpus query from the command line."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from redletter.llm import queries
from redletter.session import open_session

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the result of one query as Parquet."""
    parser = ArgumentParser(prog="python -m redletter.llm", description=main.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of <table>.parquet files")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(arguments)
    QUERIES[args.query](open_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

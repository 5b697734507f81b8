"""Run a text operator on a directory of tables."""

import argparse
import inspect

from playledger.llm import queries
from playledger.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m playledger.llm", description=__doc__
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in QUERIES.items():
        options = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        options.add_argument(
            "--data",
            required=True,
            help="the folder of documents.parquet and the other tables",
        )
        options.add_argument(
            "--output",
            help="new folder for the result; by default its first rows are shown",
        )
    args = parser.parse_args()
    result = QUERIES[args.name](get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)

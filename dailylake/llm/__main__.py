"""Run a query on a directory of corpus tables: ``python -m dailylake.llm QUERY --input FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from dailylake.llm.queries import QUERIES
from dailylake.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show the first rows, or write the full result to Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="dailylake.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="QUERY", help="one of %(choices)s"
    )
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="the folder of tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](
        start_session(f"dailylake-{args.query}"), args.input
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()

"""Run one corpus query on a dataset folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotelake.llm import queries
from quotelake.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and print its first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m quotelake.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, labels, pages and embeddings",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: print the first rows)",
    )
    args = parser.parse_args(argv)

    result = QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()

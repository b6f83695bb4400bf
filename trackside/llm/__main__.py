"""Run an operator on a stored corpus: ``python -m trackside.llm <query> <data_dir> <output>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackside.llm import queries
from trackside.session import create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv`` and write its result as Parquet."""
    available_queries = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = ArgumentParser(
        prog="trackside.llm",
        epilog="\n".join(
            f"{name}: {function.__doc__}"
            for name, function in available_queries.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=available_queries, metavar="query")
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = available_queries[args.query](
        spark or create_session("trackside.llm"), args.data_dir
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()

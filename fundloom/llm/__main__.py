"""Command-line interface for the corpus queries: ``python -m fundloom.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundloom.llm import queries
from fundloom.session import build_session

_QUERIES = (
    queries.html_main_text,
    queries.language_id,
    queries.exact_dedup,
    queries.ngram_jaccard_join,
    queries.line_dedup,
    queries.personal_data,
    queries.source_mix,
    queries.best_fit_packing,
    queries.token_files,
    queries.exact_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fundloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--inputs",
            required=True,
            help="folder that holds each input table as NAME.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.inputs
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
